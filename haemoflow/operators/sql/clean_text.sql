-- Camp rows with markup stripped from free-text columns, escaped and trimmed.
SELECT
  camp_id,
  regexp_replace(replace(replace(replace(regexp_replace(regexp_replace(organizer_type, '(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS organizer_type,
  ngo_id,
  hospital_id,
  regexp_replace(replace(replace(replace(regexp_replace(regexp_replace(name, '(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS name,
  regexp_replace(replace(replace(replace(regexp_replace(regexp_replace(location, '(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS location,
  regexp_replace(replace(replace(replace(regexp_replace(regexp_replace(city, '(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS city,
  camp_date,
  start_time,
  end_time,
  expected_donors,
  actual_donors,
  units_collected,
  regexp_replace(replace(replace(replace(regexp_replace(regexp_replace(contact_person, '(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS contact_person,
  regexp_replace(replace(replace(replace(regexp_replace(regexp_replace(contact_phone, '(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS contact_phone,
  regexp_replace(replace(replace(replace(regexp_replace(regexp_replace(status, '(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS status,
  regexp_replace(replace(replace(replace(regexp_replace(regexp_replace(description, '(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', '', 'g'), '<[A-Za-z/!][^>]*>', '', 'g'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS description,
  created_by,
  created_at
FROM donation_camp
