-- Records each hospital, donor and NGO account may see under row scoping.
WITH hf AS (SELECT user_id, min(hospital_id) AS hospital_id FROM hospital WHERE user_id IS NOT NULL GROUP BY user_id),
df AS (SELECT user_id, min(donor_id) AS donor_id FROM donor WHERE user_id IS NOT NULL GROUP BY user_id),
nf AS (SELECT user_id, min(ngo_id) AS ngo_id FROM ngo WHERE user_id IS NOT NULL GROUP BY user_id),
ha AS (SELECT u.user_id, hf.hospital_id, h.name FROM user_account u JOIN hf USING (user_id)
       JOIN hospital h ON h.hospital_id = hf.hospital_id WHERE u.role = 'Hospital'),
da AS (SELECT u.user_id, df.donor_id FROM user_account u JOIN df USING (user_id) WHERE u.role = 'Donor'),
na AS (SELECT u.user_id, nf.ngo_id FROM user_account u JOIN nf USING (user_id) WHERE u.role = 'NGO')
SELECT DISTINCT * FROM (
  SELECT ha.user_id, 'request' AS record_type, r.request_id AS record_id FROM ha JOIN blood_request r USING (hospital_id)
  UNION ALL SELECT ha.user_id, 'invoice', i.invoice_id FROM ha JOIN invoice i USING (hospital_id)
  UNION ALL SELECT ha.user_id, 'appointment', a.appointment_id FROM ha JOIN appointment a
            ON strip_accents(lower(ha.name)) = strip_accents(lower(a.location))
  UNION ALL SELECT da.user_id, 'donation', d.donation_id FROM da JOIN donation d USING (donor_id)
  UNION ALL SELECT da.user_id, 'appointment', a.appointment_id FROM da JOIN appointment a USING (donor_id)
  UNION ALL SELECT na.user_id, 'camp', c.camp_id FROM na JOIN donation_camp c USING (ngo_id))
