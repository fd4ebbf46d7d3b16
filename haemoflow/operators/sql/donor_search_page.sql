-- Page 2 (20 per page) of donors whose name, phone or e-mail contains 'a', newest first.
WITH m AS (SELECT * FROM donor
           WHERE strip_accents(lower(first_name)) LIKE '%a%' OR strip_accents(lower(last_name)) LIKE '%a%'
              OR strip_accents(lower(phone)) LIKE '%a%' OR coalesce(strip_accents(lower(email)) LIKE '%a%', false)),
r AS (SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS LAST, donor_id DESC) AS position,
             count(*) OVER () AS total FROM m)
SELECT position::BIGINT AS position, donor_id, first_name, last_name, phone, ['A+','A-','B+','B-','AB+','AB-','O+','O-'][blood_group_id] AS group_name,
       is_eligible, total::BIGINT AS total, ceil(total / 20)::BIGINT AS pages
FROM r WHERE position BETWEEN 21 AND 40
