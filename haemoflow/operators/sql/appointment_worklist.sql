-- Scheduled appointments booked under each hospital's name, with timing tags.
WITH j AS (SELECT h.hospital_id, a.appointment_id, a.donor_id, d.first_name || ' ' || d.last_name AS donor_name,
                  d.phone, ['A+','A-','B+','B-','AB+','AB-','O+','O-'][d.blood_group_id] AS group_name, a.scheduled_date, a.time_slot,
                  CASE WHEN a.scheduled_date < DATE '2026-12-01' THEN 'overdue'
                       WHEN a.scheduled_date = DATE '2026-12-01' THEN 'today' ELSE 'upcoming' END AS timing
           FROM appointment a JOIN donor d USING (donor_id)
           JOIN hospital h ON strip_accents(lower(h.name)) = strip_accents(lower(a.location))
           WHERE a.status = 'Scheduled')
SELECT *, (count(*) OVER (PARTITION BY hospital_id))::BIGINT AS hospital_count FROM j
