-- One day's appointments at the main site with donor details, by time slot.
SELECT (row_number() OVER (ORDER BY a.time_slot ASC NULLS FIRST, a.appointment_id))::INT AS position,
       a.appointment_id, a.donor_id, d.first_name || ' ' || d.last_name AS donor_name, d.phone,
       ['A+','A-','B+','B-','AB+','AB-','O+','O-'][d.blood_group_id] AS group_name, a.time_slot, a.status
FROM appointment a JOIN donor d USING (donor_id)
WHERE a.scheduled_date = DATE '2026-12-01'
  AND strip_accents(lower(a.location)) = strip_accents(lower('Central Blood Centre, Ward 3'))
