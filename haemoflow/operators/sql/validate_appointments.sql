-- First failed booking rule per appointment.
WITH r AS (SELECT appointment_id, CASE
        WHEN created_at IS NOT NULL AND scheduled_date <= CAST(timezone('UTC', created_at) AS DATE) THEN 'date_not_future'
        WHEN time_slot IS NOT NULL AND time_slot <> ''
             AND time_slot NOT IN ('09:00', '10:00', '11:00', '14:00', '15:00', '16:00') THEN 'time_slot'
        WHEN length(location) > 200 THEN 'location_length'
        WHEN length(notes) > 500 THEN 'notes_length'
      END AS reason FROM appointment)
SELECT appointment_id, reason IS NULL AS valid, reason FROM r
