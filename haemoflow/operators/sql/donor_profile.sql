-- One row per donor with donations and appointments as nested lists, newest first.
WITH d AS (SELECT DISTINCT * FROM donation),
dl AS (SELECT donor_id, list({'donation_id': donation_id, 'donation_date': donation_date,
                             'units_donated': units_donated, 'status': status,
                             'group_name': ['A+','A-','B+','B-','AB+','AB-','O+','O-'][blood_group_id]}
                            ORDER BY donation_date DESC, donation_id DESC) AS donations
       FROM d GROUP BY donor_id),
al AS (SELECT donor_id, list({'appointment_id': appointment_id, 'scheduled_date': scheduled_date,
                             'time_slot': time_slot, 'status': status, 'location': location}
                            ORDER BY scheduled_date DESC, appointment_id DESC) AS appointments
       FROM appointment GROUP BY donor_id)
SELECT r.donor_id, ['A+','A-','B+','B-','AB+','AB-','O+','O-'][r.blood_group_id] AS group_name,
       coalesce(dl.donations, []) AS donations, coalesce(al.appointments, []) AS appointments
FROM donor r LEFT JOIN dl USING (donor_id) LEFT JOIN al USING (donor_id)
