-- Each NGO's camps with the partner hospital's name.
SELECT c.ngo_id, c.camp_id, c.name, c.camp_date, c.status, c.actual_donors, c.units_collected,
       coalesce(h.name, '') AS hospital_name
FROM donation_camp c JOIN ngo n ON n.ngo_id = c.ngo_id LEFT JOIN hospital h ON h.hospital_id = c.hospital_id
