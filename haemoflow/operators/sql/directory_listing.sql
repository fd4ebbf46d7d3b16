-- Pick lists: hospitals, verified NGOs, donors with their flag.
SELECT 'hospital' AS kind, hospital_id AS record_id, name, NULL::BOOLEAN AS is_eligible FROM hospital
UNION ALL SELECT 'ngo', ngo_id, name, NULL::BOOLEAN FROM ngo WHERE is_verified
UNION ALL SELECT 'donor', donor_id, first_name || ' ' || last_name, is_eligible FROM donor
