-- The offices that are in use.
SELECT facility_id, name, code AS facility_code, hl7_id
FROM facilities
WHERE pos = 11 AND deleted = 0 AND lower(code) NOT LIKE 'zz%'
