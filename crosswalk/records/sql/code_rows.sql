-- Both code tables in one shape. kind is D for a provider, F for a facility and null for anything else.
SELECT *, CASE lower(rtrim(flag, ' ')) WHEN 'd' THEN 'D' WHEN 'f' THEN 'F' END AS kind
FROM (
    SELECT 'pm' AS family, code_id, interface_id, item_id, external_code AS code, internal_code, flag
    FROM pm_codes
    UNION ALL
    SELECT 'lab', code_id, interface_id, item_id, code, NULL, flag FROM lab_codes
)
