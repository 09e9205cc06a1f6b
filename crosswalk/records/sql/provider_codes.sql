-- The code in force for each provider on each interface.
-- uses: current_codes
SELECT family, interface_id, item_id AS provider_id, code_id, code, internal_code
FROM current_codes
WHERE flag = 'D'
