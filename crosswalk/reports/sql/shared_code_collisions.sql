-- Codes that several items of one kind hold on one interface.
-- uses: current_codes
SELECT family, interface_id, flag, lower(rtrim(code, ' ')) AS code_key, count(*) AS item_count,
       min(item_id) AS lowest_item_id, arg_max(item_id, code_id) AS newest_item_id
FROM current_codes
WHERE rtrim(code, ' ') <> ''
GROUP BY ALL
HAVING count(*) > 1
