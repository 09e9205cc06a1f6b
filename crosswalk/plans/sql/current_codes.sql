-- The newest version of each provider's and facility's code on each interface.
-- uses: code_rows
SELECT family, interface_id, kind AS flag, item_id, code_id, code, internal_code, count(*) OVER item AS versions
FROM code_rows
WHERE kind IS NOT NULL AND interface_id IS NOT NULL AND item_id IS NOT NULL
WINDOW item AS (PARTITION BY family, interface_id, kind, item_id)
QUALIFY code_id = max(code_id) OVER item
