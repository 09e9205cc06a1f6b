-- The layout of a snapshot changes no action.
-- uses: mapping_actions
SELECT * FROM mapping_actions
