-- The gaps on the live PM interfaces.
-- uses: mapping_gaps
SELECT * EXCLUDE (family) FROM mapping_gaps WHERE family = 'pm'
