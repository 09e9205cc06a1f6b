-- The gaps on the live labs.
-- uses: mapping_gaps
SELECT * EXCLUDE (family) FROM mapping_gaps WHERE family = 'lab'
