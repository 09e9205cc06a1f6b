-- The codes in force once all versions have arrived.
-- uses: current_codes
SELECT * FROM current_codes
