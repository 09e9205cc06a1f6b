-- The provider status of both families.
-- uses: pm_provider_status, lab_provider_status
SELECT 'pm' AS family, * FROM pm_provider_status
UNION ALL BY NAME
SELECT 'lab' AS family, * FROM lab_provider_status
