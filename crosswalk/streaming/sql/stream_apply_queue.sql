-- Both code tables once the whole queue has arrived in one batch. Other batches would only change the new ids.
-- uses: upsert_pm_codes, upsert_lab_codes
SELECT 'pm' AS family, code_id, interface_id, item_id, external_code AS code, internal_code, flag, old_code_id,
       source_queue_id
FROM upsert_pm_codes
UNION ALL
SELECT 'lab', code_id, interface_id, item_id, code, NULL, flag, old_code_id, source_queue_id FROM upsert_lab_codes
