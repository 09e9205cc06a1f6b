-- The audit entries that say which value a provider's mapping got, and when.
-- uses: audit_entries
SELECT family, interface_id, key_field AS provider_id, updated_at, value, user_id, is_automatic
FROM audit_entries
WHERE lower(rtrim(flag, ' ')) = 'd' AND family IS NOT NULL AND interface_id IS NOT NULL
  AND key_field IS NOT NULL AND updated_at IS NOT NULL
