-- Edits by staff within 720 hours of the automation's last entry, to another value.
-- uses: provider_changes
SELECT * FROM (
    SELECT family, interface_id, provider_id, m.user_id, m.updated_at AS edited_at, m.value AS manual_value,
           max(a.updated_at) AS automatic_at,
           first(a.value ORDER BY a.updated_at DESC, a.value DESC NULLS LAST) AS automatic_value
    FROM provider_changes m
    JOIN provider_changes a USING (family, interface_id, provider_id)
    WHERE NOT m.is_automatic AND a.is_automatic AND a.updated_at < m.updated_at
    GROUP BY ALL
)
WHERE edited_at <= automatic_at + INTERVAL 720 HOUR
  AND lower(rtrim(manual_value, ' ')) IS DISTINCT FROM lower(rtrim(automatic_value, ' '))
