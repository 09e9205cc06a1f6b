-- The actions of the automated PM interfaces.
-- uses: mapping_actions, discover_interfaces
SELECT * FROM mapping_actions SEMI JOIN discover_interfaces USING (family, interface_id) WHERE family = 'pm'
