-- The actions of the automated labs.
-- uses: mapping_actions, discover_interfaces
SELECT * FROM mapping_actions SEMI JOIN discover_interfaces USING (family, interface_id) WHERE family = 'lab'
