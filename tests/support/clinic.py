"""Build synthetic clinic test data one provider or queue row at a time. All names and NPIs are fictitious."""

from collections import defaultdict
from datetime import datetime

from tests.support.tables import write_tables

NPI = "1234567893"
RUN_AT = datetime(2024, 3, 31, 17)
LOCAL_RUN_AT = datetime(2024, 3, 31, 12)
QUEUED_AT = datetime(2024, 3, 1, 9)
SYSTEM_USER_ID = 9


class ClinicBuilder:
    """Test data builder, seeded with the system account and automated PM and lab interfaces 1 and 2."""

    def __init__(self):
        self.rows = defaultdict(list)
        for interface_id in (1, 2):
            self.add(
                "pm_interfaces", interface_id=interface_id, name="AdtFeed", deleted=0
            )
            self.add(
                "lab_interfaces",
                interface_id=interface_id,
                name="R9_demo_OG",
                deleted=0,
            )
        self.add("users", user_id=SYSTEM_USER_ID, user_name="system_user", deleted=0)

    def add(self, table, **row):
        self.rows[table].append(row)

    def add_code(self, item_id, code, flag="D", pm=(1,), labs=(1,)):
        """Add a new version of an item's code with an auto-incremented ``code_id``."""
        for interface_id in pm:
            row = {
                "interface_id": interface_id,
                "item_id": item_id,
                "internal_code": code,
                "external_code": code,
            }
            self.add(
                "pm_codes", code_id=len(self.rows["pm_codes"]) + 1, flag=flag, **row
            )
        for interface_id in labs:
            row = {
                "interface_id": interface_id,
                "item_id": item_id,
                "code": code,
                "prev_code": "earlier",
            }
            self.add(
                "lab_codes", code_id=len(self.rows["lab_codes"]) + 1, flag=flag, **row
            )

    def add_provider(
        self,
        number,
        pm=(1,),
        labs=(1,),
        provider=(),
        user=(),
        facility=(),
        encounter=(),
    ):
        """Add an active provider with no code, at a dedicated facility configured for the given interfaces.

        ``number`` is both the provider ID and the facility ID. The last four arguments override column defaults.
        """
        facility_code = f"F{number}"
        shared_keys = {"provider_id": number, "facility_id": number}
        user_defaults = {
            "user_id": number,
            "last_name": "Ober",
            "status": 0,
            "user_type": 1,
            "deleted": 0,
        }
        facility_defaults = {
            "facility_id": number,
            "code": facility_code,
            "hl7_id": facility_code,
            "pos": 11,
            "deleted": 0,
        }
        encounter_defaults = {
            "enc_ts": datetime(2024, 4, 1, 9),
            "enc_type": 1,
            "status": "PEN",
            "deleted": 0,
        }
        self.add(
            "providers",
            **{**shared_keys, "npi": NPI, "specialty": "Cardiology", **dict(provider)},
        )
        self.add("users", **{**user_defaults, **dict(user)})
        self.add("facilities", **{**facility_defaults, **dict(facility)})
        self.add(
            "encounters",
            **{
                "encounter_id": number,
                **shared_keys,
                **encounter_defaults,
                **dict(encounter),
            },
        )
        self.add_code(number, facility_code, "F", pm, labs=())
        for interface_id in labs:
            self.add(
                "lab_facility_links", interface_id=interface_id, facility_id=number
            )

    def enqueue(self, family, provider_id, code=NPI, code_id=None, **values):
        """Add a pending row for interface 1, with the next queue ID."""
        common_values = {
            "interface_id": 1,
            "code_id": code_id,
            "code": code,
            "internal_code": code,
            "flag": "D",
        }
        row = {
            "queue_id": len(self.rows["mapping_queue"]) + 1,
            "mapping_type": family.mapping_type,
            "action_type": "Insert" if code_id is None else "Update",
            "provider_id": provider_id,
            "provider_hl7_id": code,
            "is_implemented": 0,
            "created_at": QUEUED_AT,
            **{
                column: common_values[name]
                for name, column in family.queue_columns.items()
            },
        }
        self.add("mapping_queue", **{**row, **values})

    def write(self, folder):
        """Write the tables to the ``source`` subdirectory and return its path."""
        return write_tables(folder / "source", self.rows)
