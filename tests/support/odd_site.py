"""A small synthetic site sampled from short lists of edge cases, so that collisions and combinations are frequent.

All names, identifiers and malformed strings here are fictional test data.
"""

from datetime import UTC, datetime, timedelta
from random import Random
from zoneinfo import ZoneInfo

LARGE_ID = 2**40
PROVIDER_IDS = [-7, 0, *range(1, 45), LARGE_ID + 1]
FACILITY_IDS = [-2, *range(1, 10), LARGE_ID + 1]
INTERFACE_IDS = [1, 1, 1, 2, 2, 3, 4, 5, LARGE_ID, 99, None]

EDGE_CASE_NPIS = [
    *[
        None,
        "",
        "   ",
        "123",
        "12345678901",
        " 123456789",
        "123456789\n",
        "12345\t7890",
    ],
    *[
        "9999999001",
        "0000000002",
        "AbCdEfGhIj",
        "1234567893  ",
        "1234567893",
        "12345678é𝟘",
    ],
]
SPECIALTIES = ["Cardiology"] * 8 + [
    "radiology ",
    "PHARM D",
    " Radiology",
    "",
    "x" * 60 + "  ",
]
SURNAMES = [
    "Ober",
    "ober ",
    " Obers",
    "Oberr",
    "Obér",
    "Ob𝒆r",
    "ber",
    "Boer",
    "O",
    "X",
    "",
    " zz",
    "zZold",
    None,
]
FLAGS = ["D"] * 8 + ["d", "D ", " D", "F", "X", "", None]

# Boundaries of the planning window, the run time, month ends, and both DST transitions.
BOUNDARY_TIMESTAMPS = [
    *[
        datetime(2024, 2, 28, 23, 59, 59, 999999),
        datetime(2024, 2, 29),
        datetime(2024, 3, 1),
    ],
    *[datetime(2024, 4, 30, 23, 59, 59, 999999), datetime(2024, 5, 1)],
    *[
        datetime(2024, 3, 31, 11, 59, 59, 999999),
        datetime(2024, 3, 31, 12),
        datetime(2024, 4, 1),
    ],
    *[
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 7, 59, 30),
        datetime(2024, 3, 10, 8),
    ],
    *[
        datetime(2023, 11, 5, 1, 30),
        datetime(2023, 11, 5, 6, 30),
        datetime(2023, 11, 5, 7, 30),
    ],
    *[
        datetime(2023, 3, 31, 23, 59),
        datetime(2024, 1, 1),
        datetime(2024, 1, 31),
        datetime(1900, 1, 1),
    ],
]
TIME_GAPS = [
    *[
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(seconds=60),
        timedelta(seconds=60, microseconds=1),
    ],
    *[
        timedelta(seconds=-60),
        timedelta(seconds=-61),
        timedelta(minutes=30),
        timedelta(minutes=30, seconds=1),
    ],
    *[timedelta(hours=24), timedelta(days=30), timedelta(days=30, microseconds=1)],
    *[timedelta(days=60), timedelta(days=61)],
]


def generate_edge_case_tables(seed):
    """Generate rows for all twelve tables, keyed by table name."""
    tables = _EdgeCaseSiteGenerator(Random(seed)).tables()
    _add_constraint_violating_practice(tables)
    _add_unmapped_facility(tables, 80, "UNKNOWN", {80: "Cardiology"})
    return tables


def _add_constraint_violating_practice(tables):
    """Add a facility, mapped to one interface per family, whose gaps violate every constraint."""
    code = "TAKEN-OVER1"
    _add_unmapped_facility(tables, 70, code, {70: None, 71: "é" * 61})
    tables["lab_facility_links"].append({"interface_id": 4, "facility_id": 70})
    tables["pm_codes"].append(
        {
            "code_id": -70,
            "interface_id": 2,
            "item_id": 70,
            "external_code": code,
            "flag": "F",
        }
    )


def _add_unmapped_facility(tables, facility_id, code, specialty_by_provider):
    """Add a facility that is not mapped to any interface, with one active provider per specialty."""
    tables["facilities"].append(
        {
            "facility_id": facility_id,
            "code": code,
            "hl7_id": code,
            "pos": 11,
            "deleted": 0,
        }
    )
    for provider_id, specialty in specialty_by_provider.items():
        workplace_key = {"provider_id": provider_id, "facility_id": facility_id}
        tables["providers"].append(
            {**workplace_key, "npi": "1700000004", "specialty": specialty}
        )
        tables["users"].append(
            {
                "user_id": provider_id,
                "last_name": "Neu",
                "status": 0,
                "user_type": 1,
                "deleted": 0,
            }
        )
        encounter = {
            "enc_ts": datetime(2024, 4, 2),
            "enc_type": 1,
            "status": "PEN",
            "deleted": 0,
        }
        tables["encounters"].append(
            {"encounter_id": -provider_id, **workplace_key, **encounter}
        )


def _facility_code(facility_id):
    return f"F{facility_id % 1000}"


class _EdgeCaseSiteGenerator:
    def __init__(self, rng):
        self.random = rng
        self.pick = rng.choice
        self.npis = {
            p: self.mostly(f"1{abs(p) % 997:03}456789", EDGE_CASE_NPIS, 0.65)
            for p in PROVIDER_IDS
        }
        self.homes = {
            p: self.mostly(self.pick(FACILITY_IDS + [1] * 6), [0, None, 404])
            for p in PROVIDER_IDS
        }

    def mostly(self, default, alternatives, default_probability=0.9):
        return (
            default
            if self.random.random() < default_probability
            else self.pick(alternatives)
        )

    def provider(self):
        return self.mostly(self.pick(PROVIDER_IDS), [1, 1, 1, 1, 2, None, 404], 0.7)

    def time(self):
        return self.pick(BOUNDARY_TIMESTAMPS) + self.mostly(
            timedelta(0), TIME_GAPS, 0.5
        )

    def code(self, provider_id):
        npi = self.npis.get(provider_id) or "0"
        typos = [
            npi.swapcase() + " ",
            f" {npi}",
            f"{npi}\xa0",
            npi[1:],
            npi[:-2] + npi[-2:][::-1],
            f"é{npi[1:]}",
        ]
        return self.mostly(
            npi,
            [*typos, None, "", " ", "TBD", "tbd ", self.npis[self.pick(PROVIDER_IDS)]],
            0.5,
        )

    def ids(self, count):
        return self.random.sample(
            [*range(-3, 2 * count), *range(LARGE_ID, LARGE_ID + 20)], count
        )

    def tables(self):
        codes_by_family = {"pm": self.codes("external_code"), "lab": self.codes("code")}
        queue = [
            self.queue_row(queue_id, codes_by_family) for queue_id in self.ids(500)
        ]
        encounters = [self.encounter(encounter_id) for encounter_id in self.ids(700)]
        audit_log = [self.audit_entry(self.pick(queue)) for _ in range(1200)]
        return {
            "providers": [
                self.provider_row(provider_id) for provider_id in PROVIDER_IDS
            ],
            "users": self.users(),
            "group_members": [
                {
                    "user_id": self.pick([*PROVIDER_IDS[4:], None]),
                    "group_id": self.pick([58, 7, 7, None]),
                }
                for _ in range(14)
            ],
            "facilities": [self.facility(facility_id) for facility_id in FACILITY_IDS],
            "encounters": encounters + self.random.choices(encounters, k=120),
            "pm_interfaces": self.interfaces(
                ["AdtFeed", "adtfeed ", "AdtFeed", " AdtFeed", None, "ADTFEED"]
            ),
            "lab_interfaces": self.interfaces(
                ["R9_demo_OG", "r\nDEMO𝒆og2", "R_demo_OG", "RdemoOG", None, "Rdemo-OG"]
            ),
            "lab_facility_links": [
                {
                    "interface_id": self.pick(INTERFACE_IDS),
                    "facility_id": self.pick([*FACILITY_IDS, 1, 404, None]),
                }
                for _ in range(50)
            ],
            "pm_codes": codes_by_family["pm"],
            "lab_codes": codes_by_family["lab"],
            "mapping_queue": queue,
            "audit_log": audit_log + self.random.choices(audit_log, k=100),
        }

    def provider_row(self, provider_id):
        return {
            "provider_id": provider_id,
            "facility_id": self.homes[provider_id],
            "npi": self.npis[provider_id],
            "hl7_id": self.mostly(
                self.npis[provider_id],
                [self.code(provider_id), self.code(provider_id + 1)],
                0.6,
            ),
            "specialty": self.pick(SPECIALTIES),
        }

    def users(self):
        user_rows = [
            {
                "user_id": user_id,
                "user_name": f"user{user_id}",
                "last_name": self.pick(SURNAMES),
                "first_name": self.mostly("Ida", ["IDA ", "Idá", "", None], 0.7),
                "status": self.mostly(0, [1, None], 0.95),
                "user_type": self.mostly(1, [2, None], 0.95),
                "deleted": self.mostly(0, [1, None], 0.95),
            }
            for user_id in [*PROVIDER_IDS[:20], *PROVIDER_IDS[22:], 404]
        ]
        logins = [
            (500, "system_user", 1),
            (501, " system_user", 0),
            (502, "SYSTEM_USER ", 0),
            (503, "system_user", 0),
        ]
        return user_rows + [
            {"user_id": user, "user_name": name, "deleted": deleted}
            for user, name, deleted in logins
        ]

    def facility(self, facility_id):
        code = _facility_code(facility_id)
        return {
            "facility_id": facility_id,
            "name": self.pick(['The "North"\nClinic', "", None]),
            "code": self.mostly(code, [f"{code.lower()}  ", "ZZ1", "", None], 0.85),
            "pos": self.mostly(11, [21, None], 0.95),
            "hl7_id": self.mostly(
                code, [f"{code.lower()} ", f" {code}", " ", None], 0.75
            ),
            "deleted": self.mostly(0, [1, None], 0.95),
        }

    @staticmethod
    def interfaces(names):
        states = {1: 0, 2: 0, 3: 1, 4: 0, 5: None, LARGE_ID: 0}
        return [
            {"interface_id": i, "name": name, "deleted": states[i]}
            for i, name in zip(states, names, strict=True)
        ]

    def encounter(self, encounter_id):
        provider_id = self.provider()
        return {
            "encounter_id": encounter_id,
            "provider_id": provider_id,
            "facility_id": self.mostly(
                self.homes.get(provider_id, 1), [*FACILITY_IDS, 0, None], 0.7
            ),
            "enc_ts": self.mostly(self.time(), [None], 0.97),
            "enc_type": self.mostly(1, [2, None]),
            "status": self.mostly("PEN", ["CANC", "canc ", " CANC", "", None], 0.7),
            "deleted": self.mostly(0, [1, None]),
        }

    def codes(self, code_col):
        rows = []
        for code_id in self.ids(330):
            if self.random.random() < 0.3:
                item_id = self.pick([*FACILITY_IDS, 1, 404])
                flag = self.pick(["F", "F", "f "])
                code = self.mostly(
                    _facility_code(item_id), [f"f{item_id} ", "", None, "other"], 0.8
                )
            else:
                item_id, flag = self.provider(), self.pick(FLAGS)
                code = self.code(item_id)
            row = {
                "code_id": code_id,
                "interface_id": self.pick(INTERFACE_IDS),
                "item_id": item_id,
                "flag": flag,
            }
            rows.append(
                {
                    **row,
                    code_col: code,
                    "internal_code": self.mostly(code, [None, ""], 0.8),
                    "prev_code": "old",
                }
            )
        return rows

    def queue_row(self, queue_id, codes_by_family):
        family = self.pick(["pm", "lab"])
        target = self.pick(codes_by_family[family])
        provider_id = self.mostly(target["item_id"], [self.provider()], 0.6)
        code = self.mostly(self.code(provider_id), ["y" * 61, "y" * 60 + " "], 0.97)
        created_at = self.time()
        return {
            "queue_id": queue_id,
            "mapping_type": self.mostly(
                f"{family.title()}Codes",
                [f"{family}CODES ", f" {family}codes", None],
                0.8,
            ),
            "action_type": self.pick(["Insert", "Update", "insert ", None]),
            "provider_id": provider_id,
            "facility_id": self.homes.get(provider_id),
            # The other family's columns may also be populated.
            "pm_code_id": self.mostly(None, [5]),
            "lab_interface_id": self.mostly(None, [1]),
            f"{family}_interface_id": self.mostly(
                target["interface_id"], INTERFACE_IDS
            ),
            f"{family}_code_id": self.pick(
                [
                    None,
                    None,
                    None,
                    target["code_id"],
                    target["code_id"],
                    7,
                    LARGE_ID + 21,
                ]
            ),
            "pm_external_code" if family == "pm" else "lab_code": code,
            "pm_internal_code": self.mostly(code, [None]),
            f"{family}_flag": self.mostly("D", [*FLAGS, "toolong"], 0.7),
            "provider_hl7_id": self.mostly(code, [None, "other"], 0.8),
            "is_implemented": self.pick([0, 0, 0, 1, 1, 1, 1, 2]),
            "created_at": created_at,
            "modified_at": self.mostly(created_at + self.pick(TIME_GAPS), [None]),
        }

    def audit_entry(self, action):
        is_pm = "pm_external_code" in action
        applied_at = (action["modified_at"] or action["created_at"]).replace(tzinfo=UTC)
        local_ts = applied_at.astimezone(ZoneInfo("America/Chicago")).replace(
            tzinfo=None
        )
        value = (
            f"{action['pm_external_code'] or ''}:{action['provider_hl7_id'] or ''}"
            if is_pm
            else action["lab_code"]
        )
        return {
            "interface_id": action["pm_interface_id" if is_pm else "lab_interface_id"],
            "interface_type": self.mostly(int(is_pm), [0, 1, 2, None]),
            "user_id": self.pick([500, 502, 502, None, 501, 1, 1, 2, 999]),
            "updated_at": self.mostly(
                local_ts + self.mostly(timedelta(0), TIME_GAPS, 0.2),
                [None, self.time(), self.time()],
            ),
            "flag": self.pick(FLAGS),
            "value": self.mostly(value, [None, self.code(action["provider_id"])], 0.7),
            "key_field": action["provider_id"],
        }
