"""Small edge-case input tables with nulls, ties, duplicates, boundary timestamps and hot keys.

All people, contact details and corrupted payloads are synthetic test data.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from kinloom.operators.schemas import REGISTRY

DAYS = [
    datetime(2025, month, day, tzinfo=UTC)
    for month, day in ((1, 1), (3, 9), (5, 1), (6, 1), (6, 24), (6, 30))
]
TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 30, 60, 135, 24 * 60, 168 * 60)
]
TIMES = [
    day + offset + timedelta(microseconds=micros)
    for day in DAYS
    for offset in TIME_OFFSETS
    for micros in (-1, 0, 0, 1)
]
USERS = (
    ["user-1"] * 14
    + [f"user-{number}" for number in range(2, 24)]
    + [" user-2", "user-3 ", "", " ", "usér", "u:x"]
)
EMAILS = (
    ["desk@example.com"] * 6
    + [f"p{n}@example.com" for n in range(40)]
    + [" P1@Example.com ", "p2@example.com\t", "", " "]
)
PHONES = (
    ["0000000000"] * 3
    + [f"(555) 010-{n:04}" for n in range(60)]
    + ["+1 555 010 0001 x2", "n/a", "", "５５５"]
)
FIRST_NAMES = [
    "ada",
    " Ada ",
    "ADDA",
    "mary-jane",
    "Zoë",
    "Zoe",
    "ann  marie",
    "\tbo",
    "",
    " ",
    "🎁li",
]
LAST_NAMES = [
    "o'BRIEN",
    "obrien",
    "O'Brian ",
    "Øster",
    "Иванова",
    "van der berg",
    "vander berg",
    "",
    " ",
    "𝒳u",
]
STREETS = [
    "po box 12",
    "3-14b  Elm St",
    "14 elm st, apt 3",
    "14 Elm St unit 3",
    "14 ELM ST.",
    "14 ",
    "Elm",
    "",
    "7 a\nb",
]
CHANNELS = ["email", " Email ", "sms", "post", " "]
PRODUCTS = [f"sku-{number}" for number in range(14)]
PROPERTIES = [
    json.dumps({"product_id": product}) for product in [*PRODUCTS[:6] * 3, 7, None, ""]
] + ["{}", "[1]", "{oops", ""]
TABLE_NAMES = [("crm", "customers")] * 3 + [
    ("crm", "a b/c=%"),
    ("crm_archive", "customers"),
    ("CRM", "007"),
    ("crm", ""),
]
UUID = "0a1b2c3d-0000-4000-8000-00000000abCD"
VALUES_BY_FORMAT = {
    "uuid": [UUID] * 4 + [UUID + "\n", "{" + UUID + "}", "", " "],
    "email": ["a@b.c"] * 3
    + [
        " A@B.c ",
        "a@b",
        "a@.c",
        "a@..c",
        "a@b.",
        "a@b..",
        "@b.c",
        "a@b@c.d",
        "a b@c.d",
        "é @b.c",
    ],
    "date-time": [
        "2025-03-09T02:30:00Z",
        "2025-03-09T02:30:00.1234567891-18:00",
        "2024-02-29T23:59:59.5+05:30",
    ]
    * 3
    + [
        "2025-02-30T00:00:00Z",
        "2025-03-09T24:00:00Z",
        "2025-03-09T10:00:00+18:01",
        "2025-03-09T10:00:00",
        "2025",
        "",
    ],
}
EDGE_CASE_VALUES = [
    None,
    True,
    7,
    2.0,
    2.5,
    "7",
    "",
    [],
    [1, None],
    {},
    {"city": None, "line1": 5},
    '{"city":"x"}',
    "V1",
]
BODIES = [
    *(
        "",
        " \n",
        "[]",
        "[1]",
        "{}",
        "7",
        "null",
        '"text"',
        "[1] x",
        "[1,]",
        "['a']",
        "\ufeff[]",
        "<html>",
        "a,b\n1,2",
    ),
    '[{"user_id": "a", "user_id": "b", "score": NaN, "email": " A@X.y "}, 3, {"user_id": 5, "Email": "z@x.y"}]',
    '\r\n [\n {"user_id": "", "first_name": "o\'NEIL mary-jane", "email": "", "last_name": {"k": [1]}}\n]\t',
    '[{"FirstName": " lo ", "LastName": null, "email_normalized": " Kept "}]',
    '{"user_id": "l1", "schema_name": "s"}\r\n\n{"user_id": "l2\u2028"}\n',
    '{"user_id": "l1"}\n[2]',
    '{"a": 1, "a": 2, "b": Infinity}',
    '{"event_id":"e","t":"}{ \\" \\\\"}{"user_id":{"n":{}}} \n{\n"user_id":"u"}{"event_id":"cut',
    '[{"user_id": "cut',
]


def _generate_value(choice, schema):
    if schema.properties:
        included_fields = {
            key: field
            for key, field in schema.properties.items()
            if key in schema.required or choice([0, 1, 1])
        }
        return {
            key: _generate_value(choice, field)
            for key, field in included_fields.items()
        }
    if schema.items:
        return [
            _generate_value(choice, schema.items) for _ in range(choice([0, 1, 2, 12]))
        ]
    values_by_type = {
        "integer": [1, 2.0, -3],
        "number": [0, 12.5, -1e-7],
        "object": [
            {},
            {"product_id": 3},
            {"product_id": "sku-é", "deep": {"a": [1, "1", None, False]}},
        ],
    }
    allowed_values = [schema.const] if schema.const else schema.enum
    values = (
        allowed_values
        or VALUES_BY_FORMAT.get(schema.format)
        or values_by_type.get(schema.types[0], USERS + FIRST_NAMES + PHONES[-4:])
    )
    return choice([*values, *[None] * 4 * ("null" in schema.types)])


def _corrupt_value(choice, value):
    if not value or not isinstance(value, (dict, list)):
        return choice(EDGE_CASE_VALUES)
    target_key = choice(list(value) if isinstance(value, dict) else range(len(value)))
    if isinstance(value, dict):
        target_key = choice(
            [target_key, *(key for key in ("items", "address") if key in value)]
        )
        if choice([0, 0, 1]):
            return {
                choice([key, key.upper(), "a.b c"]) if key == target_key else key: child
                for key, child in value.items()
            }
    corrupted = value.copy()
    corrupted[target_key] = (
        _corrupt_value(choice, value[target_key])
        if choice([0, 1, 1])
        else choice(EDGE_CASE_VALUES)
    )
    return corrupted


def _generate_payload(choice, source):
    if not choice(range(14)):
        return choice(
            [
                "",
                " ",
                "null",
                "[]",
                "7",
                '"{}"',
                "{}",
                '{"user_id": "cut',
                "{'a': 1}",
                '[{"user_id": "u"}]',
            ]
        )
    record = _generate_value(
        choice, REGISTRY.get((source, "v1"), REGISTRY["orders", "v1"])
    )
    for _ in range(choice([0, 0, 0, 1, 1, 3])):
        record = _corrupt_value(choice, record)
    return json.dumps(record, ensure_ascii=choice([True, False]), separators=(",", ":"))


def _generate_tables(choice):
    def choice_or_null(values):
        return choice(values) if choice(range(7)) else None

    def generate_with_duplicates(count, row_factory):
        rows = [row_factory() for _ in range(count)]
        return rows + [choice(rows[:12]) for _ in range(count // 4)]

    def make_event(source, **columns):
        event_types = REGISTRY[source, "v1"].properties["event_type"].enum
        return {
            "event_id": f"e{choice(range(400))}",
            "schema_name": source,
            "schema_version": "v1",
            "user_id": choice_or_null(USERS + [None] * 8 + ["guest"]),
            "event_type": (
                choice_or_null(event_types)
                if source == "marketing"
                else choice(event_types)
            ),
            "event_timestamp": choice_or_null(TIMES),
            "ingestion_timestamp": choice_or_null(TIMES),
            "email": choice_or_null(EMAILS + [None] * 90 + ["guest@example.org"]),
            "properties": choice_or_null(PROPERTIES),
            **columns,
        }

    def make_crm_profile():
        address = {
            "line1": choice_or_null(STREETS),
            "city": choice_or_null([" new  town", ""]),
            "postal_code": choice_or_null(["a1 b", "A1B", " "]),
        }
        return {
            "user_id": choice(USERS + [f"other-{number}" for number in range(60)]),
            "first_name": choice_or_null(FIRST_NAMES),
            "last_name": choice_or_null(LAST_NAMES),
            "email": choice_or_null(EMAILS + [None] * 30),
            "phone": choice_or_null(PHONES + [None] * 30),
            "address": choice_or_null([address]),
            "loyalty_tier": choice_or_null(["gold", " Gold", "bronze", ""]),
            **{
                name: choice_or_null(TIMES[::5])
                for name in ("created_at", "updated_at", "ingestion_timestamp")
            },
        }

    def make_order():
        def make_line_item():
            return choice_or_null(
                [
                    {
                        "product_id": choice_or_null(PRODUCTS),
                        "quantity": choice_or_null([1, 2]),
                        "price": choice_or_null([1.005, 10.0]),
                    }
                ]
            )

        return {
            "order_id": f"o{choice(range(150))}",
            "user_id": choice_or_null(USERS),
            "order_date": choice_or_null(TIMES),
            "total_amount": choice_or_null([1.005, 1.0, 10.0, -0.125, 0.285, 20.0]),
            "status": choice_or_null(["paid", "created", "shipped", "cancelled"]),
            "items": choice_or_null(
                [[make_line_item() for _ in range(choice([0, 1, 1, 3]))]]
            ),
            "ingestion_timestamp": choice_or_null(TIMES[::20]),
            "email": choice_or_null(EMAILS),
        }

    def make_db_row():
        db_schema, db_table = choice(TABLE_NAMES)
        row_json = choice(
            [json.dumps({"email": choice_or_null(EMAILS + [5])})] * 5
            + ["", "not json\n"]
        )
        return {
            "db_schema": db_schema,
            "db_table": db_table,
            "row_key": choice(USERS),
            "row_json": row_json,
        }

    def make_consent_row():
        values = {
            "user_id": choice_or_null([*USERS, 7]),
            "channel": choice_or_null(CHANNELS),
            "granted": choice_or_null([True, False, "true"]),
        }
        key = {
            "db_schema": "crm",
            "db_table": "consents",
            "row_key": str(choice(range(90))),
        }
        return {**key, "row_json": json.dumps(values)}

    def make_cdc_event(seq, row_factory=make_db_row):
        row = row_factory()
        timestamps = {"committed_at": choice(TIMES), "landed_at": choice(TIMES[-52::7])}
        return {
            **row,
            **timestamps,
            "seq": seq,
            "op": choice("IUUD"),
            "row_json": choice_or_null([row["row_json"]]),
        }

    def make_inbound_record(record_id):
        source = choice(
            [name for name, _ in REGISTRY] * 4 + ["support_tickets", "Orders"]
        )
        envelope = {
            "record_id": record_id,
            "source_name": source,
            "source_version": choice(["v1"] * 12 + ["v2"]),
        }
        return {
            **envelope,
            "received_at": choice(TIMES),
            "payload": _generate_payload(choice, source),
        }

    def make_stored_profile(profile_id):
        names = {
            "first_name_std": choice_or_null(FIRST_NAMES),
            "last_name_std": choice_or_null(LAST_NAMES),
        }
        identifiers = {
            "user_id": choice_or_null(
                USERS + ["gone", *(f"other-{n}" for n in range(40))]
            ),
            "email_normalized": choice_or_null(EMAILS),
        }
        return {
            "profile_id": profile_id,
            **identifiers,
            **names,
            "ingest_date": choice_or_null([date(2025, 1, 2)]),
        }

    def make_match_review(review_id):
        pair = {"user_id_a": choice(USERS), "user_id_b": choice(USERS + ["gone"])}
        return {
            "review_id": review_id,
            **pair,
            "same_person": choice_or_null([True, False]),
            "reviewed_at": choice(TIMES),
        }

    cdc_events = [make_cdc_event(seq**3) for seq in range(-5, 160)]
    prefixes = [
        "batch/crm/",
        "batch/crm/batch/new ",
        "batch/",
        "Batch/crm/",
        "feed/marketing/",
        "streaming/raw/1/",
    ]
    files = {
        f"{prefix}{number}.json": body
        for prefix in prefixes
        for number, body in enumerate(BODIES)
    }
    files |= {f"batch/bad/{number}.csv.gz": "a,b" for number in range(7)}
    files |= {
        "batch/old crm/_a%20.json": '[{"Email": " A@B.c", "FirstName": "x"}, {"user_id": true}]'
    }
    session_ids = ["s0"] * 12 + [f"s{number}" for number in range(40)]
    device_ids = ["device-000000000000", "d0", "d0", "d0", "d1", "d2", ""]
    path_ids = [
        "3",
        "3",
        "3",
        "03",
        " 3",
        "+3",
        "3.0",
        "-3",
        "0",
        "",
        "x",
        "9" * 30,
        "1",
        "297",
    ]
    tables = {
        "crm_profiles": generate_with_duplicates(140, make_crm_profile),
        "shop_orders": generate_with_duplicates(240, make_order),
        "web_events": generate_with_duplicates(
            500,
            lambda: make_event(
                "web_clickstream",
                session_id=choice(session_ids),
                page_url=choice("/é~Z"),
                phone=choice_or_null(PHONES),
            ),
        ),
        "mobile_events": generate_with_duplicates(
            200, lambda: make_event("mobile_events", device_id=choice(device_ids))
        ),
        "marketing_events": generate_with_duplicates(
            400,
            lambda: make_event(
                "marketing", campaign_id=choice_or_null(["c1", "c1", "c2", "c10", ""])
            ),
        ),
        "inbound_records": [
            make_inbound_record(record_id) for record_id in range(1500)
        ],
        "inbound_files": [
            {"object_key": key, "arrived_at": choice(TIMES[:40]), "body": body}
            for key, body in files.items()
        ],
        "db_snapshot": list(
            {
                tuple(row.values())[:3]: row
                for row in generate_with_duplicates(60, make_db_row)
            }.values()
        ),
        "db_changes": cdc_events + cdc_events[::7],
        "profile_store": [
            make_stored_profile(profile_id) for profile_id in range(-3, 300, 3)
        ],
        "lookup_requests": [
            {"request_id": n, "requested_at": DAYS[0], "path_id": choice(path_ids)}
            for n in range(80)
        ],
        "match_reviews": [make_match_review(review_id) for review_id in range(80)],
    }
    tables["db_snapshot"] += {
        row["row_key"]: row for row in generate_with_duplicates(60, make_consent_row)
    }.values()
    tables["db_changes"] += [
        make_cdc_event(seq**3 + 2, make_consent_row) for seq in range(2, 100)
    ]
    for event in tables["marketing_events"]:
        event["channel"] = choice_or_null(CHANNELS)
    return tables


def write_edge_case_tables(output_dir, like, seed=1):
    """Write shuffled Parquet tables using the schemas in the ``like`` directory and return the output path."""
    rng = random.Random(seed)
    for name, records in _generate_tables(rng.choice).items():
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, pq.read_schema(f"{like}/{name}.parquet")),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)
