"""DuckDB SQL equivalents of the cleaning rules, used in the reference queries that tests compare against."""


def trimmed(text: str) -> str:
    return f"trim({text}, ' ')"


def normalize_text(text: str) -> str:
    return f"nullif(lower({trimmed(text)}), '')"


def title_case(text: str) -> str:
    words = f"string_split(lower({trimmed(text)}), ' ')"
    return f"array_to_string(list_transform({words}, lambda w: upper(w[:1]) || w[2:]), ' ')"


def utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def utc_month(timestamp: str) -> str:
    return f"CAST(date_trunc('month', {utc_date(timestamp)}) AS DATE)"


def utc_midnight(day: str) -> str:
    return f"TIMESTAMPTZ '{day} 00:00:00+00'"


def get_string_field(record: str, key: str) -> str:
    valid_json = f"CASE WHEN json_valid({record}) THEN {record} END"
    return f"CASE WHEN json_type({valid_json}, '$.{key}') = 'VARCHAR' THEN json_extract_string({valid_json}, '$.{key}') END"


EMAIL = normalize_text("email")
PHONE = "nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')"

LATEST_STATES = """
SELECT db_schema, db_table, row_key, CASE WHEN op <> 'D' THEN row_json END AS row_json,
       seq AS last_seq, op = 'D' AS is_deleted
FROM (SELECT db_schema, db_table, row_key, row_json, seq, op FROM db_changes
      UNION ALL SELECT db_schema, db_table, row_key, row_json, NULL, 'L' FROM db_snapshot)
QUALIFY row_number() OVER (PARTITION BY db_schema, db_table, row_key ORDER BY seq DESC NULLS LAST) = 1
"""
