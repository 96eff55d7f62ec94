"""Equivalent DuckDB SQL for the batch queries. Each constant is named after its query."""

from kinloom.functions.equivalent_sql import (
    EMAIL,
    LATEST_STATES,
    PHONE,
    normalize_text,
    utc_midnight,
    get_string_field,
    title_case,
    trimmed,
    utc_date,
)

MASTER_PROFILES = f"""
WITH rows AS (
  SELECT user_id, {EMAIL} AS email_normalized, {title_case("first_name")} AS first_name_std,
         {title_case("last_name")} AS last_name_std
  FROM crm_profiles)
SELECT row_number() OVER (ORDER BY user_id, email_normalized NULLS LAST, first_name_std NULLS LAST,
                          last_name_std NULLS LAST) AS profile_id,
       email_normalized, first_name_std, last_name_std, DATE '2025-07-01' AS ingest_date,
       CAST(profile_id AS VARCHAR) AS profile_id_str
FROM rows
"""

RESOLVE_IDENTITIES = f"""
WITH master AS ({MASTER_PROFILES}),
seen AS (
  SELECT {EMAIL} AS email_normalized, 'orders' AS source_system FROM shop_orders
  UNION SELECT {EMAIL}, 'marketing' FROM marketing_events
  UNION SELECT {EMAIL}, 'clickstream' FROM web_events)
SELECT profile_id, email_normalized, source_system, 1.0::DOUBLE AS match_score FROM master
       JOIN seen USING (email_normalized)
UNION ALL SELECT profile_id, email_normalized, 'crm', 1.0 FROM master
"""

_AS_TEXT = """profile_id::VARCHAR AS profile_id, email_normalized, first_name_std, last_name_std,
              ingest_date::VARCHAR AS ingest_date"""
_ITEM = """json_merge_patch('{}', json_object('profile_id', profile_id, 'email_normalized', email_normalized,
  'first_name_std', first_name_std, 'last_name_std', last_name_std, 'ingest_date', ingest_date))::VARCHAR"""

PUBLISH_PROFILES = f"""
WITH master AS ({MASTER_PROFILES})
SELECT *, {_ITEM} AS item
FROM (SELECT {_AS_TEXT} FROM master
      UNION ALL SELECT {_AS_TEXT} FROM profile_store ANTI JOIN master USING (profile_id))
"""

LOOKUP_PROFILES = f"""
SELECT request_id, path_id, CASE WHEN profile_id IS NULL THEN 404 ELSE 200 END AS status_code,
       email_normalized, first_name_std, last_name_std, ingest_date,
       CASE WHEN profile_id IS NULL THEN '{{"error": "Customer not found"}}' ELSE {_ITEM} END AS body
FROM lookup_requests LEFT JOIN (SELECT {_AS_TEXT} FROM profile_store) ON path_id = profile_id
"""

STABLE_PROFILE_IDS = """
SELECT user_id, min(profile_id) AS profile_id, false AS is_new
FROM profile_store SEMI JOIN crm_profiles USING (user_id) GROUP BY user_id
UNION ALL
SELECT user_id, (SELECT coalesce(max(profile_id), 0) FROM profile_store) + row_number() OVER (ORDER BY user_id), true
FROM (SELECT DISTINCT user_id FROM crm_profiles ANTI JOIN profile_store USING (user_id))
"""

DATABASE_TO_SERVED_PROFILES = f"""
WITH customers AS (
  SELECT row_key AS user_id, {normalize_text(get_string_field("row_json", "email"))} AS email_normalized,
         {title_case(get_string_field("row_json", "first_name"))} AS first_name_std,
         {title_case(get_string_field("row_json", "last_name"))} AS last_name_std,
         (SELECT min(profile_id) FROM profile_store WHERE profile_store.user_id = row_key) AS known_id
  FROM ({LATEST_STATES}) WHERE db_schema = 'crm' AND db_table = 'customers' AND NOT is_deleted),
written AS (
  SELECT coalesce(known_id, (SELECT coalesce(max(profile_id), 0) FROM profile_store)
                            + row_number() OVER (PARTITION BY known_id ORDER BY user_id)) AS profile_id,
         user_id, email_normalized, first_name_std, last_name_std, DATE '2025-07-01' AS ingest_date,
         CASE WHEN known_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
  FROM customers c
  ANTI JOIN profile_store s ON s.profile_id = known_id AND [s.email_normalized, s.first_name_std, s.last_name_std]
       IS NOT DISTINCT FROM [c.email_normalized, c.first_name_std, c.last_name_std])
FROM written UNION ALL BY NAME SELECT *, 'kept' AS action FROM profile_store ANTI JOIN written USING (profile_id)
"""

LINK_SOURCES_BY_USER_ID = f"""
SELECT {trimmed("id")} AS user_id, source_system, count(*) AS source_rows, 1.0::DOUBLE AS match_score
FROM (SELECT user_id AS id, 'crm' AS source_system FROM crm_profiles
      UNION ALL SELECT user_id, 'orders' FROM shop_orders
      UNION ALL SELECT user_id, 'marketing' FROM marketing_events
      UNION ALL SELECT user_id, 'clickstream' FROM web_events
      UNION ALL SELECT user_id, 'mobile' FROM mobile_events)
WHERE {trimmed("id")} <> '' AND {trimmed("id")} IN (SELECT {trimmed("c.user_id")} FROM crm_profiles c)
GROUP BY 1, 2
"""

STITCH_CONTACTS = f"""
SELECT c.user_id AS crm_user_id, w.event_id, coalesce(c.email, w.email) AS match_email,
       coalesce(c.phone, w.phone, '') AS match_phone, coalesce(c.email, w.email, c.phone, w.phone) AS primary_id
FROM (SELECT user_id, {EMAIL} AS email, {PHONE} AS phone FROM crm_profiles) c
FULL JOIN (SELECT event_id, {EMAIL} AS email, {PHONE} AS phone FROM web_events) w ON c.email = w.email
"""


def _golden_records_sql(predicate: str = "true") -> str:
    contact_columns = (
        f"{EMAIL} AS email, {PHONE} AS phone, coalesce({EMAIL}, {PHONE}) AS primary_id"
    )
    return f"""
WITH crm AS (
  SELECT {trimmed("user_id")} AS user_id, {trimmed("first_name")} AS first_name,
         {trimmed("last_name")} AS last_name, {contact_columns}
  FROM crm_profiles WHERE {predicate}),
contacts AS (
  SELECT primary_id, list_sort(list_distinct(list(email))) AS emails, list_sort(list_distinct(list(phone))) AS phones
  FROM (SELECT email, phone, primary_id FROM crm UNION ALL SELECT {contact_columns} FROM web_events WHERE {predicate})
  WHERE primary_id IS NOT NULL GROUP BY primary_id),
names AS (
  SELECT primary_id, first_name, last_name FROM crm
  QUALIFY row_number() OVER (PARTITION BY primary_id ORDER BY user_id, first_name NULLS LAST,
         last_name NULLS LAST) = 1),
bought AS (
  SELECT primary_id, list(order_id ORDER BY order_id) AS orders
  FROM (SELECT DISTINCT primary_id, user_id FROM crm) c JOIN shop_orders o ON c.user_id = {trimmed("o.user_id")}
  WHERE {predicate} GROUP BY primary_id)
SELECT primary_id, first_name, last_name, emails, phones, bought.orders
FROM contacts LEFT JOIN names USING (primary_id) LEFT JOIN bought USING (primary_id)
"""


GOLDEN_RECORDS = _golden_records_sql()

GOLDEN_RECORD_ORDERS = f"""
SELECT primary_id, order_id, count(*) AS row_count
FROM (SELECT primary_id, unnest(orders) AS order_id FROM ({GOLDEN_RECORDS})) GROUP BY ALL
"""

UNRESOLVED_CONTACTS = f"""
SELECT 'crm' AS source_system, user_id, NULL AS event_id FROM crm_profiles WHERE coalesce({EMAIL}, {PHONE}) IS NULL
UNION ALL SELECT 'clickstream', user_id, event_id FROM web_events WHERE coalesce({EMAIL}, {PHONE}) IS NULL
"""

ENRICHED_PROFILES = f"SELECT *, coalesce(len(g.orders) > 2, false) AS high_value_flag FROM ({GOLDEN_RECORDS}) g"

INCREMENTAL_GOLDEN_RECORDS = f"""
SELECT n.primary_id, CASE WHEN o.primary_id IS NULL THEN 'new' ELSE 'changed' END AS change_type, n.phones,
       coalesce(len(n.orders), 0) AS order_count, coalesce(len(n.orders), 0) > 2 AS high_value_flag
FROM ({GOLDEN_RECORDS}) n
LEFT JOIN ({_golden_records_sql(f"coalesce(ingestion_timestamp < {utc_midnight('2025-06-01')}, true)")}) o
  ON n.primary_id = o.primary_id
WHERE o.primary_id IS NULL OR n.phones <> o.phones OR len(n.orders) IS DISTINCT FROM len(o.orders)
"""


def _address_field_sql(field: str) -> str:
    return f"nullif(upper(regexp_replace({trimmed(f'address.{field}')}, ' +', ' ', 'g')), '') AS {field}"


SPLIT_ADDRESSES = f"""
WITH addresses AS (
  SELECT DISTINCT user_id, {_address_field_sql("line1")}, {_address_field_sql("city")},
         nullif(upper(replace(address.postal_code, ' ', '')), '') AS postal_code, {_address_field_sql("country")}
  FROM crm_profiles),
forms AS (
  SELECT *, regexp_extract(line1, '(?s)^([0-9]+)-([0-9]+[A-Z]?) (.+)$', ['u', 'n', 's']) AS dashed,
         regexp_extract(line1, '(?s)^([0-9]+[A-Z]?) (.+)(?:, APT| UNIT) ([0-9]+)$', ['n', 's', 'u']) AS suffixed,
         regexp_extract(line1, '(?s)^([0-9]+[A-Z]?) (.+)$', ['n', 's']) AS plain
  FROM addresses WHERE line1 IS NOT NULL)
SELECT user_id, line1, city, postal_code, country, nullif(regexp_extract(line1, '^PO BOX ([0-9]+)$', 1), '') AS po_box,
       coalesce(nullif(dashed.u, ''), nullif(suffixed.u, '')) AS unit,
       coalesce(nullif(dashed.n, ''), nullif(plain.n, '')) AS house_number,
       coalesce(nullif(dashed.s, ''), nullif(suffixed.s, ''), nullif(plain.s, '')) AS street
FROM forms
"""

NAME_BLOCK_SIZES = f"""
SELECT lname_bucket, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       CASE WHEN lname_bucket IS NULL THEN 0 ELSE user_count * (user_count - 1) // 2 END AS candidate_pairs
FROM (SELECT user_id, nullif(lower({trimmed("last_name")}[:1]), '') AS lname_bucket FROM crm_profiles)
GROUP BY lname_bucket
"""

SHARED_CONTACTS = f"""
SELECT contact_type, contact_value, count(DISTINCT user_id) AS user_count,
       list_sort(list(DISTINCT user_id)) AS user_ids, count(DISTINCT {normalize_text("last_name")}) AS last_name_count
FROM (SELECT 'email' AS contact_type, {EMAIL} AS contact_value, user_id, last_name FROM crm_profiles
      UNION ALL SELECT 'phone', {PHONE}, user_id, last_name FROM crm_profiles)
WHERE contact_value IS NOT NULL GROUP BY 1, 2 HAVING user_count > 1
"""

SNAPSHOT_TABLES = "SELECT db_schema, db_table, row_key, row_json FROM db_snapshot WHERE db_schema = 'crm'"

APPLY_CHANGES = (
    f"SELECT * EXCLUDE (is_deleted) FROM ({LATEST_STATES}) WHERE NOT is_deleted"
)

RETAIN_CHANGES = f"""
SELECT seq, db_schema, db_table, row_key, op, row_json, {utc_date("landed_at")} AS landed_date
FROM db_changes WHERE landed_at >= {utc_midnight("2025-06-24")}
"""

CHANGE_HISTORY = """
WITH entries AS (
  SELECT *, lead(committed_at) OVER entry AS valid_to, lead(op) OVER entry IS NULL AS is_current
  FROM (SELECT db_schema, db_table, row_key, row_json, seq, op, committed_at FROM db_changes
        UNION SELECT db_schema, db_table, row_key, row_json, NULL, 'L', NULL FROM db_snapshot)
  WINDOW entry AS (PARTITION BY db_schema, db_table, row_key ORDER BY seq NULLS FIRST))
SELECT db_schema, db_table, row_key,
       row_number() OVER (PARTITION BY db_schema, db_table, row_key ORDER BY seq NULLS FIRST) AS version_no,
       row_json, committed_at AS valid_from, valid_to, is_current
FROM entries WHERE op <> 'D'
"""
