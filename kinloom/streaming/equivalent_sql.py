"""DuckDB SQL equivalents of the streaming queries' final results. Each constant is named after its query."""

from kinloom.functions.equivalent_sql import (
    EMAIL,
    LATEST_STATES,
    normalize_text,
    title_case,
    trimmed,
    utc_date,
)

_EVENTS = """
(SELECT 'web' AS source_name, event_id, user_id, event_type, event_timestamp FROM web_events
 UNION ALL SELECT 'mobile', event_id, user_id, event_type, event_timestamp FROM mobile_events)"""

LAND_CHANGES = f"""
SELECT db_schema, db_table, row_key, op, seq, row_json, {utc_date("landed_at")} AS landed_date FROM db_changes
UNION ALL SELECT db_schema, db_table, row_key, 'L', NULL, row_json, NULL FROM db_snapshot
"""

STREAM_APPLY_CHANGES = LATEST_STATES

STREAM_UPSERT_PROFILES = f"""
SELECT user_id, {EMAIL} AS email_normalized, {title_case("first_name")} AS first_name_std,
       {title_case("last_name")} AS last_name_std, updated_at
FROM crm_profiles
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST,
       ingestion_timestamp DESC NULLS LAST,
  email_normalized DESC NULLS LAST, first_name_std DESC NULLS LAST, last_name_std DESC NULLS LAST) = 1
"""

STREAM_DEDUPE_EVENTS = f"SELECT DISTINCT * FROM {_EVENTS}"

STREAM_IDENTIFY_EVENTS = f"""
SELECT event_id, event_timestamp, coalesce(a.id, m.id) AS profile_id,
       CASE WHEN a.id IS NOT NULL THEN 'user_id' WHEN m.id IS NOT NULL THEN 'email' ELSE 'none' END AS matched_on
FROM web_events
LEFT JOIN (SELECT user_id, min(profile_id) AS id FROM profile_store GROUP BY 1) a USING (user_id)
LEFT JOIN (SELECT {normalize_text("email_normalized")} AS known, min(profile_id) AS id FROM profile_store GROUP BY 1) m
  ON m.known = {EMAIL}
"""

STREAM_HOURLY_ACTIVITY = f"""
SELECT to_timestamp(floor(epoch(event_timestamp) / 3600) * 3600) AS window_start, source_name, event_type,
       count(*) AS row_count, count(*) - count(user_id) AS anonymous_rows
FROM {_EVENTS} WHERE event_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_MOBILE_SESSIONS = """
WITH gaps AS (
  SELECT *, epoch_us(event_timestamp)
            - lag(epoch_us(event_timestamp)) OVER (PARTITION BY device_id ORDER BY event_timestamp) AS gap
  FROM mobile_events WHERE event_timestamp IS NOT NULL AND device_id <> 'device-000000000000'),
numbered AS (
  SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY device_id ORDER BY event_timestamp) AS visit
         FROM gaps)
SELECT device_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS row_count,
       bool_or(event_type = 'purchase') AS purchased
FROM numbered GROUP BY device_id, visit
"""

STREAM_HIGH_VALUE_FLAGS = f"""
SELECT {trimmed("user_id")} AS user_id, count(DISTINCT order_id) AS order_count, order_count > 2 AS high_value_flag,
       min(order_date) AS first_order_at, max(order_date) AS last_order_at
FROM shop_orders WHERE user_id IS NOT NULL GROUP BY 1
"""

STREAM_CLICK_TO_PURCHASE = """
SELECT DISTINCT c.user_id, c.campaign_id, c.event_id AS click_id, c.event_timestamp AS clicked_at,
       p.event_id AS purchase_id, p.event_timestamp AS purchased_at
FROM marketing_events c JOIN web_events p ON c.user_id = p.user_id
WHERE c.event_type IN ('email_click', 'sms_click') AND p.event_type = 'purchase'
  AND epoch_us(p.event_timestamp) - epoch_us(c.event_timestamp) BETWEEN 0 AND 3600000000
"""
