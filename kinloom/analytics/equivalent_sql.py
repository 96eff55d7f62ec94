"""Reference DuckDB SQL for the analytics reports. Each constant is named after the corresponding query."""

from kinloom.analytics.privacy import ACCOUNT_IN_TEXT, EMAIL_IN_TEXT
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
    utc_month,
)

_CLICK = "event_type IN ('email_click', 'sms_click')"
_SEND = "event_type IN ('email_sent', 'sms_sent')"
_EVENTS = """
(SELECT 'web' AS source_name, * FROM web_events
 UNION ALL BY NAME SELECT 'mobile' AS source_name, * FROM mobile_events
 UNION ALL BY NAME SELECT 'marketing' AS source_name, * FROM marketing_events)"""
_CURRENT_ORDERS = """
(SELECT * FROM shop_orders
 QUALIFY status IS DISTINCT FROM 'cancelled' AND row_number() OVER (
   PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, status DESC NULLS LAST,
   total_amount DESC NULLS LAST, order_date DESC NULLS LAST, user_id DESC NULLS LAST) = 1)"""
_PRODUCT_EVENTS = f"""
(SELECT *, {get_string_field("properties", "product_id")} AS product_id FROM {_EVENTS} WHERE source_name <> 'marketing')"""
_ORDER_LINES = "(SELECT *, item.product_id FROM (SELECT *, unnest(items) AS item FROM shop_orders))"


def _latest_non_empty(value: str) -> str:
    return f"first({value} ORDER BY updated_at DESC NULLS LAST, {value}) FILTER ({value} <> '')"


CRM_COMPLETENESS = " UNION ALL ".join(
    f"""
SELECT '{path.split(".")[-1]}' AS attribute, count(*) AS row_count, count(*) - count({path}) AS null_rows,
       count(*) FILTER ({trimmed(path)} = '') AS blank_rows,
       count(*) FILTER ({trimmed(path)} NOT IN ('', {path})) AS padded_rows,
       count(DISTINCT {normalize_text(path)}) AS distinct_values
FROM crm_profiles"""
    for path in (
        *("first_name", "last_name", "email", "phone", "loyalty_tier"),
        *("address.line1", "address.city", "address.postal_code", "address.country"),
    )
)

SOURCE_MATCH_RATES = f"""
WITH crm AS (SELECT user_id, {EMAIL} AS email FROM crm_profiles),
checked AS (
  SELECT *, EXISTS (FROM crm WHERE crm.email = r.email) AS known_email,
         EXISTS (FROM crm WHERE crm.user_id = r.user_id) AS known_user,
         EXISTS (FROM crm WHERE crm.email = r.email AND crm.user_id = r.user_id) AS known_pair
  FROM (SELECT 'orders' AS source_system, user_id, {EMAIL} AS email FROM shop_orders
        UNION ALL SELECT 'marketing', user_id, {EMAIL} FROM marketing_events
        UNION ALL SELECT 'clickstream', user_id, {EMAIL} FROM web_events) r)
SELECT source_system,
       CASE WHEN known_pair THEN 'agree' WHEN known_email AND known_user THEN 'conflict'
            WHEN known_email THEN 'email_only' WHEN known_user THEN 'user_id_only'
            WHEN email IS NULL AND user_id IS NULL THEN 'anonymous' ELSE 'unknown' END AS outcome,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY source_system) AS row_share
FROM checked GROUP BY 1, 2
"""

RECONCILE_REPLICA = f"""
SELECT user_id, CASE WHEN e.user_id IS NULL THEN 'only_in_replica' WHEN r.user_id IS NULL THEN 'only_in_export'
                     ELSE 'email_differs' END AS finding, replica_email, export_email
FROM (SELECT row_key AS user_id, {normalize_text(get_string_field("row_json", "email"))} AS replica_email
      FROM ({LATEST_STATES}) WHERE db_schema = 'crm' AND db_table = 'customers' AND NOT is_deleted) r
FULL JOIN (SELECT user_id, {_latest_non_empty(EMAIL)} AS export_email FROM crm_profiles GROUP BY user_id) e USING (user_id)
WHERE e.user_id IS NULL OR r.user_id IS NULL OR replica_email IS DISTINCT FROM export_email
"""

STALE_PROFILE_REPORT = f"""
SELECT * FROM (
  SELECT profile_id, user_id, CASE
    WHEN user_id IN (SELECT row_key FROM ({LATEST_STATES})
                     WHERE db_schema = 'crm' AND db_table = 'customers' AND is_deleted) THEN 'deleted'
    WHEN NOT EXISTS (FROM crm_profiles c WHERE c.user_id = p.user_id) THEN 'orphaned'
    WHEN EXISTS (FROM profile_store q WHERE q.user_id = p.user_id AND q.profile_id < p.profile_id) THEN 'duplicate'
    WHEN {normalize_text("email_normalized")} IS NOT NULL AND NOT EXISTS (
      FROM crm_profiles c WHERE c.user_id = p.user_id AND {EMAIL} = {normalize_text("p.email_normalized")}) THEN 'email_unknown'
    END AS finding
  FROM profile_store p)
WHERE finding IS NOT NULL
"""


def _select_identifiers(
    table: str, accounts: str = "[]", emails: str = "[]", profile: str = "NULL"
) -> str:
    return f"""
  SELECT '{table}' AS table_name, list_transform({accounts}::VARCHAR[], lambda id: {trimmed("id")}) AS accounts,
         list_transform({emails}::VARCHAR[], lambda e: {normalize_text("e")}) AS emails, {profile} AS profile FROM {table}"""


def _select_identifiers_from_text(table: str, text: str) -> str:
    return _select_identifiers(
        table,
        *(
            f"regexp_extract_all({text}, $${pattern}$$, 1)"
            for pattern in (ACCOUNT_IN_TEXT, EMAIL_IN_TEXT)
        ),
    )


_ROW_OWNER = f"[CASE WHEN db_table = 'customers' THEN row_key ELSE {get_string_field('row_json', 'user_id')} END]"
_HELD = [
    *(
        _select_identifiers(
            table, "[user_id]", "[CASE WHEN user_id IS NULL THEN email END]"
        )
        for table in ("crm_profiles", "shop_orders", "web_events", "marketing_events")
    ),
    _select_identifiers(
        "profile_store",
        "[user_id]",
        "[CASE WHEN user_id IS NULL THEN email_normalized END]",
    ),
    _select_identifiers("mobile_events", "[user_id]"),
    _select_identifiers("match_reviews", "[user_id_a, user_id_b]"),
    _select_identifiers("db_snapshot", _ROW_OWNER),
    _select_identifiers("db_changes", _ROW_OWNER),
    _select_identifiers("lookup_requests", profile="path_id"),
    _select_identifiers_from_text("inbound_records", "payload"),
    _select_identifiers_from_text("inbound_files", "body"),
]

DELETED_CUSTOMER_FOOTPRINT = f"""
WITH versions AS (
  FROM (FROM db_snapshot UNION ALL BY NAME FROM db_changes) WHERE db_schema = 'crm' AND db_table = 'customers'),
known AS (
  SELECT row_key AS user_id, {get_string_field("row_json", "email")} AS email, NULL AS profile FROM versions
  UNION SELECT user_id, email, NULL FROM crm_profiles
  UNION SELECT user_id, email_normalized, profile_id::VARCHAR FROM profile_store),
deleted AS (
  SELECT user_id, committed_at AS deleted_at, list({EMAIL}) AS own_emails, list(profile) AS own_profiles
  FROM (FROM versions QUALIFY op = 'D' AND row_number() OVER (PARTITION BY row_key ORDER BY seq DESC NULLS LAST) = 1)
  JOIN known ON row_key = user_id GROUP BY ALL)
SELECT user_id, deleted_at, table_name, count(*) AS row_count
FROM deleted JOIN ({" UNION ALL ".join(_HELD)})
  ON list_contains(accounts, {trimmed("user_id")}) OR list_has_any(emails, own_emails)
     OR list_contains(own_profiles, profile)
GROUP BY ALL
"""

CONSENT_STATUS = f"""
WITH standing AS (
  SELECT *, CASE WHEN json_valid(row_json) THEN row_json END AS readable
  FROM (FROM db_snapshot UNION ALL BY NAME FROM db_changes) WHERE db_schema = 'crm' AND db_table = 'consents'
  QUALIFY op IS DISTINCT FROM 'D' AND row_number() OVER (PARTITION BY row_key ORDER BY seq DESC NULLS LAST) = 1),
decisions AS (
  SELECT {get_string_field("row_json", "user_id")} AS user_id, {normalize_text(get_string_field("row_json", "channel"))} AS channel,
         (readable ->> 'granted') = 'true' AS permitted, 'consent' AS basis, committed_at AS decided_at
  FROM standing WHERE json_type(readable, '$.granted') = 'BOOLEAN'
  UNION ALL
  SELECT user_id, unnest(CASE WHEN {normalize_text("channel")} IS NULL THEN ['email', 'sms'] ELSE [{normalize_text("channel")}] END),
         false, 'unsubscribe', event_timestamp
  FROM marketing_events WHERE event_type = 'unsubscribe')
FROM decisions WHERE user_id IS NOT NULL AND channel IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, channel
  ORDER BY (basis = 'unsubscribe' AND decided_at IS NULL) DESC, decided_at DESC NULLS LAST, basis DESC, permitted) = 1
"""

EVENT_DELIVERY_AUDIT = f"""
SELECT source_name, {utc_date("happened")} AS event_date, count(*) AS event_count,
       sum(copies - 1)::BIGINT AS extra_rows,
       count(*) FILTER (contents > 1) AS conflicting,
       count(*) FILTER (epoch_us(arrived) - epoch_us(happened) > 3600000000) AS late,
       count(*) FILTER (arrived < happened) AS early
FROM (SELECT source_name, count(*) AS copies, min(event_timestamp) AS happened, min(ingestion_timestamp) AS arrived,
             count(DISTINCT (user_id, event_type, event_timestamp)) AS contents
      FROM {_EVENTS} GROUP BY source_name, event_id)
GROUP BY 1, 2
"""

ORDER_TOTAL_CHECK = """
WITH totals AS (
  SELECT *, list_transform(items, lambda i: i.quantity * i.price) AS amounts,
         CASE WHEN list_count(amounts) = len(amounts) THEN list_sum(amounts) END AS items_total
  FROM shop_orders)
SELECT order_id, CASE WHEN coalesce(len(items), 0) = 0 THEN 'no_items' WHEN items_total IS NULL THEN 'incomplete_items'
                      WHEN total_amount IS NULL THEN 'no_total'
                      WHEN abs(total_amount - items_total) > 0.005 THEN 'mismatch' END AS finding,
       total_amount, items_total
FROM totals WHERE finding IS NOT NULL
"""

LATEST_KNOWN_ATTRIBUTES = f"""
SELECT user_id, {_latest_non_empty("f")} AS first_name, {_latest_non_empty("l")} AS last_name, {_latest_non_empty("e")} AS email,
       {_latest_non_empty("p")} AS phone, {_latest_non_empty("t")} AS loyalty_tier, max(updated_at) AS last_updated, count(*) AS row_count
FROM (SELECT user_id, updated_at, {title_case("first_name")} AS f, {title_case("last_name")} AS l, {EMAIL} AS e, {PHONE} AS p,
             {normalize_text("loyalty_tier")} AS t FROM crm_profiles)
GROUP BY user_id
"""

CUSTOMER_OVERVIEW = f"""
SELECT user_id, coalesce(any_value(placed), 0) AS order_count, coalesce(any_value(spend), 0) AS total_spend,
       any_value(latest) AS last_order_at,
       count(DISTINCT event_id) FILTER (source_name = 'web') AS web_count,
       count(DISTINCT event_id) FILTER (source_name = 'mobile') AS mobile_count,
       count(DISTINCT event_id) FILTER (source_name = 'marketing') AS marketing_count,
       count(DISTINCT session_id) AS session_count, count(DISTINCT device_id) AS device_count,
       max(event_timestamp) FILTER (source_name <> 'marketing') AS last_seen_at
FROM (SELECT DISTINCT user_id FROM crm_profiles)
LEFT JOIN (SELECT user_id, count(*) AS placed, sum(total_amount) AS spend, max(order_date) AS latest
           FROM {_CURRENT_ORDERS} GROUP BY user_id) USING (user_id)
LEFT JOIN {_EVENTS} USING (user_id)
GROUP BY user_id
"""

CUSTOMER_TIMELINE = f"""
SELECT user_id, row_number() OVER history AS position, occurred_at, source_name, source_id, activity,
       lag(occurred_at) OVER history AS previous_at
FROM (SELECT user_id, event_timestamp AS occurred_at, source_name, event_id AS source_id, event_type AS activity
      FROM {_EVENTS} UNION SELECT user_id, order_date, 'orders', order_id, 'order' FROM shop_orders)
WHERE user_id IS NOT NULL AND occurred_at IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY occurred_at, source_name, source_id, activity NULLS LAST)
"""

RFM_SCORES = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT user_id, (DATE '2025-07-01' - {utc_date("max(order_date)")})::INT AS recency_days, count(*) AS frequency,
             coalesce(sum(total_amount::VARCHAR::DECIMAL(18, 2) * 100), 0)::BIGINT AS spend_cents
      FROM {_CURRENT_ORDERS} WHERE user_id IS NOT NULL AND order_date < {utc_midnight("2025-07-01")} GROUP BY user_id)
"""

COHORT_RETENTION = f"""
WITH accounts AS (
  SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
  FROM (SELECT user_id, {utc_month("min(created_at)")} AS cohort_month FROM crm_profiles GROUP BY user_id)),
active AS (
  SELECT user_id, {utc_month("event_timestamp")} AS active_in FROM {_EVENTS} WHERE source_name <> 'marketing'
  UNION SELECT user_id, {utc_month("order_date")} FROM shop_orders)
SELECT cohort_month, date_diff('month', cohort_month, active_in)::INT AS months_since, count(*) AS active_users,
       cohort_users, count(*) / cohort_users AS retention
FROM accounts JOIN active USING (user_id) WHERE active_in >= cohort_month GROUP BY 1, 2, 4
"""

TIER_AT_ORDER_TIME = f"""
SELECT order_id, o.user_id, order_date, loyalty_tier, tier_as_of
FROM shop_orders o
LEFT JOIN (SELECT user_id, {normalize_text("loyalty_tier")} AS loyalty_tier, coalesce(updated_at, created_at) AS tier_as_of
           FROM crm_profiles) c ON c.user_id = o.user_id AND tier_as_of <= order_date
QUALIFY row_number() OVER (PARTITION BY order_id, o.user_id, order_date
                           ORDER BY tier_as_of DESC, loyalty_tier NULLS LAST) = 1
"""

CUSTOMER_TOP_PRODUCTS = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY order_count DESC, cart_count DESC, view_count DESC,
                                   product_id)::INT AS position, product_id, order_count, cart_count, view_count
FROM (SELECT user_id, product_id, count(DISTINCT order_id) AS order_count,
             count(DISTINCT event_id) FILTER (event_type = 'add_to_cart') AS cart_count,
             count(DISTINCT event_id) FILTER (event_type = 'product_view') AS view_count
      FROM (FROM {_PRODUCT_EVENTS} UNION ALL BY NAME FROM {_ORDER_LINES})
      WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
WHERE order_count + cart_count + view_count > 0
QUALIFY position <= 3
"""

WEB_SESSIONS = """
SELECT session_id, first(user_id ORDER BY event_timestamp NULLS LAST, user_id) FILTER (user_id IS NOT NULL) AS user_id,
       count(DISTINCT user_id) AS user_count, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(DISTINCT event_id) AS event_count, first(page_url ORDER BY event_timestamp NULLS LAST,
       page_url) AS landing_url,
       bool_or(event_type = 'purchase') AS purchased
FROM web_events GROUP BY session_id
"""

BACKFILL_ANONYMOUS_EVENTS = """
SELECT a.event_id, a.session_id, a.event_timestamp, e.user_id AS resolved_user_id,
       CASE WHEN e.user_id IS NULL THEN 'none' WHEN e.event_timestamp <= a.event_timestamp THEN 'earlier'
            ELSE 'later' END AS basis
FROM (FROM web_events WHERE user_id IS NULL) a
LEFT JOIN (FROM web_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL) e
  ON e.session_id = CASE WHEN a.event_timestamp IS NOT NULL THEN a.session_id END
QUALIFY row_number() OVER (PARTITION BY a.event_id, a.session_id, a.event_timestamp
  ORDER BY basis, abs(epoch_us(e.event_timestamp) - epoch_us(a.event_timestamp)), e.user_id) = 1
"""


def _funnel_step(before: str, step: str, event_type: str) -> str:
    return f"""{step} AS (
  SELECT *, (SELECT min(event_timestamp) FROM web_events e WHERE e.session_id = s.session_id
             AND event_type = '{event_type}' AND event_timestamp >= s.{before}_at) AS {step}_at FROM {before} s)"""


PURCHASE_FUNNEL = f"""
WITH seen AS (SELECT session_id, min(event_timestamp) AS seen_at FROM web_events
       WHERE event_type = 'product_view' GROUP BY 1),
{_funnel_step("seen", "cart", "add_to_cart")},
{_funnel_step("cart", "checkout", "checkout")},
{_funnel_step("checkout", "purchase", "purchase")}
SELECT {utc_date("seen_at")} AS entry_date, count(*) AS viewed, count(cart_at) AS carted,
       count(checkout_at) AS checked_out, count(purchase_at) AS purchased
FROM purchase WHERE seen_at IS NOT NULL GROUP BY 1
"""

ABANDONED_CARTS = f"""
SELECT * FROM (
  SELECT user_id, product_id, max(event_timestamp) AS added_at, count(DISTINCT event_id) AS add_count
  FROM {_PRODUCT_EVENTS}
  WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
  GROUP BY 1, 2) c
WHERE added_at < {utc_midnight("2025-06-30")} AND NOT EXISTS (
  FROM {_ORDER_LINES} o
  WHERE o.user_id = c.user_id AND o.product_id = c.product_id
    AND epoch_us(order_date) - epoch_us(added_at) BETWEEN 0 AND 86400000000
    AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE status = 'cancelled'))
"""

HIGH_VALUE_AUDIENCE = f"""
WITH held AS (SELECT DISTINCT {EMAIL} AS email, {trimmed("user_id")} AS user_id FROM crm_profiles),
opted_out AS (
  SELECT {EMAIL} AS email, {trimmed("user_id")} AS user_id FROM marketing_events WHERE event_type = 'unsubscribe')
SELECT h.email, list_sort(list(DISTINCT h.user_id)) AS user_ids, count(order_id) AS order_count
FROM held h LEFT JOIN shop_orders o ON h.user_id = {trimmed("o.user_id")}
WHERE h.email IS NOT NULL AND NOT EXISTS (FROM opted_out x WHERE x.email = h.email)
  AND NOT EXISTS (FROM held a JOIN opted_out USING (user_id) WHERE a.email = h.email)
GROUP BY 1 HAVING order_count > 2
"""

CAMPAIGN_PERFORMANCE = f"""
SELECT campaign_id, count(DISTINCT event_id) FILTER ({_SEND}) AS send_count,
       count(DISTINCT user_id) FILTER ({_SEND}) AS recipients,
       count(DISTINCT user_id) FILTER (event_type = 'email_open') AS openers,
       count(DISTINCT user_id) FILTER ({_CLICK}) AS clickers,
       count(DISTINCT user_id) FILTER (event_type = 'unsubscribe') AS unsubscribers,
       count(DISTINCT user_id) FILTER ({_SEND} AND clicked) / nullif(recipients, 0) AS click_rate
FROM (SELECT *, bool_or({_CLICK}) OVER (PARTITION BY campaign_id, user_id) AS clicked FROM marketing_events)
GROUP BY campaign_id
"""

LAST_CLICK_ATTRIBUTION = f"""
SELECT order_id, o.user_id, total_amount, campaign_id, event_timestamp AS clicked_at
FROM {_CURRENT_ORDERS} o
LEFT JOIN (FROM marketing_events WHERE {_CLICK} AND campaign_id IS NOT NULL) c
  ON c.user_id = o.user_id AND epoch_us(order_date) - epoch_us(event_timestamp) BETWEEN 0 AND 168 * 3600000000
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_timestamp DESC, campaign_id) = 1
"""

SENDS_AFTER_UNSUBSCRIBE = f"""
SELECT user_id, unsubscribed_at, count(DISTINCT event_id) AS send_count, max(event_timestamp) AS last_sent_at,
       list_sort(list_distinct(list(campaign_id))) AS campaign_ids
FROM marketing_events
JOIN (SELECT user_id, min(event_timestamp) AS unsubscribed_at FROM marketing_events
      WHERE event_type = 'unsubscribe' GROUP BY user_id) USING (user_id)
WHERE {_SEND} AND event_timestamp > unsubscribed_at GROUP BY 1, 2
"""
