"""Version 1 schemas for the five sources, defined independently of the library so that tests can catch its errors."""

from types import SimpleNamespace


def value(types="string", const=None, enum="", format=None, items=None):
    constraints = {
        "const": const,
        "enum": enum.split(),
        "format": format,
        "items": items,
    }
    return SimpleNamespace(
        types=types.split(), properties={}, required=[], closed=False, **constraints
    )


def make_object_schema(
    required, texts="", nullable="", types="object", closed=False, **fields
):
    fields |= dict.fromkeys(texts.split(), value()) | dict.fromkeys(
        nullable.split(), value("string null")
    )
    schema = value(types)
    schema.properties, schema.required, schema.closed = fields, required.split(), closed
    return schema


def make_record_schema(name, source_system, required, times, **fields):
    fields |= dict.fromkeys(
        [*times.split(), "ingestion_timestamp"], value(format="date-time")
    )
    envelope = {
        "schema_name": name,
        "schema_version": "v1",
        "source_system": source_system,
    }
    fields |= {key: value(const=text) for key, text in envelope.items()}
    return make_object_schema(
        f"schema_name schema_version {required}", closed=True, **fields
    )


def make_event_schema(name, source_system, required, kinds, **fields):
    fields |= {"event_id": value(format="uuid"), "event_type": value(enum=kinds)}
    return make_record_schema(
        name,
        source_system,
        f"event_id event_type event_timestamp {required}",
        "event_timestamp",
        **fields,
    )


SCHEMAS = {
    ("crm_profile", "v1"): make_record_schema(
        "crm_profile",
        "crm",
        required="user_id email created_at",
        times="created_at updated_at",
        texts="user_id",
        nullable="first_name last_name phone loyalty_tier",
        email=value(format="email"),
        address=make_object_schema(
            "", "line1 city postal_code country", types="object null"
        ),
    ),
    ("orders", "v1"): make_record_schema(
        "order",
        "orders",
        required="order_id user_id order_date total_amount",
        times="order_date",
        texts="order_id user_id currency payment_method",
        total_amount=value("number"),
        status=value(enum="created paid shipped completed cancelled"),
        shipping_address=value("object null"),
        items=value(
            "array",
            items=make_object_schema(
                "product_id quantity price",
                "product_id",
                quantity=value("integer"),
                price=value("number"),
            ),
        ),
    ),
    ("web_clickstream", "v1"): make_event_schema(
        "web_clickstream",
        "web",
        required="user_id session_id page_url",
        kinds="page_view product_view add_to_cart checkout purchase click",
        texts="session_id page_url",
        nullable="user_id referrer user_agent device_type geo_country",
        properties=value("object"),
    ),
    ("mobile_events", "v1"): make_event_schema(
        "mobile_event",
        "mobile",
        required="device_id",
        kinds="app_open screen_view product_view add_to_cart purchase push_open",
        texts="device_id",
        nullable="user_id app_version os locale",
        properties=value("object"),
    ),
    ("marketing", "v1"): make_event_schema(
        "marketing_event",
        "marketing",
        required="campaign_id user_id",
        kinds="email_sent email_open email_click sms_sent sms_click unsubscribe",
        texts="campaign_id user_id channel",
        nullable="utm_campaign",
    ),
}
