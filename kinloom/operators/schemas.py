"""Versioned record schemas. Each definition provides both the validation rules and the Spark types."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_KEYWORDS = {
    "type",
    "const",
    "enum",
    "format",
    "properties",
    "required",
    "items",
    "additionalProperties",
}
_ANNOTATIONS = {
    "$id",
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
}


@dataclass(frozen=True)
class Schema:
    """The allowed types and constraints for a JSON value."""

    types: tuple[str, ...] = ("string",)
    const: str | None = None
    enum: tuple[str, ...] = ()
    format: str | None = None
    properties: Mapping[str, "Schema"] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    items: "Schema | None" = None
    closed: bool = False

    @classmethod
    def from_json_schema(cls, document: Mapping) -> "Schema":
        """Parse a JSON Schema document, raising ``ValueError`` for constraints that would not be enforced."""
        if unsupported := document.keys() - _KEYWORDS - _ANNOTATIONS:
            raise ValueError(f"Unsupported schema keywords: {sorted(unsupported)}")
        if not all(
            isinstance(value, str)
            for value in [document.get("const", ""), *document.get("enum", ())]
        ):
            raise ValueError("Only strings are supported in const and enum")
        if not isinstance(document.get("additionalProperties", True), bool):
            raise ValueError("additionalProperties must be true or false")
        types = document.get(
            "type", ["string", "number", "boolean", "object", "array", "null"]
        )
        return cls(
            types=(types,) if isinstance(types, str) else tuple(types),
            const=document.get("const"),
            enum=tuple(document.get("enum", ())),
            format=document.get("format"),
            properties={
                key: cls.from_json_schema(value)
                for key, value in document.get("properties", {}).items()
            },
            required=tuple(document.get("required", ())),
            items=(
                cls.from_json_schema(document["items"]) if "items" in document else None
            ),
            closed=document.get("additionalProperties") is False,
        )

    def spark_type(
        self, integer: DataType = LongType(), open_object: DataType = StringType()
    ) -> DataType:
        """Return the Spark type. Timestamps remain strings, and free-form objects default to JSON strings."""
        if self.properties:
            fields = self.properties.items()
            return StructType(
                [
                    StructField(key, value.spark_type(integer, open_object))
                    for key, value in fields
                ]
            )
        if self.items:
            return ArrayType(self.items.spark_type(integer, open_object))
        type_mapping = {
            "integer": integer,
            "number": DoubleType(),
            "boolean": BooleanType(),
            "object": open_object,
        }
        return type_mapping.get(
            " ".join(json_type for json_type in self.types if json_type != "null"),
            StringType(),
        )


Registry = Mapping[tuple[str, str], Schema]

TEXT = Schema()
TEXT_OR_NULL = Schema(("string", "null"))
NUMBER = Schema(("number",))
OPEN_OBJECT = Schema(("object",))
UUID = Schema(format="uuid")
TIMESTAMP = Schema(format="date-time")


def _record_schema(
    name: str,
    system: str,
    required: Mapping[str, Schema],
    optional: Mapping[str, Schema],
) -> Schema:
    required = {
        "schema_name": Schema(const=name),
        "schema_version": Schema(const="v1"),
        **required,
    }
    optional = {
        **optional,
        "source_system": Schema(const=system),
        "ingestion_timestamp": TIMESTAMP,
    }
    return Schema(
        ("object",),
        properties={**required, **optional},
        required=tuple(required),
        closed=True,
    )


# Version 1 record schemas (fields, constants and enums) for the five sources.
ADDRESS = Schema(
    ("object", "null"),
    properties=dict.fromkeys(("line1", "city", "postal_code", "country"), TEXT),
)
ORDER_ITEM = Schema(
    ("object",),
    properties={"product_id": TEXT, "quantity": Schema(("integer",)), "price": NUMBER},
    required=("product_id", "quantity", "price"),
)
CRM_PROFILE = _record_schema(
    "crm_profile",
    "crm",
    required={
        "user_id": TEXT,
        "email": Schema(format="email"),
        "created_at": TIMESTAMP,
    },
    optional={
        **dict.fromkeys(
            ("first_name", "last_name", "phone", "loyalty_tier"), TEXT_OR_NULL
        ),
        "address": ADDRESS,
        "updated_at": TIMESTAMP,
    },
)
ORDER = _record_schema(
    "order",
    "orders",
    required={
        "order_id": TEXT,
        "user_id": TEXT,
        "order_date": TIMESTAMP,
        "total_amount": NUMBER,
    },
    optional={
        "currency": TEXT,
        "payment_method": TEXT,
        "status": Schema(enum=("created", "paid", "shipped", "completed", "cancelled")),
        "items": Schema(("array",), items=ORDER_ITEM),
        "shipping_address": Schema(("object", "null")),
    },
)
WEB_EVENT = _record_schema(
    "web_clickstream",
    "web",
    required={
        "event_id": UUID,
        "user_id": TEXT_OR_NULL,
        "session_id": TEXT,
        "event_type": Schema(
            enum=(
                "page_view",
                "product_view",
                "add_to_cart",
                "checkout",
                "purchase",
                "click",
            )
        ),
        "event_timestamp": TIMESTAMP,
        "page_url": TEXT,
    },
    optional={
        **dict.fromkeys(
            ("referrer", "user_agent", "device_type", "geo_country"), TEXT_OR_NULL
        ),
        "properties": OPEN_OBJECT,
    },
)
MOBILE_EVENT = _record_schema(
    "mobile_event",
    "mobile",
    required={
        "event_id": UUID,
        "device_id": TEXT,
        "event_type": Schema(
            enum=(
                "app_open",
                "screen_view",
                "product_view",
                "add_to_cart",
                "purchase",
                "push_open",
            )
        ),
        "event_timestamp": TIMESTAMP,
    },
    optional={
        **dict.fromkeys(("user_id", "app_version", "os", "locale"), TEXT_OR_NULL),
        "properties": OPEN_OBJECT,
    },
)
MARKETING_EVENT = _record_schema(
    "marketing_event",
    "marketing",
    required={
        "event_id": UUID,
        "campaign_id": TEXT,
        "user_id": TEXT,
        "event_type": Schema(
            enum=(
                "email_sent",
                "email_open",
                "email_click",
                "sms_sent",
                "sms_click",
                "unsubscribe",
            )
        ),
        "event_timestamp": TIMESTAMP,
    },
    optional={"channel": TEXT, "utm_campaign": TEXT_OR_NULL},
)

REGISTRY: Registry = {
    ("crm_profile", "v1"): CRM_PROFILE,
    ("orders", "v1"): ORDER,
    ("web_clickstream", "v1"): WEB_EVENT,
    ("mobile_events", "v1"): MOBILE_EVENT,
    ("marketing", "v1"): MARKETING_EVENT,
}


def filter_registry(*sources: str, registry: Registry = REGISTRY) -> Registry:
    """Return the registry entries for the given sources."""
    return {key: schema for key, schema in registry.items() if key[0] in sources}
