"""Table layouts of every layer: raw exports, conformed transactions and the marts.

Raw schemas bind CSV columns by position, so field order here is the order of the export
files. The conformed layouts are the declared contract of the marts: column order matters
because staged feeds are unioned by position-equivalent names and readers expect it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

S = StringType()
I = IntegerType()
L = LongType()
B = BooleanType()
NTZ = TimestampNTZType()
TS = TimestampType()
STRINGS = ArrayType(StringType())


def _struct(fields: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- raw layer (export files)

RAW_SCHEMAS: dict[str, StructType] = {
    "stripe_transactions": _struct([
        ("id", S), ("amount", I), ("currency", S), ("status", S),
        ("payment_method_type", S), ("payment_method_brand", S), ("payment_method_last4", S),
        ("customer_email", S), ("customer_country", S), ("merchant_id", S),
        ("created_at", NTZ), ("metadata", S),
    ]),
    "adyen_transactions": _struct([
        ("psp_reference", S), ("merchant_reference", S), ("amount_value", I),
        ("amount_currency", S), ("result_code", S), ("payment_method", S), ("card_brand", S),
        ("card_last4", S), ("shopper_email", S), ("shopper_country", S),
        ("merchant_account", S), ("creation_date", NTZ), ("additional_data", S),
    ]),
    "rapyd_transactions": _struct([
        ("transaction_id", S), ("order_id", S), ("amount", I), ("currency", S), ("status", S),
        ("payment_method_type", S), ("card_brand", S), ("card_last4", S),
        ("customer_email", S), ("customer_country", S), ("merchant_id", S),
        ("created_at", NTZ), ("metadata", S),
    ]),
    "checkout_transactions": _struct([
        ("payment_id", S), ("reference", S), ("amount", I), ("currency", S), ("status", S),
        ("source_type", S), ("card_scheme", S), ("card_last4", S), ("customer_email", S),
        ("billing_country", S), ("merchant_id", S), ("processed_on", NTZ), ("metadata", S),
    ]),
    "processors": _struct([
        ("id", S), ("name", S), ("display_name", S), ("environment", S), ("is_active", B),
    ]),
    "merchants": _struct([
        ("id", S), ("processor_id", S), ("external_merchant_id", S), ("merchant_code", S),
        ("legal_name", S), ("display_name", S), ("country", S), ("status", S),
    ]),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)
FEED_TABLES: tuple[str, ...] = (
    "stripe_transactions", "adyen_transactions", "rapyd_transactions", "checkout_transactions",
)

# Declared VARCHAR(n) limits of the raw tables, in characters. Columns not listed (UUIDs,
# JSON, numbers, timestamps, booleans) have no length limit.
RAW_LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "stripe_transactions": {
        "id": 255, "currency": 3, "status": 50, "payment_method_type": 50,
        "payment_method_brand": 50, "payment_method_last4": 4, "customer_email": 255,
        "customer_country": 2, "merchant_id": 255,
    },
    "adyen_transactions": {
        "psp_reference": 255, "merchant_reference": 255, "amount_currency": 3,
        "result_code": 50, "payment_method": 50, "card_brand": 50, "card_last4": 4,
        "shopper_email": 255, "shopper_country": 2, "merchant_account": 255,
    },
    "rapyd_transactions": {
        "transaction_id": 255, "order_id": 255, "currency": 3, "status": 50,
        "payment_method_type": 50, "card_brand": 50, "card_last4": 4, "customer_email": 255,
        "customer_country": 2, "merchant_id": 255,
    },
    "checkout_transactions": {
        "payment_id": 255, "reference": 255, "currency": 3, "status": 50, "source_type": 50,
        "card_scheme": 50, "card_last4": 4, "customer_email": 255, "billing_country": 2,
        "merchant_id": 255,
    },
    "processors": {"name": 100, "display_name": 100, "environment": 20},
    "merchants": {
        "external_merchant_id": 255, "merchant_code": 100, "legal_name": 255,
        "display_name": 255, "country": 2, "status": 50,
    },
}

# Every row that the processors delivered, in order of arrival.
DELIVERIES = _struct([
    ("delivery_id", L), ("processor", S), ("transaction_id", S), ("status", S), ("exported_at", NTZ),
])

# Columns whose text must be a UUID, and columns holding JSON text.
RAW_UUID_COLUMNS: dict[str, tuple[str, ...]] = {
    "processors": ("id",),
    "merchants": ("id", "processor_id"),
}
RAW_JSON_COLUMNS: dict[str, tuple[str, ...]] = {
    "stripe_transactions": ("metadata",),
    "adyen_transactions": ("additional_data",),
    "rapyd_transactions": ("metadata",),
    "checkout_transactions": ("metadata",),
}

# ---------------------------------------------------------------- conformed layer

# The 42 columns every staged feed produces, in contract order.
STAGED_TRANSACTION_FIELDS: list[tuple[str, DataType]] = [
    ("id", S), ("processor_id", S), ("merchant_id", S), ("transaction_id", S),
    ("merchant_reference_number", S), ("transaction_type", S), ("status", S), ("amount", L),
    ("currency", S), ("payment_method_type", S), ("network", S), ("customer_id", S),
    ("customer_country", S), ("three_d_secure", B), ("processor_transaction_response", S),
    ("gateway_rejection", S), ("created_at", NTZ), ("three_d_secure_response", S),
    ("timezone", S), ("network_response", S), ("statement_descriptor", S),
    ("stored_credential", S), ("funding_type", S), ("avs_response", S), ("cvc_response", S),
    ("issuer_name", S), ("issuer_country", S), ("bin", S), ("card_product_id", S),
    ("card_category", S), ("payment_account_reference", S), ("liability_shift", S),
    ("device", S), ("industry_enchance_data", S), ("refunded", S), ("refund_reason", S),
    ("disputed", S), ("dispute_reason", S), ("marketplace_indicator", S),
    ("submerchant_name", S), ("fingerprint", S), ("mcc", S),
]
STAGED_TRANSACTIONS = _struct(STAGED_TRANSACTION_FIELDS)

# The fact adds the calendar parts of created_at.
TRANSACTIONS = _struct(STAGED_TRANSACTION_FIELDS + [("year", I), ("month", I), ("day", I)])

PROCESSORS = _struct([
    ("id", S), ("name", S), ("display_name", S), ("api_version", S), ("environment", S),
    ("base_url", S), ("webhook_url", S), ("api_key_hint", S), ("account_id", S),
    ("supported_currencies", STRINGS), ("supported_payment_methods", STRINGS),
    ("supports_partial_capture", B), ("supports_partial_refund", B),
    ("supports_recurring", B), ("is_active", B), ("configuration", S),
    ("created_at", TS), ("updated_at", TS),
])

MERCHANTS = _struct([
    ("id", S), ("processor_id", S), ("external_merchant_id", S), ("merchant_code", S),
    ("legal_name", S), ("display_name", S), ("business_type", S), ("mcc", S),
    ("industry", S), ("website", S), ("country", S), ("timezone", S), ("support_email", S),
    ("support_phone", S), ("default_currency", S), ("supported_currencies", STRINGS),
    ("settlement_currency", S), ("status", S), ("risk_profile", S), ("kyc_status", S),
    ("kyc_verified_at", TS), ("metadata", S), ("activated_at", TS), ("created_at", TS),
    ("updated_at", TS),
])

MART_SCHEMAS: dict[str, StructType] = {
    "processors": PROCESSORS,
    "merchants": MERCHANTS,
    "transactions": TRANSACTIONS,
}

# Declared constraints of the marts.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "processors": ("name", "display_name", "environment"),
    "merchants": (
        "processor_id", "external_merchant_id", "legal_name", "display_name", "country",
        "status",
    ),
    "transactions": (
        "processor_id", "merchant_id", "transaction_id", "transaction_type", "status",
        "amount", "currency", "created_at",
    ),
}
UNIQUE_COLUMNS: dict[str, tuple[str, ...]] = {
    "processors": ("name",),
    "merchants": ("merchant_code",),
}
NATURAL_KEYS: dict[str, tuple[str, str]] = {
    "merchants": ("processor_id", "external_merchant_id"),
    "transactions": ("processor_id", "transaction_id"),
}
# (child table, column) -> parent table; the parent key is always its id.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("merchants", "processor_id", "processors"),
    ("transactions", "processor_id", "processors"),
    ("transactions", "merchant_id", "merchants"),
)

# Declared string limits of the marts, in characters.
MART_LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "processors": {"name": 100, "display_name": 100, "environment": 20},
    "merchants": {
        "external_merchant_id": 255, "merchant_code": 100, "legal_name": 255,
        "display_name": 255, "country": 2, "status": 50,
    },
    "transactions": {
        "transaction_id": 255, "merchant_reference_number": 255, "transaction_type": 50,
        "status": 50, "currency": 3, "payment_method_type": 50, "network": 50,
        "customer_country": 2,
    },
}

# Declared column defaults. "now" is the build time, "uuid" a new random id per row.
MERCHANT_DEFAULTS: dict[str, object] = {"id": "uuid", "created_at": "now", "updated_at": "now"}
PROCESSOR_DEFAULTS: dict[str, object] = {
    "id": "uuid",
    "supports_partial_capture": False,
    "supports_partial_refund": True,
    "supports_recurring": False,
    "is_active": True,
    "created_at": "now",
    "updated_at": "now",
}
