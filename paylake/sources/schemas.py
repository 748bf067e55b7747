"""Declared schemas for every table the engine reads or writes.

Schemas are declared, never inferred: inference costs an extra pass over the
data, and inferring nested documents from Python dicts turns structs into maps
and integers into text.  Every field except the document id is nullable,
because a business kind may lack any field.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw payment feed (bronze): one row per delivered version of a payment.
PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("txn_date", T.StringType()),
        T.StructField("txn_time", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("payer_id", T.StringType()),
        T.StructField("is_merchant", T.BooleanType()),
        T.StructField("payee_tax_id", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
PAYMENT_COLUMNS = [f.name for f in PAYMENT_SCHEMA.fields]

# Columns the cleaning step adds to a payment (silver).
SILVER_EXTRA = T.StructType(
    [
        T.StructField("amount_tier", T.StringType()),
        T.StructField("is_peak_hour", T.BooleanType()),
        T.StructField("commission", T.DoubleType()),
    ]
)
SILVER_SCHEMA = T.StructType(PAYMENT_SCHEMA.fields + SILVER_EXTRA.fields)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

OPENING_HOURS = T.StructType(
    [T.StructField("opens", T.StringType()), T.StructField("closes", T.StringType())]
)
MENU_ENTRY = T.StructType(
    [T.StructField("dish", T.StringType()), T.StructField("price", T.DoubleType())]
)
VEHICLE = T.StructType(
    [
        T.StructField("plate", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("seats", T.IntegerType()),
    ]
)

# Merchant document body: the nullable union of the fields of every business
# kind.  The document id is kept apart because payloads never carry it.
MERCHANT_BODY_SCHEMA = T.StructType(
    [
        T.StructField("tax_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("merchant_type", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("monthly_amount", T.DoubleType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("opening_hours", OPENING_HOURS),
        T.StructField("accepts_delivery", T.BooleanType()),
        T.StructField("legal_representative", T.StringType()),
        T.StructField("menu", T.ArrayType(MENU_ENTRY)),
        T.StructField("table_capacity", T.IntegerType()),
        T.StructField("employee_count", T.IntegerType()),
        T.StructField("delivery_platforms", T.ArrayType(T.StringType())),
        T.StructField("featured_products", T.ArrayType(T.StringType())),
        T.StructField("sells_prescriptions", T.BooleanType()),
        T.StructField("license_code", T.StringType()),
        T.StructField("vehicle", VEHICLE),
        T.StructField("coverage_zones", T.ArrayType(T.StringType())),
        T.StructField("sectors", T.ArrayType(T.StringType())),
        T.StructField("wholesale_clients", T.IntegerType()),
        T.StructField("dispatch_zones", T.ArrayType(T.StringType())),
        T.StructField("environment", T.StringType()),
    ]
)
MERCHANT_SCHEMA = T.StructType(
    [T.StructField("_id", T.StringType(), nullable=False)] + MERCHANT_BODY_SCHEMA.fields
)
MERCHANT_COLUMNS = [f.name for f in MERCHANT_SCHEMA.fields]

# List-valued document fields whose elements are plain labels.
MERCHANT_LABEL_LISTS = [
    "categories",
    "sectors",
    "delivery_platforms",
    "featured_products",
    "coverage_zones",
    "dispatch_zones",
]

# Merchant change requests, one JSON payload per row.
INBOX_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("match_name", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# District dimension: small and of fixed size.
DISTRICT_SCHEMA = T.StructType(
    [
        T.StructField("district", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("population", T.IntegerType()),
    ]
)
