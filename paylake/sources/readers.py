"""Readers for the wallet tables.

Each table lives as ``<data_dir>/<name>.parquet`` (a file or a folder of
parquet parts).  Readers always pass the declared schema, so a scan never
infers and Catalyst can prune columns and push filters into the parquet scan.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.sources.schemas import (
    DISTRICT_SCHEMA,
    INBOX_SCHEMA,
    MERCHANT_SCHEMA,
    PAYMENT_SCHEMA,
)

PAYMENTS = "payment_txns"
MERCHANTS = "merchant_docs"
INBOX = "merchant_inbox"
DISTRICTS = "district_ref"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def feed_key(data_dir: str) -> str:
    """A short key of a feed folder, to keep what is stored for one feed apart from others."""
    return hashlib.sha256(data_dir.encode()).hexdigest()[:8]


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*[F.col(f.name) for f in schema.fields])


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw payment feed with the declared eleven-column schema."""
    return _read(spark, table_path(data_dir, PAYMENTS), PAYMENT_SCHEMA)


def read_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant document collection with the nullable union schema."""
    return _read(spark, table_path(data_dir, MERCHANTS), MERCHANT_SCHEMA)


def read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant change requests, payloads still raw JSON text."""
    return _read(spark, table_path(data_dir, INBOX), INBOX_SCHEMA)


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district dimension (fixed size, a few dozen rows)."""
    return _read(spark, table_path(data_dir, DISTRICTS), DISTRICT_SCHEMA)
