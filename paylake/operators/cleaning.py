"""Bronze-to-silver cleaning and the silver derived columns.

Cleaning is a filter plus three derived columns: a narrow, map-only step that
Catalyst fuses with the parquet scan (the status and amount predicates are
pushed into the scan) and compiles into one generated-code stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.payments import (
    DEFAULT_RULES,
    SilverRules,
    amount_tier,
    commission,
    is_clean,
    is_peak_hour,
)
from paylake.sources.schemas import PAYMENT_COLUMNS, SILVER_COLUMNS


def silver_rows(bronze: DataFrame, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """Rows kept by cleaning: status exactly the kept status and amount > 0.
    Repeated rows and later versions are all kept."""
    return bronze.where((F.col("status") == F.lit(rules.kept_status)) & (F.col("amount") > 0))


def with_silver_columns(df: DataFrame, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """Add amount_tier, is_peak_hour and commission to payment rows."""
    return df.withColumns(
        {
            "amount_tier": amount_tier(F.col("amount"), rules),
            "is_peak_hour": is_peak_hour(F.col("txn_time"), rules),
            "commission": commission(F.col("amount"), F.col("txn_type"), rules),
        }
    )


def to_silver(bronze: DataFrame, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """The silver table: the eleven payment columns plus the three derived."""
    return with_silver_columns(silver_rows(bronze, rules), rules).select(*SILVER_COLUMNS)


def cleaning_counts(bronze: DataFrame, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """One row: input_rows, kept_rows, dropped_rows, in a single pass."""
    return bronze.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(is_clean(rules)).alias("kept_rows"),
    ).select(
        "input_rows",
        "kept_rows",
        (F.col("input_rows") - F.col("kept_rows")).alias("dropped_rows"),
    )
