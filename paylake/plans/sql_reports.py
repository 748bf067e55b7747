"""The gold reports as Spark SQL over a view of silver payments.

For analysts who prefer SQL: ``register_sql_functions`` adds the money
rounding rule as session SQL functions (SQL-bodied, so the analyzer inlines
them and they compile into generated code like any built-in), and the
report texts below run with ``spark.sql`` over any silver DataFrame, with
named parameters.  They return the same rows as the DataFrame versions in
``payment_reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.plans.payment_reports import silver_frame

# 2^k as an exact DECIMAL(38,0), for 0 <= k <= 124.
POW2_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION paylake_pow2(k INT) RETURNS DECIMAL(38,0) RETURN "
    "CAST(shiftleft(CAST(1 AS BIGINT), least(k, 62)) AS DECIMAL(38,0)) "
    "* CAST(shiftleft(CAST(1 AS BIGINT), greatest(k - 62, 0)) AS DECIMAL(38,0))"
)

# Units of a non-negative value rounded half up on its exact binary value:
# the floating decision is certain away from ties; near ties the exact
# integer form (2 * 10^p * N + 2^m) div 2^(m + 1) with y = N * 2^-m decides.
UNITS_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION paylake_round_units(y DOUBLE, scale DOUBLE, e INT) "
    "RETURNS DOUBLE RETURN CASE "
    "WHEN abs(y * scale - floor(y * scale) - 0.5D) <= greatest(y * scale, 1.0D) * POWER(2.0D, -50) "
    "THEN CAST((CAST(CAST(y * POWER(2.0D, 52 - e) AS BIGINT) AS DECIMAL(38,0)) * CAST(2 * scale AS DECIMAL(38,0)) "
    "+ paylake_pow2(52 - e)) div paylake_pow2(53 - e) AS DOUBLE) "
    "ELSE CAST(floor(y * scale) + IF(y * scale - floor(y * scale) > 0.5D, 1, 0) AS DOUBLE) END"
)

# Money rounding to two decimals, half up on the exact binary value.
ROUND_MONEY_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION round_money(x DOUBLE) RETURNS DOUBLE RETURN CASE "
    "WHEN x IS NULL THEN CAST(NULL AS DOUBLE) WHEN isnan(x) THEN x "
    "WHEN abs(x) >= 4503599627370496.0D THEN x WHEN abs(x) * 100.0D < 0.25D THEN 0.0D "
    "ELSE signum(x) * paylake_round_units(abs(x), 100.0D, CAST(floor(log2(abs(x))) - 1 AS INT)) / 100.0D END"
)


def register_sql_functions(spark: SparkSession) -> None:
    """Add ``round_money`` (and its helpers) to the session's SQL functions."""
    for ddl in (POW2_FUNCTION, UNITS_FUNCTION, ROUND_MONEY_FUNCTION):
        spark.sql(ddl)


TOP_DISTRICTS_TEXT = """
SELECT district,
       COUNT(*) AS txn_count,
       round_money(SUM(amount)) AS total_amount,
       round_money(AVG(amount)) AS avg_ticket,
       COUNT_IF(COALESCE(is_merchant, false)) AS merchant_txn_count
FROM {silver}
GROUP BY district
ORDER BY txn_count DESC, district ASC NULLS LAST
LIMIT :k
"""

COMMISSION_BY_HOUR_TEXT = """
SELECT SUBSTRING(txn_time, 1, 2) AS hour_of_day,
       COUNT(*) AS txn_count,
       round_money(SUM(commission)) AS commission_total
FROM {silver}
WHERE commission > :min_commission
GROUP BY SUBSTRING(txn_time, 1, 2)
ORDER BY commission_total DESC, hour_of_day ASC NULLS LAST
"""


def top_districts_sql(spark: SparkSession, silver: DataFrame, k: int = 5) -> DataFrame:
    """The busiest districts, as Spark SQL over a view of ``silver``."""
    register_sql_functions(spark)
    return spark.sql(TOP_DISTRICTS_TEXT, args={"k": k}, silver=silver)


def commission_by_hour_sql(spark: SparkSession, silver: DataFrame) -> DataFrame:
    """Commission revenue per hour of day, as Spark SQL over ``silver``."""
    register_sql_functions(spark)
    return spark.sql(COMMISSION_BY_HOUR_TEXT, args={"min_commission": 0.0}, silver=silver)


def top_districts_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """``top_districts_sql`` over the silver payments of the feed."""
    return top_districts_sql(spark, silver_frame(spark, data_dir))


def commission_by_hour_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """``commission_by_hour_sql`` over the silver payments of the feed."""
    return commission_by_hour_sql(spark, silver_frame(spark, data_dir))


# The name under which silver payments are offered to SQL users.
SILVER_VIEW = "silver_payments"

COHORT_RETENTION_TEXT = """
WITH active AS (
    SELECT DISTINCT payer_id, SUBSTRING(txn_date, 1, 7) AS active_month FROM silver_payments
),
cohorts AS (
    SELECT active_month, MIN(active_month) OVER (PARTITION BY payer_id) AS cohort_month FROM active
),
counted AS (
    SELECT cohort_month, active_month, COUNT(*) AS active_payers FROM cohorts GROUP BY cohort_month, active_month
)
SELECT cohort_month, active_month,
       FIRST_VALUE(active_payers) OVER (PARTITION BY cohort_month ORDER BY active_month) AS cohort_size,
       active_payers,
       active_payers / FIRST_VALUE(active_payers) OVER (PARTITION BY cohort_month ORDER BY active_month) AS retention_rate
FROM counted
"""


def payer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many payers stay active in the months after their first payment.

    Offers the clean payments as the view ``silver_payments``, which stays
    available for further SQL, and asks COHORT_RETENTION_TEXT over it.  One row
    per month of first payment and month with activity of those payers; in the
    first month all of them are active.  Rows are reduced to one per payer and
    month before anything else, so repeated payments cost and change nothing.
    """
    silver_frame(spark, data_dir).createOrReplaceTempView(SILVER_VIEW)
    return spark.sql(COHORT_RETENTION_TEXT)


PAYER_COHORT_RETENTION_SQL = """
WITH silver AS (SELECT payer_id, txn_date[1:7] AS month FROM payment_txns WHERE status = 'completed' AND amount > 0),
first AS (SELECT payer_id, min(month) AS cohort_month FROM silver GROUP BY payer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT cohort_month, month AS active_month, any_value(cohort_size) AS cohort_size,
    count(DISTINCT payer_id) AS active_payers, count(DISTINCT payer_id) / any_value(cohort_size) AS retention_rate
FROM silver JOIN first USING (payer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
"""
