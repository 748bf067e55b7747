"""Reports joining person-to-merchant payments with merchant documents.

Every job here aggregates the payments per payee (or per payee and a small
second key) before touching the documents: a payee receiving a tenth of all
merchant payments becomes one row in the map-side partial aggregate, and
the join then matches at most one row per tax id on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.payments import month_of
from paylake.functions.rounding import round_half_up_exact
from paylake.operators.payees import p2m_rows, payee_documents
from paylake.plans.payment_reports import silver_frame
from paylake.plans.sqltext import P2M, PAYEE_DOCS, SILVER, round_exact
from paylake.sources.readers import read_merchants

_CTES = f"WITH silver AS ({SILVER}), p2m AS ({P2M}), docs AS ({PAYEE_DOCS}) "


def _per_payee(spark: SparkSession, data_dir: str, *extra_keys) -> DataFrame:
    p2m = p2m_rows(silver_frame(spark, data_dir))
    return p2m.groupBy(F.col("payee_tax_id").alias("tax_id"), *extra_keys).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("_amount"),
        F.sum("commission").alias("_commission"),
    )


def merchant_received_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per documented payee: payments received, money and commission."""
    per = _per_payee(spark, data_dir)
    docs = payee_documents(read_merchants(spark, data_dir), "name", "merchant_type")
    return per.join(docs, "tax_id").select(
        "tax_id",
        "name",
        "merchant_type",
        "txn_count",
        round_half_up_exact(F.col("_amount"), 2).alias("total_amount"),
        round_half_up_exact(F.col("_commission"), 2).alias("commission_total"),
    )


MERCHANT_RECEIVED_PAYMENTS_SQL = (
    _CTES + "SELECT p.payee_tax_id AS tax_id, d.name, d.merchant_type, count(*) AS txn_count, "
    f"{round_exact('sum(p.amount)')} AS total_amount, {round_exact('sum(p.commission)')} AS commission_total "
    "FROM p2m p JOIN docs d ON p.payee_tax_id = d.tax_id GROUP BY 1, 2, 3"
)


def top_merchants_by_commission(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` documented payees with the most commission."""
    per = _per_payee(spark, data_dir)
    docs = payee_documents(read_merchants(spark, data_dir), "name")
    ranked = per.join(docs, "tax_id").select(
        "tax_id", "name", round_half_up_exact(F.col("_commission"), 2).alias("commission_total")
    )
    return ranked.orderBy(F.desc("commission_total"), F.asc("tax_id")).limit(k)


TOP_MERCHANTS_BY_COMMISSION_SQL = (
    _CTES + "SELECT p.payee_tax_id AS tax_id, d.name, "
    f"{round_exact('sum(p.commission)')} AS commission_total "
    "FROM p2m p JOIN docs d ON p.payee_tax_id = d.tax_id GROUP BY 1, 2 "
    "ORDER BY commission_total DESC, tax_id ASC LIMIT 20"
)


def commission_by_merchant_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission earned per business type of the payee's document; payees
    without a document form the NULL type."""
    per = _per_payee(spark, data_dir)
    docs = payee_documents(read_merchants(spark, data_dir), "merchant_type")
    typed = per.join(docs, "tax_id", "left")
    return typed.groupBy("merchant_type").agg(
        F.sum("txn_count").cast("bigint").alias("txn_count"),
        F.count(F.lit(1)).alias("merchants"),
        round_half_up_exact(F.sum("_commission"), 2).alias("commission_total"),
    )


COMMISSION_BY_MERCHANT_TYPE_SQL = (
    _CTES + "SELECT d.merchant_type, count(*) AS txn_count, count(DISTINCT p.payee_tax_id) AS merchants, "
    f"{round_exact('sum(p.commission)')} AS commission_total "
    "FROM p2m p LEFT JOIN docs d ON p.payee_tax_id = d.tax_id GROUP BY 1"
)


def merchant_home_district_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payee whose document names a district: the share of its merchant
    payments that start in that district.  Payments are reduced to
    (payee, district) counts before the join."""
    per = _per_payee(spark, data_dir, F.col("district").alias("_from"))
    docs = payee_documents(read_merchants(spark, data_dir), "district").where(F.col("district").isNotNull())
    joined = per.join(docs, "tax_id")
    home = F.coalesce(F.col("_from") == F.col("district"), F.lit(False))
    out = joined.groupBy("tax_id", "district").agg(
        F.sum("txn_count").cast("bigint").alias("txn_count"),
        F.sum(F.when(home, F.col("txn_count")).otherwise(0)).cast("bigint").alias("home_count"),
    )
    return out.withColumn("home_share", F.col("home_count") / F.col("txn_count"))


MERCHANT_HOME_DISTRICT_SHARE_SQL = (
    _CTES + "SELECT p.payee_tax_id AS tax_id, d.district, count(*) AS txn_count, "
    "count(*) FILTER (WHERE p.district = d.district) AS home_count, "
    "CAST(count(*) FILTER (WHERE p.district = d.district) AS DOUBLE) / count(*) AS home_share "
    "FROM p2m p JOIN docs d ON p.payee_tax_id = d.tax_id WHERE d.district IS NOT NULL GROUP BY 1, 2"
)


def active_merchants_without_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active documents whose tax id received no clean merchant payment.

    The paid tax ids are reduced to a distinct set before the anti join."""
    silver = silver_frame(spark, data_dir)
    paid = (
        silver.where((F.col("txn_type") == F.lit("p2m")) & F.col("payee_tax_id").isNotNull())
        .select(F.col("payee_tax_id").alias("tax_id"))
        .distinct()
    )
    active = read_merchants(spark, data_dir).where(F.col("is_active") == F.lit(True))
    return active.join(paid, "tax_id", "left_anti").select("_id", "tax_id", "name", "merchant_type")


ACTIVE_MERCHANTS_WITHOUT_PAYMENTS_SQL = (
    _CTES + "SELECT _id, tax_id, name, merchant_type FROM merchant_docs m WHERE is_active "
    "AND NOT EXISTS (SELECT 1 FROM p2m p WHERE p.payee_tax_id = m.tax_id)"
)


def premium_merchant_revenue(spark: SparkSession, data_dir: str, rating_above: float = 4.3) -> DataFrame:
    """Merchant money received by premium payees (active, rated above)."""
    per = _per_payee(spark, data_dir)
    docs = payee_documents(read_merchants(spark, data_dir), "name", "rating", "is_active").where(
        (F.col("rating") > rating_above) & (F.col("is_active") == F.lit(True))
    )
    return per.join(docs, "tax_id").select(
        "tax_id", "name", "rating", "txn_count", round_half_up_exact(F.col("_amount"), 2).alias("total_amount")
    )


PREMIUM_MERCHANT_REVENUE_SQL = (
    _CTES + "SELECT p.payee_tax_id AS tax_id, d.name, d.rating, count(*) AS txn_count, "
    f"{round_exact('sum(p.amount)')} AS total_amount "
    "FROM p2m p JOIN docs d ON p.payee_tax_id = d.tax_id WHERE d.rating > 4.3 AND d.is_active GROUP BY 1, 2, 3"
)


def unknown_payee_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant payments to tax ids that match no document."""
    per = _per_payee(spark, data_dir)
    known = read_merchants(spark, data_dir).select("tax_id").where(F.col("tax_id").isNotNull()).distinct()
    return per.join(known, "tax_id", "left_anti").select(
        F.col("tax_id").alias("payee_tax_id"),
        "txn_count",
        round_half_up_exact(F.col("_amount"), 2).alias("total_amount"),
    )


UNKNOWN_PAYEE_REPORT_SQL = (
    _CTES + "SELECT payee_tax_id, count(*) AS txn_count, "
    f"{round_exact('sum(amount)')} AS total_amount FROM p2m p "
    "WHERE NOT EXISTS (SELECT 1 FROM merchant_docs m WHERE m.tax_id = p.payee_tax_id) GROUP BY 1"
)


def merchant_actual_vs_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly wallet takings of each documented payee against its declared
    monthly billing; ratio is NULL when the declared figure is NULL or 0."""
    per = _per_payee(spark, data_dir, month_of(F.col("txn_date")).alias("month"))
    docs = payee_documents(read_merchants(spark, data_dir), "monthly_amount")
    joined = per.join(docs, "tax_id")
    actual = round_half_up_exact(F.col("_amount"), 2)
    declared = F.col("monthly_amount")
    return joined.select(
        "tax_id",
        "month",
        actual.alias("actual_amount"),
        declared.alias("declared_amount"),
        F.when(declared != 0, actual / declared).alias("ratio"),
    )


MERCHANT_ACTUAL_VS_DECLARED_SQL = (
    _CTES + "SELECT tax_id, month, actual_amount, declared_amount, "
    "CASE WHEN declared_amount <> 0 THEN actual_amount / declared_amount END AS ratio FROM ("
    "SELECT p.payee_tax_id AS tax_id, substring(p.txn_date, 1, 7) AS month, "
    f"{round_exact('sum(p.amount)')} AS actual_amount, d.monthly_amount AS declared_amount "
    "FROM p2m p JOIN docs d ON p.payee_tax_id = d.tax_id GROUP BY 1, 2, 4)"
)


def merchant_commission_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission charged to each documented payee per payment day, the
    daily line of a merchant statement.  Payments are reduced to
    (payee, day) before meeting the documents."""
    per = _per_payee(spark, data_dir, F.col("txn_date"))
    docs = payee_documents(read_merchants(spark, data_dir), "name")
    return per.join(docs, "tax_id").select(
        "tax_id",
        "name",
        "txn_date",
        "txn_count",
        round_half_up_exact(F.col("_amount"), 2).alias("total_amount"),
        round_half_up_exact(F.col("_commission"), 2).alias("commission_total"),
    )


MERCHANT_COMMISSION_DAILY_SQL = (
    _CTES + "SELECT p.payee_tax_id AS tax_id, d.name, p.txn_date, count(*) AS txn_count, "
    f"{round_exact('sum(p.amount)')} AS total_amount, {round_exact('sum(p.commission)')} AS commission_total "
    "FROM p2m p JOIN docs d ON p.payee_tax_id = d.tax_id GROUP BY 1, 2, 3"
)
