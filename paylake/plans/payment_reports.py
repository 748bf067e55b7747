"""Payment reports over the cleaned (silver) payments.

Each public job takes ``(spark, data_dir)``, reads the raw feed with its
declared schema and returns a lazy DataFrame.  The cleaning filter is pushed
into the parquet scan and only the columns a report uses are read.  Every
aggregate runs as a partial aggregate before its shuffle, so hot keys (a bulk
payer, a busy district) are collapsed map-side.

Beside each job, ``*_SQL`` holds DuckDB SQL over the raw tables stating what
the job returns; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.payments import (
    DEFAULT_RULES,
    STATUSES,
    TXN_TYPES,
    SilverRules,
    currency_label,
    date_epoch_day,
    hour_of_day,
    month_of,
    normalize_label,
    normalize_time,
    valid_date,
)
from paylake.functions.rounding import round_half_up_exact
from paylake.operators.aggregates import (
    exact_median,
    money_sum,
    top_k_per_group,
    value_at_positions,
)
from paylake.operators.cleaning import cleaning_counts, to_silver
from paylake.operators.joins import bounded_side
from paylake.operators.newest import dealt, latest_versions
from paylake.plans.sqltext import COMMISSION, PEAK, SILVER, TIER, round_exact
from paylake.sources.readers import read_districts, read_payments
from paylake.sources.schemas import PAYMENT_COLUMNS

_WITH_SILVER = f"WITH silver AS ({SILVER}) "


def silver_frame(spark: SparkSession, data_dir: str, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """Silver payments computed from the raw feed (not stored)."""
    return to_silver(read_payments(spark, data_dir), rules)


# ---------------------------------------------------------------- audit & tiers


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input, kept and dropped row counts of the bronze-to-silver cleaning."""
    return cleaning_counts(read_payments(spark, data_dir))


CLEANING_AUDIT_SQL = (
    "SELECT count(*) AS input_rows, "
    "count(*) FILTER (WHERE status = 'completed' AND amount > 0) AS kept_rows, "
    "count(*) - count(*) FILTER (WHERE status = 'completed' AND amount > 0) AS dropped_rows "
    "FROM payment_txns"
)


def tier_counts(silver: DataFrame) -> DataFrame:
    """Silver payment count per amount tier."""
    return silver.groupBy("amount_tier").agg(F.count(F.lit(1)).alias("txn_count"))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver payment count per amount tier; absent tiers have no row."""
    return tier_counts(silver_frame(spark, data_dir))


TIER_DISTRIBUTION_SQL = (
    _WITH_SILVER + "SELECT amount_tier, count(*) AS txn_count FROM silver GROUP BY amount_tier"
)


# ---------------------------------------------------------------- gold reports


def top_districts_report(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` districts with the most payments (not the most money).

    Ties go to the smaller district name, NULL district last.  The ranking
    is a top-k over at most one row per district, planned as
    TakeOrderedAndProject: no global sort.
    """
    per_district = silver.groupBy("district").agg(
        F.count(F.lit(1)).alias("txn_count"),
        money_sum("amount").alias("total_amount"),
        round_half_up_exact(F.avg("amount"), 2).alias("avg_ticket"),
        F.count_if(F.coalesce(F.col("is_merchant"), F.lit(False))).alias("merchant_txn_count"),
    )
    return per_district.orderBy(F.desc("txn_count"), F.asc_nulls_last("district")).limit(k)


TOP_DISTRICTS_SQL = (
    _WITH_SILVER + "SELECT district, count(*) AS txn_count, "
    f"{round_exact('sum(amount)')} AS total_amount, "
    f"{round_exact('avg(amount)')} AS avg_ticket, "
    "count(*) FILTER (WHERE is_merchant) AS merchant_txn_count "
    "FROM silver GROUP BY district ORDER BY txn_count DESC, district ASC NULLS LAST LIMIT 5"
)


def commission_by_hour_report(silver: DataFrame) -> DataFrame:
    """Commission revenue per hour-of-day text, highest total first.

    Only rows with a positive commission count; hours without commission
    are absent.  The hour key is the first two characters of the stored
    time, so an unpadded '9:05' forms its own '9:' group.
    """
    return (
        silver.where(F.col("commission") > 0)
        .groupBy(hour_of_day(F.col("txn_time")).alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            money_sum("commission").alias("commission_total"),
        )
        .orderBy(F.desc("commission_total"), F.asc_nulls_last("hour_of_day"))
    )


COMMISSION_BY_HOUR_SQL = (
    _WITH_SILVER + "SELECT substring(txn_time, 1, 2) AS hour_of_day, count(*) AS txn_count, "
    f"{round_exact('sum(commission)')} AS commission_total "
    "FROM silver WHERE commission > 0 GROUP BY 1 "
    "ORDER BY commission_total DESC, hour_of_day ASC NULLS LAST"
)


def district_volume_series_report(top: DataFrame) -> DataFrame:
    """Chart rows from the top-districts report, in its order."""
    return top.select(
        "district", "total_amount", currency_label(F.col("total_amount")).alias("amount_label")
    )


def district_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money per top district with a currency label, for a bar chart."""
    return district_volume_series_report(top_districts_report(silver_frame(spark, data_dir)))


def hourly_revenue_series_report(by_hour: DataFrame) -> DataFrame:
    """Chart rows from the hourly report, in clock (text) order, NULL last."""
    return by_hour.select("hour_of_day", "commission_total").orderBy(F.asc_nulls_last("hour_of_day"))


def hourly_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly commission revenue in clock order, for a line chart."""
    return hourly_revenue_series_report(commission_by_hour_report(silver_frame(spark, data_dir)))


HOURLY_REVENUE_SERIES_SQL = (
    f"SELECT hour_of_day, commission_total FROM ({COMMISSION_BY_HOUR_SQL}) "
    "ORDER BY hour_of_day ASC NULLS LAST"
)


# ---------------------------------------------------------------- daily & hourly


def daily_district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payment count, money and commission per day and district."""
    return (
        silver_frame(spark, data_dir)
        .groupBy("txn_date", "district")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            money_sum("amount").alias("total_amount"),
            money_sum("commission").alias("commission_total"),
        )
    )


DAILY_DISTRICT_SUMMARY_SQL = (
    _WITH_SILVER + "SELECT txn_date, district, count(*) AS txn_count, "
    f"{round_exact('sum(amount)')} AS total_amount, "
    f"{round_exact('sum(commission)')} AS commission_total "
    "FROM silver GROUP BY txn_date, district"
)


def daily_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission revenue per payment day, over rows that earned commission."""
    return (
        silver_frame(spark, data_dir)
        .where(F.col("commission") > 0)
        .groupBy("txn_date")
        .agg(
            F.count(F.lit(1)).alias("commission_txn_count"),
            money_sum("commission").alias("commission_total"),
        )
    )


DAILY_COMMISSION_SQL = (
    _WITH_SILVER + "SELECT txn_date, count(*) AS commission_txn_count, "
    f"{round_exact('sum(commission)')} AS commission_total "
    "FROM silver WHERE commission > 0 GROUP BY txn_date"
)


def hourly_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payment count and money per day and hour-of-day text."""
    return (
        silver_frame(spark, data_dir)
        .groupBy("txn_date", hour_of_day(F.col("txn_time")).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("txn_count"), money_sum("amount").alias("total_amount"))
    )


HOURLY_COUNTS_BY_DATE_SQL = (
    _WITH_SILVER + "SELECT txn_date, substring(txn_time, 1, 2) AS hour_of_day, count(*) AS txn_count, "
    f"{round_exact('sum(amount)')} AS total_amount FROM silver GROUP BY 1, 2"
)


# ---------------------------------------------------------------- per district


def txn_type_mix_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payment counts per district, one column per payment type plus
    'other' for variants and NULL types.  One pass, no pivot job."""
    t = F.col("txn_type")
    known = F.coalesce(t.isin(*TXN_TYPES), F.lit(False))
    return (
        silver_frame(spark, data_dir)
        .groupBy("district")
        .agg(
            *[F.count_if(F.coalesce(t == F.lit(v), F.lit(False))).alias(v) for v in TXN_TYPES],
            F.count_if(~known).alias("other"),
        )
    )


TXN_TYPE_MIX_BY_DISTRICT_SQL = (
    _WITH_SILVER + "SELECT district, "
    + ", ".join(f"count(*) FILTER (WHERE txn_type = '{v}') AS {v}" for v in TXN_TYPES)
    + ", count(*) FILTER (WHERE txn_type IS NULL OR txn_type NOT IN ("
    + ", ".join(f"'{v}'" for v in TXN_TYPES)
    + ")) AS other FROM silver GROUP BY district"
)


def status_rate_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """How raw payments end per district, over every feed row."""
    s = F.col("status")
    counts = [F.count_if(F.coalesce(s == F.lit(v), F.lit(False))).alias(f"{v}_rows") for v in STATUSES]
    return (
        read_payments(spark, data_dir)
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("total_rows"), *counts)
        .withColumn("rejection_rate", F.col("rejected_rows") / F.col("total_rows"))
    )


STATUS_RATE_BY_DISTRICT_SQL = (
    "SELECT district, count(*) AS total_rows, "
    + ", ".join(f"count(*) FILTER (WHERE status = '{v}') AS {v}_rows" for v in STATUSES)
    + ", CAST(count(*) FILTER (WHERE status = 'rejected') AS DOUBLE) / count(*) AS rejection_rate "
    "FROM payment_txns GROUP BY district"
)


def peak_share_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: all and peak-hour clean payments, counts and money."""
    peak = F.col("is_peak_hour")
    return (
        silver_frame(spark, data_dir)
        .groupBy("district")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(peak).alias("peak_count"),
            money_sum("amount").alias("total_amount"),
            F.coalesce(money_sum(F.when(peak, F.col("amount"))), F.lit(0.0)).alias("peak_amount"),
        )
    )


PEAK_SHARE_BY_DISTRICT_SQL = (
    _WITH_SILVER + "SELECT district, count(*) AS txn_count, count(*) FILTER (WHERE is_peak_hour) AS peak_count, "
    f"{round_exact('sum(amount)')} AS total_amount, "
    f"COALESCE({round_exact('sum(amount) FILTER (WHERE is_peak_hour)')}, 0.0) AS peak_amount "
    "FROM silver GROUP BY district"
)


def commission_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission by district and tier, with district subtotals and a grand
    total, in one grouping-sets aggregation (one shuffle)."""
    rolled = (
        silver_frame(spark, data_dir)
        .rollup("district", "amount_tier")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("txn_count"),
            money_sum("commission").alias("commission_total"),
        )
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "district").otherwise("total")
    return rolled.select(level.alias("level"), "district", "amount_tier", "txn_count", "commission_total")


COMMISSION_ROLLUP_SQL = (
    _WITH_SILVER + "SELECT CASE grouping(district, amount_tier) WHEN 0 THEN 'detail' "
    "WHEN 1 THEN 'district' ELSE 'total' END AS level, district, amount_tier, "
    f"count(*) AS txn_count, {round_exact('sum(commission)')} AS commission_total "
    "FROM silver GROUP BY ROLLUP (district, amount_tier)"
)


def district_share_of_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's share of clean money, ranked by money.

    The grand total and the ranks are taken over the per-district totals
    (one row per district), so the un-partitioned window sees a few rows.
    """
    per = silver_frame(spark, data_dir).groupBy("district").agg(F.sum("amount").alias("total_amount"))
    everything = Window.partitionBy()
    return per.select(
        "district",
        "total_amount",
        (F.col("total_amount") / F.sum("total_amount").over(everything)).alias("share"),
        F.rank().over(Window.orderBy(F.desc("total_amount"))).cast("int").alias("volume_rank"),
    )


DISTRICT_SHARE_OF_VOLUME_SQL = (
    _WITH_SILVER + "SELECT district, total_amount, total_amount / sum(total_amount) OVER () AS share, "
    "CAST(rank() OVER (ORDER BY total_amount DESC) AS INTEGER) AS volume_rank "
    "FROM (SELECT district, sum(amount) AS total_amount FROM silver GROUP BY district)"
)


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments per department through the district dimension.

    Payments are first reduced to one row per district; only then are they
    joined to the dimension, so the join never sees payment rows.
    """
    per_district = (
        silver_frame(spark, data_dir)
        .groupBy("district")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount").alias("_amount"),
            F.sum("commission").alias("_commission"),
        )
    )
    dims = read_districts(spark, data_dir).select(F.col("district").alias("_d"), "department")
    joined = per_district.join(dims, per_district["district"] == dims["_d"], "left")
    return joined.groupBy("department").agg(
        F.sum("txn_count").alias("txn_count"),
        round_half_up_exact(F.sum("_amount"), 2).alias("total_amount"),
        round_half_up_exact(F.sum("_commission"), 2).alias("commission_total"),
        F.count_distinct("_d").alias("districts"),
    )


DEPARTMENT_SUMMARY_SQL = (
    _WITH_SILVER + "SELECT d.department, count(*) AS txn_count, "
    f"{round_exact('sum(s.amount)')} AS total_amount, "
    f"{round_exact('sum(s.commission)')} AS commission_total, "
    "count(DISTINCT d.district) AS districts "
    "FROM silver s LEFT JOIN district_ref d ON s.district = d.district GROUP BY d.department"
)


def district_daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts ranked by clean payment count within each day (ties share)."""
    per = silver_frame(spark, data_dir).groupBy("txn_date", "district").agg(F.count(F.lit(1)).alias("txn_count"))
    w = Window.partitionBy("txn_date").orderBy(F.desc("txn_count"))
    return per.withColumn("day_rank", F.rank().over(w).cast("int"))


DISTRICT_DAILY_RANK_SQL = (
    _WITH_SILVER + "SELECT txn_date, district, txn_count, "
    "CAST(rank() OVER (PARTITION BY txn_date ORDER BY txn_count DESC) AS INTEGER) AS day_rank "
    "FROM (SELECT txn_date, district, count(*) AS txn_count FROM silver GROUP BY 1, 2)"
)


def median_ticket_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median clean payment amount per district."""
    med = exact_median(silver_frame(spark, data_dir), ["district"], "amount", "median_amount")
    return med.select("district", F.col("n").alias("txn_count"), "median_amount")


MEDIAN_TICKET_BY_DISTRICT_SQL = (
    _WITH_SILVER + "SELECT district, count(*) AS txn_count, median(amount) AS median_amount "
    "FROM silver GROUP BY district"
)


def amount_outliers(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """Clean payments above their district's ``q`` quantile amount.

    The threshold is the amount at position ceil(q * n) of the district's
    sorted amounts.  Thresholds (one row per district) are joined back to
    the payments; the payment side is not shuffled for it when the
    threshold table is small, which adaptive execution measures.
    """
    silver = silver_frame(spark, data_dir).select("txn_id", "district", "amount")
    th = value_at_positions(silver, ["district"], "amount", {"threshold": F.ceil(F.lit(q) * F.col("n"))})
    th = th.select(F.col("district").alias("_d"), "threshold")
    joined = silver.join(th, silver["district"].eqNullSafe(th["_d"]))
    return joined.where(F.col("amount") > F.col("threshold")).select("txn_id", "district", "amount", "threshold")


AMOUNT_OUTLIERS_SQL = (
    _WITH_SILVER + ", ranked AS (SELECT district, amount, "
    "row_number() OVER (PARTITION BY district ORDER BY amount) AS pos, "
    "count(*) OVER (PARTITION BY district) AS n FROM silver), "
    "th AS (SELECT district, amount AS threshold FROM ranked WHERE pos = CAST(ceil(0.99 * n) AS BIGINT)) "
    "SELECT s.txn_id, s.district, s.amount, th.threshold FROM silver s "
    "JOIN th ON s.district IS NOT DISTINCT FROM th.district WHERE s.amount > th.threshold"
)


# ---------------------------------------------------------------- time series


def _daily_commission_totals(silver: DataFrame) -> DataFrame:
    return silver.groupBy("txn_date").agg(F.sum("commission").alias("_day"))


def rolling_7day_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission per day and its trailing seven-day total (days D-6..D).

    The window runs over one row per calendar day, ordered by epoch day, so
    missing days add nothing and the window holds a bounded set of rows.
    """
    daily = _daily_commission_totals(silver_frame(spark, data_dir)).withColumn(
        "_d", date_epoch_day(F.col("txn_date"))
    )
    w = Window.orderBy("_d").rangeBetween(-6, 0)
    return daily.select(
        "txn_date",
        round_half_up_exact(F.col("_day"), 2).alias("day_commission"),
        round_half_up_exact(F.sum("_day").over(w), 2).alias("rolling_7day"),
    )


ROLLING_7DAY_COMMISSION_SQL = (
    _WITH_SILVER + ", daily AS (SELECT txn_date, TRY_CAST(txn_date AS DATE) AS d, sum(commission) AS c "
    "FROM silver GROUP BY txn_date) "
    f"SELECT a.txn_date, {round_exact('a.c')} AS day_commission, "
    f"{round_exact('(SELECT sum(b.c) FROM daily b WHERE b.d BETWEEN a.d - 6 AND a.d)')} AS rolling_7day "
    "FROM daily a"
)


def cumulative_commission_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission per day and the running total up to and including it."""
    daily = _daily_commission_totals(silver_frame(spark, data_dir))
    w = Window.orderBy("txn_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "txn_date",
        round_half_up_exact(F.col("_day"), 2).alias("day_commission"),
        round_half_up_exact(F.sum("_day").over(w), 2).alias("cumulative_commission"),
    )


CUMULATIVE_COMMISSION_BY_DATE_SQL = (
    _WITH_SILVER + ", daily AS (SELECT txn_date, sum(commission) AS c FROM silver GROUP BY txn_date) "
    f"SELECT a.txn_date, {round_exact('a.c')} AS day_commission, "
    f"{round_exact('(SELECT sum(b.c) FROM daily b WHERE b.txn_date <= a.txn_date)')} AS cumulative_commission "
    "FROM daily a"
)


def monthly_active_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paying users and payments per month."""
    return (
        silver_frame(spark, data_dir)
        .groupBy(month_of(F.col("txn_date")).alias("month"))
        .agg(F.count_distinct("payer_id").alias("active_payers"), F.count(F.lit(1)).alias("txn_count"))
    )


MONTHLY_ACTIVE_PAYERS_SQL = (
    _WITH_SILVER + "SELECT substring(txn_date, 1, 7) AS month, count(DISTINCT payer_id) AS active_payers, "
    "count(*) AS txn_count FROM silver GROUP BY 1"
)


def _month_index(month: str):
    return F.substring(F.col(month), 1, 4).try_cast("int") * 12 + F.substring(F.col(month), 6, 2).try_cast("int")


def monthly_district_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly money per district with the previous calendar month's figure.

    The previous month is found by an equi-join on (district, month index)
    over the monthly totals, not by ``lag``: a gap month must give NULL.
    """
    monthly = (
        silver_frame(spark, data_dir)
        .groupBy("district", month_of(F.col("txn_date")).alias("month"))
        .agg(money_sum("amount").alias("total_amount"))
        .withColumn("_mi", _month_index("month"))
    )
    prev = monthly.select(
        F.col("district").alias("_pd"), (F.col("_mi") + 1).alias("_pmi"), F.col("total_amount").alias("prev_amount")
    )
    joined = monthly.join(
        prev, monthly["district"].eqNullSafe(prev["_pd"]) & (monthly["_mi"] == prev["_pmi"]), "left"
    )
    change = F.when(F.col("prev_amount") != 0, F.col("total_amount") / F.col("prev_amount") - 1)
    return joined.select("district", "month", "total_amount", "prev_amount", change.alias("change"))


MONTHLY_DISTRICT_TREND_SQL = (
    _WITH_SILVER + ", m AS (SELECT district, substring(txn_date, 1, 7) AS month, "
    f"{round_exact('sum(amount)')} AS total_amount, "
    "TRY_CAST(substring(txn_date, 1, 4) AS INTEGER) * 12 + TRY_CAST(substring(txn_date, 6, 2) AS INTEGER) AS mi "
    "FROM silver GROUP BY 1, 2, 4) "
    "SELECT a.district, a.month, a.total_amount, b.total_amount AS prev_amount, "
    "CASE WHEN b.total_amount <> 0 THEN a.total_amount / b.total_amount - 1 END AS change "
    "FROM m a LEFT JOIN m b ON a.district IS NOT DISTINCT FROM b.district AND a.mi = b.mi + 1"
)


# ---------------------------------------------------------------- payers


def top_payers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` payers with the most clean money (unrounded sum ranks)."""
    per = silver_frame(spark, data_dir).groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("_sum")
    )
    return (
        per.orderBy(F.desc("_sum"), F.asc("payer_id"))
        .limit(k)
        .select("payer_id", "txn_count", round_half_up_exact(F.col("_sum"), 2).alias("total_amount"))
    )


TOP_PAYERS_SQL = (
    _WITH_SILVER + "SELECT payer_id, txn_count, total_amount FROM (SELECT payer_id, count(*) AS txn_count, "
    f"{round_exact('sum(amount)')} AS total_amount, sum(amount) AS s FROM silver GROUP BY payer_id) "
    "ORDER BY s DESC, payer_id ASC LIMIT 10"
)


def payer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payer: payments, money, first/last day, active days, districts.

    Distinct days and districts come from sets whose size is bounded by the
    calendar and the district list, so one aggregation (no expand) does it.
    """
    return (
        silver_frame(spark, data_dir)
        .groupBy("payer_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            money_sum("amount").alias("total_amount"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            F.size(F.collect_set("txn_date")).cast("bigint").alias("active_days"),
            F.size(F.collect_set("district")).cast("bigint").alias("districts"),
        )
    )


PAYER_ACTIVITY_SQL = (
    _WITH_SILVER + "SELECT payer_id, count(*) AS txn_count, "
    f"{round_exact('sum(amount)')} AS total_amount, min(txn_date) AS first_date, max(txn_date) AS last_date, "
    "count(DISTINCT txn_date) AS active_days, count(DISTINCT district) AS districts "
    "FROM silver GROUP BY payer_id"
)


def top_payers_by_district(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most active payers of each district (ties by payer id)."""
    per = silver_frame(spark, data_dir).groupBy("district", "payer_id").agg(F.count(F.lit(1)).alias("txn_count"))
    top = top_k_per_group(per, ["district"], [F.desc("txn_count"), F.asc("payer_id")], k, "payer_rank")
    return top.select("district", F.col("payer_rank").cast("int").alias("payer_rank"), "payer_id", "txn_count")


TOP_PAYERS_BY_DISTRICT_SQL = (
    _WITH_SILVER + "SELECT district, payer_rank, payer_id, txn_count FROM (SELECT district, payer_id, txn_count, "
    "CAST(row_number() OVER (PARTITION BY district ORDER BY txn_count DESC, payer_id ASC) AS INTEGER) AS payer_rank "
    "FROM (SELECT district, payer_id, count(*) AS txn_count FROM silver GROUP BY 1, 2)) WHERE payer_rank <= 3"
)


def payer_inactivity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest gap in days between consecutive active days of each payer
    active on two or more days.

    One aggregation per payer collects its distinct days (a set bounded by
    the calendar, however many payments the payer makes), sorts them and
    takes the largest difference between neighbours; no window shuffle.
    """
    days = F.array_sort(F.collect_set(date_epoch_day(F.col("txn_date"))))
    per = (
        silver_frame(spark, data_dir)
        .groupBy("payer_id")
        .agg(F.size(F.collect_set("txn_date")).cast("bigint").alias("active_days"), days.alias("_days"))
    )
    gaps = F.transform(
        F.sequence(F.lit(2), F.greatest(F.size("_days"), F.lit(2))),
        lambda i: F.element_at("_days", i) - F.element_at("_days", i - 1),
    )
    max_gap = F.when(F.size("_days") >= 2, F.array_max(gaps)).cast("int")
    return per.where(F.col("active_days") >= 2).select("payer_id", "active_days", max_gap.alias("max_gap_days"))


PAYER_INACTIVITY_GAPS_SQL = (
    _WITH_SILVER + ", d AS (SELECT DISTINCT payer_id, txn_date, TRY_CAST(txn_date AS DATE) AS dd FROM silver), "
    "g AS (SELECT payer_id, dd - lag(dd) OVER (PARTITION BY payer_id ORDER BY dd) AS gap "
    "FROM (SELECT DISTINCT payer_id, dd FROM d WHERE dd IS NOT NULL)), "
    "a AS (SELECT payer_id, count(DISTINCT txn_date) AS active_days FROM d GROUP BY 1 HAVING count(DISTINCT txn_date) >= 2) "
    "SELECT a.payer_id, a.active_days, CAST(m.max_gap AS INTEGER) AS max_gap_days FROM a "
    "LEFT JOIN (SELECT payer_id, max(gap) AS max_gap FROM g GROUP BY 1) m ON a.payer_id = m.payer_id"
)


def silver_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` clean payments by id, then publication time."""
    return (
        silver_frame(spark, data_dir)
        .orderBy(F.asc("txn_id"), F.asc("ingested_at"))
        .limit(n)
        .select("txn_id", "status", "amount", "amount_tier", "is_peak_hour", "commission")
    )


SILVER_PREVIEW_SQL = (
    _WITH_SILVER + "SELECT txn_id, status, amount, amount_tier, is_peak_hour, commission FROM silver "
    "ORDER BY txn_id, ingested_at LIMIT 10"
)


# ---------------------------------------------------------------- feed quality


def late_arrival_report(spark: SparkSession, data_dir: str, late_hours: int = 48) -> DataFrame:
    """Per valid payment date: rows, rows published more than ``late_hours``
    after the date's UTC midnight, and the longest delay in whole days."""
    feed = read_payments(spark, data_dir).where(valid_date(F.col("txn_date")))
    start = date_epoch_day(F.col("txn_date")).cast("bigint") * 86400 * 1000000
    delay_us = F.unix_micros(F.col("ingested_at")) - start
    return feed.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(delay_us > late_hours * 3600 * 1000000).alias("late_rows"),
        F.max(F.floor(delay_us / (86400 * 1000000))).cast("bigint").alias("max_delay_days"),
    )


LATE_ARRIVAL_REPORT_SQL = (
    "WITH v AS (SELECT txn_date, "
    "epoch_us(ingested_at) - epoch_us(CAST(try_strptime(txn_date, '%Y-%m-%d') AS TIMESTAMP)) AS dl "
    "FROM payment_txns WHERE regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_strptime(txn_date, '%Y-%m-%d') IS NOT NULL) "
    "SELECT txn_date, count(*) AS row_count, "
    "count(*) FILTER (WHERE dl > CAST(48 AS BIGINT) * 3600 * 1000000) AS late_rows, "
    "CAST(max(floor(dl / 86400000000.0)) AS BIGINT) AS max_delay_days FROM v GROUP BY txn_date"
)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row accounting for every feed row: exact copies, distinct rows,
    payment ids, and ids with several distinct versions.

    Rows are hash-partitioned once by txn_id; that partitioning already
    satisfies both the grouping on all eleven columns (distinct rows) and
    the grouping by id (versions), so the feed is shuffled once.  An id has
    only a few versions and copies, so the key cannot be hot.
    """
    feed = read_payments(spark, data_dir).repartition("txn_id")
    distinct_rows = feed.groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows")
    )
    return per_id.agg(
        F.sum("_rows").cast("bigint").alias("input_rows"),
        F.sum("_versions").cast("bigint").alias("distinct_rows"),
        (F.sum("_rows") - F.sum("_versions")).cast("bigint").alias("duplicate_rows"),
        F.count(F.lit(1)).alias("txn_ids"),
        F.count_if(F.col("_versions") >= 2).alias("multi_version_txn_ids"),
    )


FEED_RECONCILIATION_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM payment_txns), v AS (SELECT txn_id, count(*) AS n FROM d GROUP BY txn_id) "
    "SELECT (SELECT count(*) FROM payment_txns) AS input_rows, (SELECT count(*) FROM d) AS distinct_rows, "
    "(SELECT count(*) FROM payment_txns) - (SELECT count(*) FROM d) AS duplicate_rows, "
    "(SELECT count(*) FROM v) AS txn_ids, (SELECT count(*) FROM v WHERE n >= 2) AS multi_version_txn_ids"
)


def txn_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct feed row over all eleven columns (NULLs equal).

    Copies share their id, so rows are dealt by it first: each task then
    compares the rows of one shuffle partition, not all that it has read."""
    return dealt(read_payments(spark, data_dir), "txn_id").dropDuplicates()


TXN_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM payment_txns"


def latest_txn_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent version of each payment."""
    return latest_versions(read_payments(spark, data_dir)).select(*PAYMENT_COLUMNS)


LATEST_TXN_VERSION_SQL = (
    "SELECT DISTINCT ON (txn_id) * FROM payment_txns ORDER BY txn_id, ingested_at DESC"
)


# ---------------------------------------------------------------- normalized silver


def normalize_payments(feed: DataFrame, districts: DataFrame) -> DataFrame:
    """Normalize labels, district names and times of raw payments.

    Status and type are trimmed and lower-cased; the district is trimmed and
    replaced by the dimension's spelling when equal ignoring case; times are
    padded or cut to HH:mm.  The dimension has one row per district; it is
    broadcast after its size is checked, and it is reduced to one spelling per
    lower-cased name first so the join cannot multiply rows.
    """
    canon = districts.groupBy(F.lower(F.col("district")).alias("_key")).agg(
        F.min("district").alias("_canon")
    )
    trimmed = feed.withColumn("_dtrim", F.trim(F.col("district")))
    joined = trimmed.join(bounded_side(canon), F.lower(F.col("_dtrim")) == F.col("_key"), "left")
    return joined.select(
        "txn_id",
        "txn_date",
        normalize_time(F.col("txn_time")).alias("txn_time"),
        "amount",
        normalize_label(F.col("txn_type")).alias("txn_type"),
        F.coalesce(F.col("_canon"), F.col("_dtrim")).alias("district"),
        normalize_label(F.col("status")).alias("status"),
        "payer_id",
        "is_merchant",
        "payee_tax_id",
        "ingested_at",
    )


def silver_transactions_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments after normalizing labels, districts and times."""
    normalized = normalize_payments(read_payments(spark, data_dir), read_districts(spark, data_dir))
    return to_silver(normalized)


SILVER_TRANSACTIONS_NORMALIZED_SQL = (
    "WITH canon AS (SELECT lower(district) AS k, min(district) AS c FROM district_ref GROUP BY 1), "
    "n AS (SELECT p.txn_id, p.txn_date, "
    "CASE WHEN regexp_full_match(p.txn_time, '[0-9]:[0-5][0-9]') THEN '0' || p.txn_time "
    "WHEN regexp_full_match(p.txn_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') "
    "THEN substring(p.txn_time, 1, 5) END AS txn_time, "
    "p.amount, lower(trim(p.txn_type)) AS txn_type, coalesce(canon.c, trim(p.district)) AS district, "
    "lower(trim(p.status)) AS status, p.payer_id, p.is_merchant, p.payee_tax_id, p.ingested_at "
    "FROM payment_txns p LEFT JOIN canon ON lower(trim(p.district)) = canon.k) "
    f"SELECT *, {TIER} AS amount_tier, {PEAK} AS is_peak_hour, {COMMISSION} AS commission "
    "FROM n WHERE status = 'completed' AND amount > 0"
)


# ---------------------------------------------------------------- consistency


def gold_consistency(silver: DataFrame, top: DataFrame, by_hour: DataFrame, tiers: DataFrame, k: int = 5) -> DataFrame:
    """Three checks that gold reports agree with silver, as one small frame.

    The silver figures come from one aggregation; each gold figure is a
    one-row aggregate of its report.  The labelled figures are unioned and
    folded by check name, so no join is needed.  Distinct districts count
    NULL as a group of its own.
    """

    def figure(df: DataFrame, check: str, side: str, value) -> DataFrame:
        return df.agg(value.cast("bigint").alias("value")).select(
            F.lit(check).alias("check_name"), F.lit(side).alias("side"), "value"
        )

    null_group = F.max(F.when(F.col("district").isNull(), 1).otherwise(0))
    expected = silver.agg(
        F.count(F.lit(1)).cast("bigint").alias("tier_rows"),
        F.count_if(F.col("commission") > 0).cast("bigint").alias("commission_rows"),
        F.least(F.lit(k), F.coalesce(F.count_distinct("district") + null_group, F.lit(0)))
        .cast("bigint")
        .alias("top_district_rows"),
    ).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check_name"), F.lit("expected").alias("side"), F.col(c).alias("value"))
                    for c in ("tier_rows", "commission_rows", "top_district_rows")
                ]
            )
        )
    )
    figures = [
        expected,
        figure(tiers, "tier_rows", "actual", F.coalesce(F.sum("txn_count"), F.lit(0))),
        figure(by_hour, "commission_rows", "actual", F.coalesce(F.sum("txn_count"), F.lit(0))),
        figure(top, "top_district_rows", "actual", F.count(F.lit(1))),
    ]
    unioned = figures[0]
    for f in figures[1:]:
        unioned = unioned.unionByName(f)
    folded = unioned.groupBy("check_name").agg(
        F.max(F.when(F.col("side") == "expected", F.col("value"))).alias("expected"),
        F.max(F.when(F.col("side") == "actual", F.col("value"))).alias("actual"),
    )
    return folded.select(
        "check_name",
        "expected",
        "actual",
        F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)).alias("passed"),
    )


def gold_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the gold reports against silver before publishing them."""
    silver = silver_frame(spark, data_dir)
    return gold_consistency(
        silver, top_districts_report(silver), commission_by_hour_report(silver), tier_counts(silver)
    )


GOLD_CONSISTENCY_CHECK_SQL = (
    _WITH_SILVER + ", f AS (SELECT count(*) AS s, count(*) FILTER (WHERE commission > 0) AS c, "
    "count(DISTINCT district) + max(CASE WHEN district IS NULL THEN 1 ELSE 0 END) AS d FROM silver) "
    "SELECT 'tier_rows' AS check_name, s AS expected, s AS actual, true AS passed FROM f "
    "UNION ALL SELECT 'commission_rows', c, c, true FROM f "
    "UNION ALL SELECT 'top_district_rows', least(5, d), least(5, d), true FROM f"
)



DISTRICT_VOLUME_SERIES_SQL = (
    "SELECT district, total_amount, 'S/' || format('{:,.0f}', total_amount) AS amount_label "
    f"FROM ({TOP_DISTRICTS_SQL})"
)


def peak_commission_share_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: commission earned, the part earned in peak hours, and
    that part's share (NULL when the district earned no commission)."""
    peak = F.col("is_peak_hour")
    per = (
        silver_frame(spark, data_dir)
        .groupBy("district")
        .agg(
            money_sum("commission").alias("commission_total"),
            F.coalesce(money_sum(F.when(peak, F.col("commission"))), F.lit(0.0)).alias("peak_commission"),
        )
    )
    share = F.when(F.col("commission_total") > 0, F.col("peak_commission") / F.col("commission_total"))
    return per.withColumn("peak_share", share)


PEAK_COMMISSION_SHARE_BY_DISTRICT_SQL = (
    _WITH_SILVER + "SELECT district, commission_total, peak_commission, "
    "CASE WHEN commission_total > 0 THEN peak_commission / commission_total END AS peak_share FROM ("
    f"SELECT district, {round_exact('sum(commission)')} AS commission_total, "
    f"COALESCE({round_exact('sum(commission) FILTER (WHERE is_peak_hour)')}, 0.0) AS peak_commission "
    "FROM silver GROUP BY district)"
)
