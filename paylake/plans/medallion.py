"""Bronze, silver and gold tables of the payment feed.

Jobs here store their results as catalog tables in a namespace (default
``wallet``) and return the stored rows read back.  Each layer is read from
the stored layer before it, so a gold table always reflects a committed
silver table.  Tables are replaced by publishing a new version (see
``paylake.sources.tables``): a failed or interrupted run leaves the
previous tables readable, and rerunning gives the same tables.

Row counts for the run log come from ``observe`` during the writes, so no
extra pass over the data is needed to report them.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylake.functions.payments import (
    DEFAULT_RULES,
    STATUSES,
    TXN_TYPES,
    SilverRules,
    is_clean,
    valid_date,
    valid_time,
)
from paylake.operators.cleaning import silver_rows, to_silver, with_silver_columns
from paylake.operators.documents import delete_matching
from paylake.operators.joins import bounded_side
from paylake.operators.newest import merge_newest
from paylake.plans import payment_reports as _reports
from paylake.plans import sqltext as _silver_sql
from paylake.plans.payment_reports import commission_by_hour_report, top_districts_report
from paylake.sources.readers import feed_key, read_districts, read_merchants, read_payments
from paylake.sources.retention import remove_replaced, stored_rows
from paylake.sources.schemas import PAYMENT_COLUMNS, SILVER_COLUMNS
from paylake.sources.tables import (
    DEFAULT_NAMESPACE,
    ensure_namespace,
    create_partitioned,
    overwrite_partition,
    publish_split,
    publish_table,
    table_exists,
)

log = logging.getLogger(__name__)

BRONZE = "bronze"
SILVER = "silver"
GOLD_TOP_DISTRICTS = "gold_top_districts"
GOLD_COMMISSION_BY_HOUR = "gold_commission_by_hour"


def _name(namespace: str, table: str) -> str:
    return f"{namespace}.{table}"


def store_bronze(spark: SparkSession, feed: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Store raw payments unchanged as the bronze table; log the row count."""
    ensure_namespace(spark, namespace)
    obs = Observation("bronze")
    stored = publish_table(spark, feed.observe(obs, F.count(F.lit(1)).alias("rows")), _name(namespace, BRONZE))
    log.info("bronze %s: %s rows stored", namespace, obs.get.get("rows"))
    return stored


def bronze_ingest(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Read the raw feed with its declared schema and store it unchanged as
    the bronze table (no filtering, trimming or de-duplication)."""
    return store_bronze(spark, read_payments(spark, data_dir), namespace)


def store_silver(
    spark: SparkSession, namespace: str = DEFAULT_NAMESPACE, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Clean the stored bronze table into the silver table.

    Kept and removed counts are observed on the bronze rows during the same
    write; observing before the filter means the scan reads every row, which
    the write needs anyway.
    """
    bronze = spark.table(_name(namespace, BRONZE))
    obs = Observation("silver")
    counted = bronze.observe(
        obs, F.count(F.lit(1)).alias("input_rows"), F.count_if(is_clean(rules)).alias("kept_rows")
    )
    stored = publish_table(spark, to_silver(counted, rules), _name(namespace, SILVER))
    metrics = obs.get
    log.info(
        "silver %s: %s kept, %s removed",
        namespace,
        metrics.get("kept_rows"),
        metrics.get("input_rows", 0) - metrics.get("kept_rows", 0),
    )
    return stored


def silver_transactions(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Store bronze from the feed, then clean the stored bronze into silver."""
    bronze_ingest(spark, data_dir, namespace)
    return store_silver(spark, namespace).select(*SILVER_COLUMNS)


def store_gold(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Both gold reports from the stored silver table, each stored."""
    silver = spark.table(_name(namespace, SILVER))
    top = publish_table(spark, top_districts_report(silver, k), _name(namespace, GOLD_TOP_DISTRICTS))
    hours = publish_table(spark, commission_by_hour_report(silver), _name(namespace, GOLD_COMMISSION_BY_HOUR))
    return top, hours


def top_districts(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE, k: int = 5) -> DataFrame:
    """The five districts with the most clean payments, stored as a gold
    table (replacing any earlier one) and returned in rank order."""
    silver = to_silver(read_payments(spark, data_dir))
    stored = publish_table(spark, top_districts_report(silver, k), _name(namespace, GOLD_TOP_DISTRICTS))
    return stored.orderBy(F.desc("txn_count"), F.asc_nulls_last("district"))


def commission_by_hour(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Commission revenue per hour of day, stored as a gold table and
    returned highest first."""
    silver = to_silver(read_payments(spark, data_dir))
    stored = publish_table(spark, commission_by_hour_report(silver), _name(namespace, GOLD_COMMISSION_BY_HOUR))
    return stored.orderBy(F.desc("commission_total"), F.asc_nulls_last("hour_of_day"))


def medallion_refresh(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Rebuild bronze, silver and both gold tables, each layer read from the
    stored one before it.  Returns one row per stored table with its row
    count, counted on the stored tables."""
    bronze_ingest(spark, data_dir, namespace)
    store_silver(spark, namespace)
    store_gold(spark, namespace)
    counts = None
    for table in (BRONZE, SILVER, GOLD_TOP_DISTRICTS, GOLD_COMMISSION_BY_HOUR):
        one = spark.table(_name(namespace, table)).agg(F.count(F.lit(1)).alias("row_count"))
        one = one.select(F.lit(table).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# ---------------------------------------------------------------- erasure and clean-up


def _accounted_in_gold(spark: SparkSession, namespace: str) -> dict[str, int]:
    """Payments that each gold table accounts for: the sum of its counts."""
    return {
        table: spark.table(_name(namespace, table)).agg(F.sum("txn_count")).first()[0] or 0
        for table in (GOLD_TOP_DISTRICTS, GOLD_COMMISSION_BY_HOUR)
    }


def _erase(spark: SparkSession, name: str, theirs: F.Column) -> tuple[int, int]:
    """Rewrite a table without ``theirs``, if it holds any; its row counts before and after.

    The counts are observed during the write, so they need no scan of their own.
    """
    rows = spark.table(name)
    if rows.where(theirs).isEmpty():
        count = rows.count()
        return count, count
    obs = Observation()
    counted = rows.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(theirs).alias("erased"))
    publish_table(spark, delete_matching(counted, theirs), name)
    return obs.get["rows"], obs.get["rows"] - obs.get["erased"]


def erase_payers(spark: SparkSession, payer_ids: Sequence[str], namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Erase payers from the four stored payment tables.

    Their rows leave bronze and silver (each rewritten only if it holds any),
    both gold tables are made anew from silver, and the files that held them are
    removed as far as this run has written them; older versions of earlier runs
    are left to the storage's lifecycle rules.  Every table is replaced as a
    whole and the steps look at what is stored, so after a stop at any point
    another call finishes the work.  Returns, per table, the payments accounted
    for before and after this call.
    """
    theirs = F.col("payer_id").isin(list(payer_ids))
    rows = [(table, *_erase(spark, _name(namespace, table), theirs)) for table in (BRONZE, SILVER)]
    before = _accounted_in_gold(spark, namespace)
    store_gold(spark, namespace)
    remove_replaced(spark)
    after = _accounted_in_gold(spark, namespace)
    rows += [(table, before[table], after[table]) for table in before]
    return spark.createDataFrame(rows, "table_name string, txn_before long, txn_after long")


def payer_erasure(
    spark: SparkSession,
    data_dir: str,
    payer_ids: Sequence[str] = ("USR0000000001", "USR0000000002"),
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Build the four payment tables from the feed, then erase ``payer_ids`` from them."""
    medallion_refresh(spark, data_dir, namespace)
    return erase_payers(spark, payer_ids, namespace)


def replaced_data_cleanup(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Store the payment feed and the merchant documents twice, then remove the
    versions that no table uses; what is left, counted in storage.

    By default the tables get a namespace of their own.  In one that earlier runs
    have used, their replaced versions stay and are counted as well.
    """
    namespace = namespace or f"wallet_cleanup_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, namespace)
    tables = {BRONZE: read_payments(spark, data_dir), "merchants": read_merchants(spark, data_dir)}
    for _ in range(2):
        for table, rows in tables.items():
            publish_table(spark, rows, _name(namespace, table))
    remove_replaced(spark)
    bronze, merchants = (stored_rows(spark, _name(namespace, table)) for table in tables)
    return bronze.unionByName(merchants)


# ---------------------------------------------------------------- validation


def quarantine_reason(district_ok) -> F.Column:
    """The first failed check of a raw payment row, or NULL if it passes."""
    return (
        F.when(~valid_date(F.col("txn_date")), F.lit("bad_date"))
        .when(~valid_time(F.col("txn_time")), F.lit("bad_time"))
        .when(F.col("amount").isNull(), F.lit("null_amount"))
        .when(~F.coalesce(F.col("txn_type").isin(*TXN_TYPES), F.lit(False)), F.lit("bad_type"))
        .when(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)), F.lit("bad_status"))
        .when(~district_ok, F.lit("unknown_district"))
    )


def classify_feed(feed: DataFrame, districts: DataFrame) -> DataFrame:
    """Raw payments with a ``reason`` column (NULL for passing rows).

    The district dimension has a fixed size; it is broadcast after its size
    is checked, so the feed is never shuffled for the lookup.
    """
    known = bounded_side(districts.select(F.col("district").alias("_known")).distinct())
    tagged = feed.join(known, feed["district"] == F.col("_known"), "left")
    return tagged.select(*PAYMENT_COLUMNS, quarantine_reason(F.col("_known").isNotNull()).alias("reason"))


def bronze_quarantine(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Set aside raw payment rows that fail validation, each with the first
    reason it fails; passing rows go to the validated bronze table.

    The feed is classified and written once; both tables point at their
    half of the same write."""
    classified = classify_feed(read_payments(spark, data_dir), read_districts(spark, data_dir))
    ensure_namespace(spark, namespace)
    _, quarantined = publish_split(
        spark,
        classified,
        F.col("reason").isNull(),
        _name(namespace, "bronze_validated"),
        PAYMENT_COLUMNS,
        _name(namespace, "bronze_quarantine"),
    )
    return quarantined


# ---------------------------------------------------------------- incremental


def daily_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    day: str = "2025-03-15",
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Rebuild one day of the date-partitioned silver table from bronze.

    A missing table is first built for every day.  After that only the
    partition for ``day`` is replaced (new folder, partition re-pointed); other
    days keep their files.  A day that no longer has any silver row is
    left empty.  Rerunning gives the same rows.
    """
    table = _name(namespace, "silver_by_date")
    feed = read_payments(spark, data_dir)
    if not table_exists(spark, table):
        create_partitioned(spark, to_silver(feed), table, ["txn_date"])
    else:
        day_rows = to_silver(feed.where(F.col("txn_date") == F.lit(day)))
        overwrite_partition(spark, day_rows, table, "txn_date", day)
    return spark.table(table).where(F.col("txn_date") == F.lit(day)).select(*SILVER_COLUMNS)


# ---------------------------------------------------------------- upsert merge


def merge_silver(
    spark: SparkSession, batch: DataFrame, name: str, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Merge raw payment versions into table ``name`` by txn_id; its silver rows.

    The table keeps the newest version of every payment with the silver columns,
    clean or not: an id whose newest version is no longer clean is absent from
    silver, and an older clean version that comes late stays out.
    """
    stored = merge_newest(spark, batch.select(*PAYMENT_COLUMNS), name, lambda newest: with_silver_columns(newest, rules))
    return silver_rows(stored, rules).select(*SILVER_COLUMNS)


def silver_upsert_merge(
    spark: SparkSession,
    data_dir: str,
    namespace: str = DEFAULT_NAMESPACE,
    batches: int = 1,
    table: str | None = None,
) -> DataFrame:
    """Maintain silver by merging each payment's newest version by id.

    The feed is merged in ``batches`` slices (split by a hash of the row) into
    the stored table, which later calls go on from.  Any split, in any order,
    gives the same silver rows.  Each feed folder has a table of its own unless
    ``table`` names one; the view ``silver_merged`` shows the silver rows of the
    one merged last.
    """
    ensure_namespace(spark, namespace)
    name = table or f"{namespace}.payments_newest_{feed_key(data_dir)}"
    feed = read_payments(spark, data_dir)
    for i in range(batches):
        part = feed.where(F.pmod(F.xxhash64(*PAYMENT_COLUMNS), F.lit(batches)) == i) if batches > 1 else feed
        silver = merge_silver(spark, part, name)
    columns = ", ".join(SILVER_COLUMNS)
    clean = f"status = '{DEFAULT_RULES.kept_status}' AND amount > 0"
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.silver_merged AS SELECT {columns} FROM {name} WHERE {clean}")
    return silver


# ---------------------------------------------------------------- expected-result SQL

_SILVER_CTE = f"WITH silver AS ({_silver_sql.SILVER}) "
BRONZE_INGEST_SQL = "SELECT * FROM payment_txns"
SILVER_TRANSACTIONS_SQL = _SILVER_CTE + "SELECT * FROM silver"
TOP_DISTRICTS_SQL = _reports.TOP_DISTRICTS_SQL
COMMISSION_BY_HOUR_SQL = _reports.COMMISSION_BY_HOUR_SQL
MEDALLION_REFRESH_SQL = (
    _SILVER_CTE + "SELECT 'bronze' AS table_name, (SELECT count(*) FROM payment_txns) AS row_count "
    "UNION ALL SELECT 'silver', (SELECT count(*) FROM silver) "
    "UNION ALL SELECT 'gold_top_districts', (SELECT least(5, count(DISTINCT district) + "
    "max(CASE WHEN district IS NULL THEN 1 ELSE 0 END)) FROM silver) "
    "UNION ALL SELECT 'gold_commission_by_hour', (SELECT count(DISTINCT coalesce(substring(txn_time, 1, 2), '<null>')) "
    "FROM silver WHERE commission > 0)"
)
BRONZE_QUARANTINE_SQL = (
    "SELECT * FROM (SELECT p.*, CASE "
    "WHEN NOT coalesce(regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_strptime(txn_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date' "
    "WHEN NOT coalesce(regexp_full_match(txn_time, '([01][0-9]|2[0-3]):[0-5][0-9]'), false) THEN 'bad_time' "
    "WHEN amount IS NULL THEN 'null_amount' "
    "WHEN NOT coalesce(txn_type IN ('p2p', 'p2m', 'withdrawal', 'topup'), false) THEN 'bad_type' "
    "WHEN NOT coalesce(status IN ('completed', 'rejected', 'pending'), false) THEN 'bad_status' "
    "WHEN NOT EXISTS (SELECT 1 FROM district_ref d WHERE d.district = p.district) THEN 'unknown_district' "
    "END AS reason FROM payment_txns p) WHERE reason IS NOT NULL"
)
REPLACED_DATA_CLEANUP_SQL = (
    "SELECT 'bronze' AS table_name, count(*) AS row_count, count(*) AS stored_rows FROM payment_txns "
    "UNION ALL SELECT 'merchants', count(*), count(*) FROM merchant_docs"
)
DAILY_INCREMENTAL_REFRESH_SQL = _SILVER_CTE + "SELECT * FROM silver WHERE txn_date = '2025-03-15'"
SILVER_UPSERT_MERGE_SQL = (
    f"WITH latest AS ({_reports.LATEST_TXN_VERSION_SQL}) "
    f"SELECT *, {_silver_sql.TIER} AS amount_tier, {_silver_sql.PEAK} AS is_peak_hour, "
    f"{_silver_sql.COMMISSION} AS commission FROM latest WHERE status = 'completed' AND amount > 0"
)
