"""What payers do, by the newest version of each payment: where they buy, how fast
they pay in a row, and how they score against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.payments import DEFAULT_RULES, date_epoch_day, is_clean, normalize_time
from paylake.functions.rounding import cents
from paylake.operators.newest import dealt, latest_versions
from paylake.operators.running import running_totals
from paylake.sources.readers import read_payments
from paylake.sources.tables import DEFAULT_NAMESPACE, publish_table

MEASURES = ("recency", "frequency", "money")
SCORES = 5
_MINUTES_A_DAY = 1440

_NEWEST = "SELECT * FROM payment_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1"


def payer_merchant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each payer bought from each merchant, and at how many merchants it buys.

    Redelivered copies and payments rejected later are no purchases.  Merchants are
    counted on one row per pair, so a busy payer costs its merchants, not its payments.
    """
    feed = read_payments(spark, data_dir)
    newest = latest_versions(feed.select("txn_id", "ingested_at", "payer_id", "payee_tax_id", "txn_type", "status", "amount"))
    bought = is_clean() & (F.col("txn_type") == DEFAULT_RULES.commission_type) & F.col("payee_tax_id").isNotNull()
    pairs = newest.where(bought).groupBy("payer_id", "payee_tax_id").agg(F.count(F.lit(1)).alias("purchase_count"))
    merchants = pairs.groupBy("payer_id").agg(F.count(F.lit(1)).alias("merchant_count"))
    return pairs.join(merchants, "payer_id").select(
        "payer_id", "payee_tax_id", "purchase_count", (F.col("purchase_count") - 1).alias("repeat_count"), "merchant_count"
    )


PAYER_MERCHANT_PAIRS_SQL = f"""
WITH newest AS ({_NEWEST}), bought AS (
    SELECT payer_id, payee_tax_id FROM newest
    WHERE status = 'completed' AND amount > 0 AND txn_type = 'p2m' AND payee_tax_id IS NOT NULL
)
SELECT payer_id, payee_tax_id, count(*) AS purchase_count, count(*) - 1 AS repeat_count, any_value(merchants) AS merchant_count
FROM bought JOIN (SELECT payer_id, count(DISTINCT payee_tax_id) AS merchants FROM bought GROUP BY payer_id) USING (payer_id)
GROUP BY payer_id, payee_tax_id
"""


def _minute_text(minute: Column) -> Column:
    """Minutes since 1970 as 'yyyy-MM-dd HH:mm', whatever the session's time zone."""
    day = F.floor(minute / _MINUTES_A_DAY).cast("int")
    rest = F.pmod(minute, F.lit(_MINUTES_A_DAY))
    clock = F.format_string("%02d:%02d", F.floor(rest / 60), F.pmod(rest, F.lit(60)))
    return F.concat_ws(" ", F.date_from_unix_date(day).cast("string"), clock)


def find_bursts(feed: DataFrame, gap_minutes: int = 5, min_payments: int = 3) -> DataFrame:
    """Longest runs of a payer's payments, each at most ``gap_minutes`` after the last.

    Payments count whatever their status, type or amount; those without a readable
    time are left out.  They are first added up per payer and minute, so even the
    busiest payer has no more rows to order than the feed has minutes.
    """
    clock = normalize_time(F.col("txn_time"))
    of_day = F.substring(clock, 1, 2).try_cast("long") * 60 + F.substring(clock, 4, 2).try_cast("long")
    minute = (date_epoch_day(F.col("txn_date")) * _MINUTES_A_DAY + of_day).alias("minute")
    # Only numbers travel with the ids, not the texts that they are read from.
    rejected = (F.col("status") == "rejected").alias("rejected")
    newest = latest_versions(feed.select("txn_id", "ingested_at", "payer_id", minute, rejected))
    minutes = dealt(newest.where("minute IS NOT NULL"), "payer_id", "minute").groupBy("payer_id", "minute")
    minutes = minutes.agg(F.count(F.lit(1)).alias("payments"), F.count_if("rejected").alias("rejected"))

    # Running totals at a run's last minute, less those before its first, are the run's
    # own: rows are sorted once and no run is gathered.
    in_order = Window.partitionBy("payer_id").orderBy("minute")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    minutes = dealt(minutes, "payer_id").select(
        "*",
        F.coalesce(F.col("minute") - F.lag("minute").over(in_order) > gap_minutes, F.lit(True)).alias("starts"),
        F.coalesce(F.lead("minute").over(in_order) - F.col("minute") > gap_minutes, F.lit(True)).alias("ends"),
        F.sum("payments").over(so_far).alias("all_payments"),
        F.sum("rejected").over(so_far).alias("all_rejected"),
    )

    def at_start(value: Column) -> Column:
        """``value``, which never falls, in the first minute of the row's run."""
        return F.max(F.when(F.col("starts"), value)).over(so_far)

    runs = minutes.select(
        "payer_id",
        "ends",
        "minute",
        at_start(F.col("minute")).alias("first"),
        (F.col("all_payments") - at_start(F.col("all_payments") - F.col("payments"))).alias("payment_count"),
        (F.col("all_rejected") - at_start(F.col("all_rejected") - F.col("rejected"))).alias("rejected_count"),
    )
    return runs.where(F.col("ends") & (F.col("payment_count") >= min_payments)).select(
        "payer_id",
        _minute_text(F.col("first")).alias("started_at"),
        _minute_text(F.col("minute")).alias("ended_at"),
        "payment_count",
        "rejected_count",
    )


def payment_bursts(spark: SparkSession, data_dir: str, gap_minutes: int = 5, min_payments: int = 3) -> DataFrame:
    """Rapid runs of payments by one payer, for fraud review."""
    return find_bursts(read_payments(spark, data_dir), gap_minutes, min_payments)


PAYMENT_BURSTS_SQL = f"""
WITH newest AS ({_NEWEST}), timed AS (
    SELECT payer_id, txn_id, status,
        TRY_CAST(txn_date || ' ' || lpad(regexp_extract(txn_time, '^[0-9]+:[0-9]+'), 5, '0') || ':00' AS TIMESTAMP) AS t
    FROM newest WHERE regexp_full_match(txn_time, '[0-9]{{1,2}}:[0-5][0-9]|[0-9]{{2}}:[0-5][0-9]:[0-5][0-9]')
), marked AS (
    SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS starts
    FROM timed WHERE t IS NOT NULL WINDOW w AS (PARTITION BY payer_id ORDER BY t, txn_id)
), runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY payer_id ORDER BY t, txn_id ROWS UNBOUNDED PRECEDING) AS run FROM marked
)
SELECT payer_id, strftime(min(t), '%Y-%m-%d %H:%M') AS started_at, strftime(max(t), '%Y-%m-%d %H:%M') AS ended_at,
    count(*) AS payment_count, count(*) FILTER (status = 'rejected') AS rejected_count
FROM runs GROUP BY payer_id, run HAVING count(*) >= 3
"""


def _least_values(measured: DataFrame) -> dict[str, dict[int, int]]:
    """Per measure, the least value that earns each score.

    Equal values are counted together.  Ranks are running totals over ranges of
    values that share their first three digits, so no task orders them all.
    """
    payers = measured.count()
    values = measured.select(F.posexplode(F.array(*MEASURES)).alias("measure", "value")).groupBy("measure", "value").count()
    step = F.pow(F.lit(10), F.greatest(F.length(F.col("value").cast("string")) - 3, F.lit(0))).cast("long")
    values = values.withColumn("range", F.col("value") - F.pmod(F.col("value"), step))
    ranked = running_totals(values, ["measure"], "range", ["value"], {"reached": F.col("count")})
    score = F.floor(SCORES * (F.col("reached") - F.col("count")) / F.lit(max(payers, 1))).cast("int") + 1
    least: dict[str, dict[int, int]] = {name: {} for name in MEASURES}
    for row in ranked.groupBy("measure", score.alias("score")).agg(F.min("value").alias("least")).collect():
        least[MEASURES[row["measure"]]][row["score"]] = row["least"]
    return least


def payer_rfm_scores(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Score every payer from 1 to 5 by how recently, how often and how much it pays.

    A score tells how many fifths of all payers have a strictly lower measure, so
    equal measures score alike.  The measures are kept in table ``payer_measures``.
    """
    feed = read_payments(spark, data_dir).select("txn_id", "ingested_at", "payer_id", "txn_date", "status", "amount")
    measured = latest_versions(feed).where(is_clean()).groupBy("payer_id").agg(
        date_epoch_day(F.max("txn_date")).cast("long").alias("recency"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(cents(F.col("amount"))).alias("money"),
    )
    measured = publish_table(spark, measured, f"{namespace}.payer_measures")
    scores = []
    for name, least in _least_values(measured).items():
        score = F.lit(1)
        for points in sorted(least):
            score = F.when(F.col(name) >= least[points], F.lit(points)).otherwise(score)
        scores.append(score.alias(f"{name}_score"))
    return measured.select("payer_id", *scores)


PAYER_RFM_SCORES_SQL = f"""
WITH newest AS ({_NEWEST}), measured AS (
    SELECT payer_id, max(txn_date) AS recency, count(*) AS frequency, sum(CAST(amount AS DECIMAL(18, 2))) AS money
    FROM newest WHERE status = 'completed' AND amount > 0 GROUP BY payer_id
)
SELECT payer_id,
    1 + 5 * (rank() OVER (ORDER BY recency) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY money) - 1) // count(*) OVER () AS money_score
FROM measured
"""
