"""Searches and reports over the merchant document collection.

Documents differ by business kind; absent fields read NULL.  Filters compare
stored text exactly (case and blanks matter), and a NULL field never
satisfies a condition.  All predicates are plain column expressions, so they
reach the parquet scan and only the projected fields are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.rounding import mean_half_even
from paylake.sources.readers import read_merchants
from paylake.sources.schemas import MERCHANT_COLUMNS, MERCHANT_LABEL_LISTS
from paylake.plans.sqltext import mean_half_even as mean_half_even_sql

# ---------------------------------------------------------------- searches


def premium_merchants_of(merchants: DataFrame, rating_above: float = 4.3) -> DataFrame:
    """Active merchants rated strictly above ``rating_above``, best first
    (ties by document id).  The department is not tested."""
    return (
        merchants.where((F.col("rating") > rating_above) & (F.col("is_active") == F.lit(True)))
        .orderBy(F.desc("rating"), F.asc("_id"))
        .select("name", "merchant_type", "rating")
    )


def premium_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active merchants rated above 4.3: name, type and rating, best first."""
    return premium_merchants_of(read_merchants(spark, data_dir))


PREMIUM_MERCHANTS_SQL = (
    "SELECT name, merchant_type, rating FROM merchant_docs WHERE rating > 4.3 AND is_active "
    "ORDER BY rating DESC, _id ASC"
)


def high_value_delivery_of(merchants: DataFrame, department: str = "Lima", amount_above: float = 10000.0) -> DataFrame:
    """Delivering merchants of ``department`` billing more than
    ``amount_above`` a month (activity is not tested)."""
    return merchants.where(
        (F.col("accepts_delivery") == F.lit(True))
        & (F.col("department") == F.lit(department))
        & (F.col("monthly_amount") > amount_above)
    ).select("name", "monthly_amount", "district")


def high_value_delivery_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants in Lima that deliver and bill more than 10,000 a month."""
    return high_value_delivery_of(read_merchants(spark, data_dir))


HIGH_VALUE_DELIVERY_MERCHANTS_SQL = (
    "SELECT name, monthly_amount, district FROM merchant_docs "
    "WHERE accepts_delivery AND department = 'Lima' AND monthly_amount > 10000"
)


def by_type_of(merchants: DataFrame, types: Sequence[str] = ("grocery", "pharmacy")) -> DataFrame:
    """Merchants whose type equals one of ``types`` exactly."""
    return merchants.where(F.col("merchant_type").isin(*types)).select("name", "merchant_type")


def merchants_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groceries and pharmacies: name and type."""
    return by_type_of(read_merchants(spark, data_dir))


MERCHANTS_BY_TYPE_SQL = (
    "SELECT name, merchant_type FROM merchant_docs WHERE merchant_type IN ('grocery', 'pharmacy')"
)


def type_report_of(merchants: DataFrame, department: str = "Lima") -> DataFrame:
    """Per business type of active ``department`` merchants: count, total
    billing (0 when none), mean rating to one decimal with ties to even
    (NULL when none) and delivering merchants; highest billing first."""
    return (
        merchants.where((F.col("is_active") == F.lit(True)) & (F.col("department") == F.lit(department)))
        .groupBy("merchant_type")
        .agg(
            F.count(F.lit(1)).alias("merchant_count"),
            F.coalesce(F.sum("monthly_amount"), F.lit(0.0)).alias("total_billing"),
            mean_half_even(F.col("rating"), 1).alias("avg_rating"),
            F.count_if(F.coalesce(F.col("accepts_delivery"), F.lit(False))).alias("delivery_count"),
        )
        .orderBy(F.desc("total_billing"), F.asc_nulls_last("merchant_type"))
    )


def merchant_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For active Lima merchants, per business type: count, billing, mean
    rating and delivery count, highest billing first."""
    return type_report_of(read_merchants(spark, data_dir))


MERCHANT_TYPE_REPORT_SQL = (
    "SELECT merchant_type, count(*) AS merchant_count, COALESCE(sum(monthly_amount), 0.0) AS total_billing, "
    f"{mean_half_even_sql('rating')} AS avg_rating, count(*) FILTER (WHERE accepts_delivery) AS delivery_count "
    "FROM merchant_docs WHERE is_active AND department = 'Lima' GROUP BY merchant_type "
    "ORDER BY total_billing DESC, merchant_type ASC NULLS LAST"
)


def merchants_open_at(spark: SparkSession, data_dir: str, at: str = "21:30", department: str = "Lima") -> DataFrame:
    """Active merchants of ``department`` open at time ``at`` (opens <= at <
    closes, compared as HH:mm text)."""
    m = read_merchants(spark, data_dir)
    opens, closes = F.col("opening_hours.opens"), F.col("opening_hours.closes")
    return m.where(
        (F.col("is_active") == F.lit(True))
        & (F.col("department") == F.lit(department))
        & (opens <= F.lit(at))
        & (closes > F.lit(at))
    ).select("_id", "name", "merchant_type", opens.alias("opens"), closes.alias("closes"))


MERCHANTS_OPEN_AT_SQL = (
    "SELECT _id, name, merchant_type, opening_hours.opens AS opens, opening_hours.closes AS closes "
    "FROM merchant_docs WHERE is_active AND department = 'Lima' "
    "AND opening_hours.opens <= '21:30' AND opening_hours.closes > '21:30'"
)


# ---------------------------------------------------------------- nested values


def menu_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dish across all menus: entries, priced entries and price range."""
    entries = read_merchants(spark, data_dir).select(F.explode("menu").alias("e"))
    return entries.groupBy(F.col("e.dish").alias("dish")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("e.price").alias("priced"),
        F.min("e.price").alias("min_price"),
        F.max("e.price").alias("max_price"),
        F.avg("e.price").alias("avg_price"),
    )


MENU_PRICE_STATS_SQL = (
    "SELECT e.dish AS dish, count(*) AS entries, count(e.price) AS priced, min(e.price) AS min_price, "
    "max(e.price) AS max_price, avg(e.price) AS avg_price "
    "FROM (SELECT unnest(menu) AS e FROM merchant_docs) GROUP BY 1"
)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents listing each item of each label list.

    Every document contributes its distinct (list, item) pairs through one
    explode, so all six lists cost one scan and one shuffle."""

    def tagged(name: str):
        return lambda x: F.struct(F.lit(name).alias("list_name"), x.alias("item"))

    pairs = [
        F.transform(F.array_distinct(F.filter(F.col(name), lambda x: x.isNotNull())), tagged(name))
        for name in MERCHANT_LABEL_LISTS
    ]
    nonnull = [F.coalesce(p, F.array().cast("array<struct<list_name:string,item:string>>")) for p in pairs]
    exploded = read_merchants(spark, data_dir).select(F.explode(F.concat(*nonnull)).alias("p"))
    return exploded.groupBy(F.col("p.list_name").alias("list_name"), F.col("p.item").alias("item")).agg(
        F.count(F.lit(1)).alias("doc_count")
    )


CATEGORY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS list_name, item, count(*) AS doc_count FROM "
    f"(SELECT DISTINCT _id, unnest({name}) AS item FROM merchant_docs) WHERE item IS NOT NULL GROUP BY item"
    for name in MERCHANT_LABEL_LISTS
)


def merchant_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business type, how many documents carry each field.

    One aggregation counts every field's non-NULL values per type; the
    counts are then unpivoted to one row per (type, field)."""
    m = read_merchants(spark, data_dir)
    fields = [c for c in MERCHANT_COLUMNS if c not in ("_id", "merchant_type")]
    counted = m.groupBy("merchant_type").agg(
        F.count(F.lit(1)).alias("doc_count"), *[F.count(F.col(f)).alias(f) for f in fields]
    )
    long = counted.unpivot(["merchant_type", "doc_count"], fields, "field_name", "present_count")
    return long.select("merchant_type", "field_name", "present_count", "doc_count")


MERCHANT_FIELD_PRESENCE_SQL = " UNION ALL ".join(
    f"SELECT merchant_type, '{f}' AS field_name, count({f}) AS present_count, count(*) AS doc_count "
    "FROM merchant_docs GROUP BY merchant_type"
    for f in MERCHANT_COLUMNS
    if f not in ("_id", "merchant_type")
)


# ---------------------------------------------------------------- identity & copies

TAX_ID_PATTERN = r"^(10|20)[0-9]{9}\z"


def tax_id_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose tax id is malformed ('format') or shared with another
    document ('duplicate').

    Sharing is found by counting documents per tax id (partial aggregation)
    and joining the counts back; a hot tax id is split by adaptive skew-join
    handling instead of being funnelled through one window task.
    """
    m = read_merchants(spark, data_dir).select("_id", "tax_id")
    shared = m.groupBy("tax_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    flagged = m.join(shared.select(F.col("tax_id").alias("_t"), "_n"), m["tax_id"] == F.col("_t"), "left")
    well_formed = F.coalesce(F.col("tax_id").rlike(TAX_ID_PATTERN), F.lit(False))
    reason = F.when(~well_formed, F.lit("format")).when(F.col("_n").isNotNull(), F.lit("duplicate"))
    return flagged.select("_id", "tax_id", reason.alias("reason")).where(F.col("reason").isNotNull())


TAX_ID_VALIDATION_SQL = (
    "WITH c AS (SELECT tax_id, count(*) AS n FROM merchant_docs GROUP BY tax_id) "
    "SELECT m._id, m.tax_id, CASE WHEN NOT coalesce(regexp_full_match(m.tax_id, '(10|20)[0-9]{9}'), false) "
    "THEN 'format' WHEN c.n > 1 THEN 'duplicate' END AS reason "
    "FROM merchant_docs m LEFT JOIN c ON m.tax_id = c.tax_id "
    "WHERE NOT coalesce(regexp_full_match(m.tax_id, '(10|20)[0-9]{9}'), false) OR c.n > 1"
)


def duplicate_groups(merchants: DataFrame) -> DataFrame:
    """Groups of documents equal in every field but ``_id`` (NULLs equal,
    lists and structs compared whole)."""
    body = [c for c in merchants.columns if c != "_id"]
    return (
        merchants.groupBy(*body)
        .agg(F.min("_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_id", "tax_id", "name", "copies")
    )


def merchant_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of merchant documents that are copies of each other."""
    return duplicate_groups(read_merchants(spark, data_dir))


_BODY = ", ".join(c for c in MERCHANT_COLUMNS if c != "_id")
MERCHANT_DUPLICATE_DOCUMENTS_SQL = (
    f"SELECT min(_id) AS first_id, tax_id, name, count(*) AS copies FROM merchant_docs "
    f"GROUP BY {_BODY} HAVING count(*) >= 2"
)


def dedup_by_tax_id(merchants: DataFrame) -> DataFrame:
    """One document per tax id: the one with the smallest ``_id``.  The
    filtered ``row_number`` runs as a partial group limit before the
    shuffle, so a tax id shared by many copies stays cheap."""
    w = Window.partitionBy("tax_id").orderBy(F.asc("_id"))
    return merchants.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merchant_dedup_by_tax_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one merchant document per tax id."""
    return dedup_by_tax_id(read_merchants(spark, data_dir))


def count_documents(merchants: DataFrame) -> DataFrame:
    """One row: the exact number of documents."""
    return merchants.agg(F.count(F.lit(1)).alias("doc_count"))


def count_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of documents in the merchant collection."""
    return count_documents(read_merchants(spark, data_dir))


COUNT_COLLECTION_SQL = "SELECT count(*) AS doc_count FROM merchant_docs"


def find_one(merchants: DataFrame, field: str, value) -> DataFrame:
    """At most one whole document whose ``field`` equals ``value`` exactly:
    the one with the smallest ``_id`` (a NULL field never matches)."""
    return merchants.where(F.col(field) == F.lit(value)).orderBy(F.asc("_id")).limit(1)


def find_one_by_name(spark: SparkSession, data_dir: str, name: str = "Distribuidora Gran Ruta SAC") -> DataFrame:
    """Return at most one whole merchant document with the given name."""
    return find_one(read_merchants(spark, data_dir), "name", name)
