"""Cleaning rules, derived columns and money rounding on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylake.functions.payments import currency_label, normalize_time
from paylake.functions.rounding import mean_half_even, round_half_up_exact
from paylake.operators.cleaning import cleaning_counts, to_silver
from paylake.plans.payment_reports import commission_by_hour_report, top_districts_report
from paylake.sources.schemas import PAYMENT_SCHEMA

T0 = dt.datetime(2025, 1, 2, 3, 4, 5)

# Boundary payments: (amount, time, type, status) -> kept, tier, peak, commission.
BOUNDARY = [
    (19.99, "11:59", "p2p", "completed", True, "micro", False, 0.00),
    (20.00, "12:00", "p2m", "completed", True, "medium", True, 0.30),
    (99.99, "14:00", "p2m", "completed", True, "medium", True, 1.50),
    (100.00, "14:01", "p2m", "completed", True, "high", False, 1.50),
    (0.33, "17:59", "p2m", "completed", True, "micro", False, 0.00),
    (0.34, "18:00", "p2m", "completed", True, "micro", True, 0.01),
    (11.00, "22:00", "p2m", "completed", True, "micro", True, 0.16),
    (50.00, "22:01", "topup", "completed", True, "medium", False, 0.00),
    (50.00, None, None, "completed", True, "medium", False, 0.00),
    (50.00, "13:30:00", "p2m", "completed", True, "medium", True, 0.75),
    (50.00, "9:05", "P2M", "completed", True, "medium", False, 0.00),
    (0.00, "12:30", "p2m", "completed", False, None, None, None),
    (-5.00, "12:30", "p2m", "completed", False, None, None, None),
    (None, "12:30", "p2m", "completed", False, None, None, None),
    (50.00, "12:30", "p2m", "rejected", False, None, None, None),
    (50.00, "12:30", "p2m", "pending", False, None, None, None),
    (50.00, "12:30", "p2m", None, False, None, None, None),
    (50.00, "12:30", "p2m", "Completed", False, None, None, None),
    (50.00, "12:30", "p2m", " completed", False, None, None, None),
]


def _feed(spark, rows):
    data = [
        (f"TX{i:012d}", "2025-01-01", t, a, ty, "D1", s, "USR0000000001", True, None, T0)
        for i, (a, t, ty, s, *_rest) in enumerate(rows)
    ]
    return spark.createDataFrame(data, PAYMENT_SCHEMA)


def test_boundary_rows(spark):
    silver = {r.txn_id: r for r in to_silver(_feed(spark, BOUNDARY)).collect()}
    for i, (_a, _t, _ty, _s, kept, tier, peak, fee) in enumerate(BOUNDARY):
        tid = f"TX{i:012d}"
        assert (tid in silver) == kept, tid
        if kept:
            row = silver[tid]
            assert (row.amount_tier, row.is_peak_hour, row.commission) == (tier, peak, fee), tid


def test_cleaning_audit_counts(spark):
    row = cleaning_counts(_feed(spark, BOUNDARY)).first()
    kept = sum(1 for r in BOUNDARY if r[4])
    assert (row.input_rows, row.kept_rows, row.dropped_rows) == (len(BOUNDARY), kept, len(BOUNDARY) - kept)


def test_repeated_rows_are_kept(spark):
    rows = [BOUNDARY[1]] * 3
    assert to_silver(_feed(spark, rows).union(_feed(spark, rows))).count() == 6


def test_top_districts_rank_by_count_with_name_ties(spark):
    # Six districts with two payments each, one with a single huge payment.
    data = []
    for d in ["F", "E", "D", "C", "B", "A"]:
        data += [(d, 10.0), (d, 12.0)]
    data.append(("Z", 1_000_000.0))
    feed = spark.createDataFrame(
        [
            (f"T{i}", "2025-01-01", "10:00", a, "p2p", d, "completed", "U", None, None, T0)
            for i, (d, a) in enumerate(data)
        ],
        PAYMENT_SCHEMA,
    )
    top = top_districts_report(to_silver(feed)).collect()
    assert [r.district for r in top] == ["A", "B", "C", "D", "E"]
    assert top[0].total_amount == 22.0 and top[0].avg_ticket == 11.0
    assert top[0].merchant_txn_count == 0


def test_commission_by_hour_orders_and_keys_on_text(spark):
    rows = [
        (100.0, "09:15", "p2m", "completed"),
        (100.0, "9:05", "p2m", "completed"),
        (200.0, "10:00", "p2m", "completed"),
        (0.33, "11:00", "p2m", "completed"),
    ]
    out = commission_by_hour_report(to_silver(_feed(spark, [r + (None,) * 4 for r in rows]))).collect()
    assert [(r.hour_of_day, r.txn_count, r.commission_total) for r in out] == [
        ("10", 1, 3.0),
        ("09", 1, 1.5),
        ("9:", 1, 1.5),
    ]


def test_currency_label_ties_to_even(spark):
    df = spark.createDataFrame([(2500.5,), (1234567.8,), (-1234.4,), (None,)], "x double")
    got = [r[0] for r in df.select(currency_label(F.col("x"))).collect()]
    assert got == ["S/2,500", "S/1,234,568", "S/-1,234", None]


def test_normalize_time(spark):
    df = spark.createDataFrame([("9:05",), ("14:00:00",), ("07:30",), ("25:00",), ("x",), (None,)], "t string")
    got = [r[0] for r in df.select(normalize_time(F.col("t"))).collect()]
    assert got == ["09:05", "14:00", "07:30", None, None, None]


def test_mean_half_even(spark):
    df = spark.createDataFrame([("a", 4.0), ("a", 4.5), ("b", None), ("c", 4.3), ("c", 4.2), ("c", 4.2)], "k string, r double")
    got = {r.k: r.m for r in df.groupBy("k").agg(mean_half_even(F.col("r"), 1).alias("m")).collect()}
    assert got == {"a": 4.2, "b": None, "c": 4.2}


def _expected(x: float) -> float:
    return float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=40))
def test_round_half_up_exact_matches_decimal(spark, values):
    values = values + [v * 0.015 for v in values] + [0.145, 0.135, 0.125, 11 * 0.015]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    for row in df.select("x", round_half_up_exact(F.col("x")).alias("r")).collect():
        assert row.r == _expected(row.x) or (row.r == 0 and _expected(row.x) == 0), row.x


_row = st.tuples(
    st.one_of(st.none(), st.integers(-500, 30000).map(lambda c: c / 100)),
    st.one_of(st.none(), st.sampled_from(["00:00", "09:15", "9:05", "12:00", "14:00", "14:00:00", "18:30", "22:00", "23:59"])),
    st.one_of(st.none(), st.sampled_from(["p2p", "p2m", "P2M", "p2m ", "withdrawal", "topup"])),
    st.one_of(st.none(), st.sampled_from(["completed", "Completed", " completed", "rejected", "pending"])),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(_row, min_size=0, max_size=60))
def test_accounting_laws(spark, rows):
    feed = _feed(spark, [r + (None,) * 4 for r in rows])
    audit = cleaning_counts(feed).first()
    silver = to_silver(feed)
    kept = silver.count()
    assert audit.kept_rows + audit.dropped_rows == audit.input_rows == len(rows)
    assert audit.kept_rows == kept
    tiers = silver.groupBy("amount_tier").count().collect()
    assert sum(r["count"] for r in tiers) == kept
    hours = commission_by_hour_report(silver).collect()
    paid = silver.where("commission > 0")
    assert sum(r.txn_count for r in hours) == paid.count()
    total = paid.agg(F.sum("commission")).first()[0] or 0.0
    assert abs(sum(r.commission_total for r in hours) - total) < 1e-6


def test_round_half_up_exact_near_ties(spark):
    import math

    values = []
    for c in range(0, 3000, 7):
        tie = (c + 0.5) / 100
        values += [tie, math.nextafter(tie, 0.0), math.nextafter(tie, 1e9), -tie, c * 15 / 10000]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", round_half_up_exact(F.col("x")).alias("r")).collect():
        assert row.r == _expected(row.x) or (row.r == 0 and _expected(row.x) == 0), row.x
