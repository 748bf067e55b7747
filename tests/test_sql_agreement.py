"""Every query that has expected-result SQL beside it must return the same rows.

The SQL runs in DuckDB over the raw tables; the query runs in Spark.  Rows
are compared as multisets (floats to 1e-9 relative), on the smallest scale
and on the table copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from helpers import assert_same_rows, data_dir, duck, duck_rows, spark_rows

MODULES = [
    "paylake.plans.payment_reports",
    "paylake.plans.merchant_payments",
    "paylake.plans.merchants",
    "paylake.plans.medallion",
    "paylake.plans.collection",
    "paylake.plans.inbox",
    "paylake.plans.settlement",
    "paylake.plans.payers",
    "paylake.plans.published_totals",
    "paylake.plans.sql_reports",
    "paylake.streaming.jobs",
]


def _pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(mod_name, attr, id=f"{mod_name.rsplit('.', 1)[1]}.{attr[:-4].lower()}"))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod_name,attr", _pairs())
def test_query_matches_its_sql(spark, scale, mod_name, attr):
    mod = importlib.import_module(mod_name)
    fn = getattr(mod, attr[: -len("_SQL")].lower())
    path = data_dir(scale)
    got = spark_rows(fn(spark, path))
    want = duck_rows(duck(path), getattr(mod, attr))
    assert_same_rows(got, want)
