"""Malformed dates and times must not make any report fail (ANSI casts)."""

from __future__ import annotations

import datetime as dt
import importlib
import inspect
import os
import shutil

import pytest

from helpers import data_dir
from paylake.sources.readers import read_payments
from paylake.sources.schemas import PAYMENT_SCHEMA

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)
# Made-up malformed rows for the test.
DIRTY = [
    ("TXBAD01", "abcd-ef-gh", "12:00", 10.0, "p2m", "D1", "completed", "USR9", True, "20000000000", T0),
    ("TXBAD02", "2025-02-30", "99:99", 20.0, "p2m", "D1", "completed", "USR9", True, None, T0),
    ("TXBAD03", "", "", 30.0, "p2p", None, "completed", "USR9", None, None, T0),
    ("TXBAD04", "2025-13-01", "1:5", 40.0, "topup", "D2", "completed", "USR9", False, None, T0),
    ("TXBAD05", "20250301", "12:00:00", 50.0, "p2m", "D2", "completed", "USR9", False, "20000000000", T0),
]

MODULES = [
    "paylake.plans.payment_reports",
    "paylake.plans.merchant_payments",
    "paylake.plans.approx",
    "paylake.plans.medallion",
    "paylake.streaming.jobs",
]


@pytest.fixture(scope="module")
def dirty_dir(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("dirty"))
    feed = read_payments(spark, data_dir("sf0.001")).unionByName(spark.createDataFrame(DIRTY, PAYMENT_SCHEMA))
    feed.write.parquet(os.path.join(out, "payment_txns.parquet"))
    for t in ("merchant_docs", "merchant_inbox", "district_ref"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{t}.parquet"), os.path.join(out, f"{t}.parquet"))
    return out


def _jobs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn).parameters
            params = list(sig)
            rest_default = all(sig[p].default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == name and params[:2] == ["spark", "data_dir"] and rest_default:
                out.append(pytest.param(name, fname, id=f"{name.rsplit('.', 1)[1]}.{fname}"))
    return out


@pytest.mark.parametrize("module,name", _jobs())
def test_job_runs_on_malformed_rows(spark, dirty_dir, module, name):
    df = getattr(importlib.import_module(module), name)(spark, dirty_dir)
    assert df.count() >= 0
