"""The command-line runner resolves jobs and runs them."""

from __future__ import annotations

import os

from helpers import data_dir
from paylake.__main__ import main, resolve
from paylake.plans.payment_reports import top_payers
from paylake.streaming.jobs import streaming_silver


def test_resolve():
    assert resolve("payment_reports.top_payers") is top_payers
    assert resolve("streaming.jobs.streaming_silver") is streaming_silver


def test_main_prints_and_writes(spark, scratch_dir, capsys):
    main(["payment_reports.tier_distribution", data_dir("sf0.001")])
    assert "amount_tier" in capsys.readouterr().out
    out = os.path.join(scratch_dir, "tiers")
    main(["payment_reports.tier_distribution", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 3
