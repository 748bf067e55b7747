"""Published district totals: later batches go on from stored figures and change none."""

from __future__ import annotations

import datetime
import uuid

from helpers import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from paylake.plans.published_totals import DISTRICT_TOTALS_AS_PUBLISHED_SQL, publish_totals
from paylake.sources.readers import read_payments


def test_publishing_in_steps_equals_one_run(spark):
    feed, name = read_payments(spark, data_dir("odd")), f"totals_{uuid.uuid4().hex[:8]}.published"
    want = duck_rows(duck(data_dir("odd")), DISTRICT_TOTALS_AS_PUBLISHED_SQL)
    files = set()
    for day in (datetime.date(2025, 2, 1), datetime.date(2025, 4, 20), None):
        # Only what had arrived by then is in the feed.
        arrived = feed if day is None else feed.where(f"ingested_at < timestamp'{day + datetime.timedelta(1)} 00:00:00'")
        totals = publish_totals(spark, arrived, name, day)
        assert_same_rows(spark_rows(totals), [r for r in want if day is None or r[0] <= day])
        assert files < set(totals.inputFiles())
        files = set(totals.inputFiles())
    assert set(publish_totals(spark, feed, name).inputFiles()) == files
