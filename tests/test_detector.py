"""Signals detected from trades."""

import pytest

from sigframe.operators import detector
from sigframe.operators.detector_sql import DETECTED_SIGNALS, DETECTOR_SWITCHOVER
from sigframe.sources import sinks
from tests.helpers import assert_same_rows, duck, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    d = sf_dir(folder)
    assert_same_rows(detector.run_signal_detector(spark, d), duck(d), DETECTED_SIGNALS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_switchover_matches_reference_sql(spark, folder):
    d = sf_dir(folder)
    store = sinks.new_work_dir(spark, "switchover-test")
    report = detector.run_detector_switchover_check(spark, d, store)
    assert_same_rows(report, duck(d), DETECTOR_SWITCHOVER)
    one_sided = sum(r.only_logged + r.only_detected for r in report.collect())
    assert spark.read.parquet(f"{store}/differences").count() == one_sided
