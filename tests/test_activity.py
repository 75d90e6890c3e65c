"""Activity reports, including the approximate ones against exact answers."""

import bisect
from collections import defaultdict

import pytest

from sigframe import defaults
from sigframe.operators import activity
from sigframe.operators import activity_sql as S
from sigframe.sqlref import render
from tests.helpers import assert_same_rows, duck, sf_dir

CASES = [
    (activity.run_signal_calendar, S.SIGNAL_CALENDAR, {}),
    (activity.run_daily_signal_counts, S.DAILY_SIGNAL_COUNTS, {}),
    (activity.run_weekly_signal_counts, S.WEEKLY_SIGNAL_COUNTS, {}),
    (activity.run_coin_activity_summary, S.COIN_ACTIVITY_SUMMARY, {}),
    (activity.run_hourly_signal_profile, S.HOURLY_SIGNAL_PROFILE, {}),
    (activity.run_top_pumped_coins_weekly, S.TOP_PUMPED_COINS_WEEKLY, {}),
    (activity.run_week_over_week_signal_change, S.WEEK_OVER_WEEK_SIGNAL_CHANGE,
     dict(first_label=defaults.BACKFILL_FIRST_LABEL, last_label=defaults.BACKFILL_LAST_LABEL)),
    (activity.run_coin_week_activity_matrix, S.COIN_WEEK_ACTIVITY_MATRIX, {}),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql,params", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, run, sql, params):
    d = sf_dir(folder)
    assert_same_rows(run(spark, d), duck(d), render(sql, **params))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_tolerance(spark, folder):
    d = sf_dir(folder)
    exact = {(r[0], r[1]): r[2] for r in duck(d).execute(S.EXACT_DISTINCT_COINS_DAILY).fetchall()}
    got = {(r.event_dt, r.signal_type): r.approx_coins for r in activity.run_approx_distinct_coins_daily(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.1 * v, (k, got[k], v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_arrival_quantiles_rank_error(spark, folder):
    d = sf_dir(folder)
    delays = defaultdict(list)
    for feed, delay in duck(d).execute(S.ARRIVAL_DELAYS).fetchall():
        delays[feed].append(delay)
    rows = activity.run_arrival_delay_quantiles(spark, d).collect()
    assert {r.feed for r in rows} == set(delays)
    for r in rows:
        values = sorted(delays[r.feed])
        n = len(values)
        assert r.documents == n
        for q, v in ((0.5, r.p50_delay_seconds), (0.9, r.p90_delay_seconds), (0.99, r.p99_delay_seconds)):
            lo, hi = bisect.bisect_left(values, v - 1e-9), bisect.bisect_right(values, v + 1e-9)
            assert hi > lo, "reported value must be an observed delay"
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
