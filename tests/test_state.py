"""Coin-state snapshots against reference SQL and hand-worked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sigframe import defaults
from sigframe.functions.signals import typed_signals
from sigframe.operators import state
from sigframe.operators import state_sql as S
from sigframe.sqlref import render
from tests.helpers import assert_same_rows, duck, sf_dir

P = dict(run_date=defaults.RUN_DATE, loaded_at=defaults.DAILY_LOADED_AT)

CASES = [
    (state.run_awaiting_golden_cross, S.AWAITING_GOLDEN_CROSS),
    (state.run_awaiting_golden_cross_unmatched, S.AWAITING_GOLDEN_CROSS_UNMATCHED),
    (state.run_golden_cross_state, S.GOLDEN_CROSS_STATE),
    (state.run_golden_cross_active, S.GOLDEN_CROSS_ACTIVE),
    (state.run_awaiting_pump, S.AWAITING_PUMP),
    (state.run_awaiting_pump_active, S.AWAITING_PUMP_ACTIVE),
    (state.run_awaiting_pump_unmatched, S.AWAITING_PUMP_UNMATCHED),
    (state.run_pumped_after_cross, S.PUMPED_AFTER_CROSS),
    (state.run_pumped_after_cross_active, S.PUMPED_AFTER_CROSS_ACTIVE),
    (state.run_golden_cross_floor, S.GOLDEN_CROSS_FLOOR),
    (state.run_awaiting_golden_cross_changes, S.AWAITING_GOLDEN_CROSS_CHANGES),
    (state.run_latest_signal_per_coin, S.LATEST_SIGNAL_PER_COIN),
    (state.run_first_pump_after_golden_cross, S.FIRST_PUMP_AFTER_GOLDEN_CROSS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, run, sql):
    d = sf_dir(folder)
    assert_same_rows(run(spark, d), duck(d), render(sql, **P))


def _log(spark, rows):
    cols = "doc_id feed cross_type coin_code korea_name english_name created_time".split()
    pdf_rows = []
    for i, (feed, ctype, coin, t) in enumerate(rows):
        kor = None if coin == "N" else f"k{coin}"
        pdf_rows.append((f"d{i}", feed, ctype, coin, kor, f"e{coin}", dt.datetime.fromisoformat(t)))
    schema = ("doc_id string, feed string, cross_type string, coin_code string, korea_name string, "
              "english_name string, created_time timestamp_ntz")
    return typed_signals(spark.createDataFrame(pdf_rows, schema).select(*cols))


# Hand-worked fixture (made up for the test): per coin, golden crosses,
# dead crosses and pumps in January 2024; the run date is 2024-01-14.
FIXTURE = {
    "A": (["2024-01-08 09:00", "2024-01-15 00:00"], ["2024-01-10 09:00"], ["2024-01-11 10:00"]),
    "B": (["2024-01-12 09:00"], ["2024-01-08 10:00"], ["2024-01-13 09:00"]),
    "C": (["2024-01-10 12:00"], ["2024-01-11 12:00"], ["2024-01-08 08:00"]),
    "D": (["2024-01-09 09:00"], ["2024-01-12 09:00"], ["2024-01-07 23:59:59"]),
    "E": ([], ["2024-01-09 11:00"], []),
    "F": (["2024-01-09 15:00"], ["2024-01-09 15:00"], []),
    "G": (["2024-01-11 09:00"], ["2024-01-13 09:00"], ["2024-01-11 09:00"]),
    "H": (["2024-01-13 10:00"], [], []),
    "N": (["2024-01-09 08:00"], ["2024-01-10 08:00"], []),
}


@pytest.fixture()
def fixture_signals(spark):
    rows = []
    for coin, (gs, ds, ps) in FIXTURE.items():
        rows += [("cross", "goldencross", coin, t) for t in gs]
        rows += [("cross", "deadcross", coin, t) for t in ds]
        rows += [("pumping", None, coin, t) for t in ps]
    # A cross type outside the two valid spellings is ignored.
    rows.append(("cross", "GoldenCross", "E", "2024-01-09 10:00"))
    return _log(spark, rows)


def _coins(df, col=None):
    out = {}
    for r in df.collect():
        out[r["coin_code"]] = r[col] if col else None
    return out


RUN = "2024-01-14"
LOADED = "2024-01-15 00:00:00"


def test_fixture_awaiting_and_state(fixture_signals):
    awaiting = _coins(state.awaiting_golden_cross(fixture_signals, RUN, LOADED), "dead_cross_time")
    assert sorted(awaiting) == ["A", "C", "D", "G", "N"]
    snap = _coins(state.golden_cross_state(fixture_signals, RUN, LOADED), "golden_cross_time")
    assert set(snap) == set(awaiting)
    assert snap["A"] == dt.datetime(2024, 1, 8, 9)
    active = _coins(state.golden_cross_state(fixture_signals, RUN, LOADED, rule="active"))
    assert sorted(active) == ["B"]


def test_fixture_pumps_and_floor(fixture_signals):
    awaiting = _coins(state.awaiting_pump(fixture_signals, RUN, LOADED), "last_pumping_time")
    assert awaiting == {"C": dt.datetime(2024, 1, 8, 8)}
    after = _coins(state.pumped_after_cross(fixture_signals, RUN, LOADED), "pumping_time")
    assert after == {"A": dt.datetime(2024, 1, 11, 10)}
    floor = state.golden_cross_floor(fixture_signals, RUN).collect()
    assert floor[0]["floor_dt"] == dt.date(2024, 1, 8) and floor[0]["coins"] == 5
    assert state.awaiting_pump(fixture_signals, RUN, LOADED, rule="active").count() == 0
    assert _coins(state.pumped_after_cross(fixture_signals, RUN, LOADED, rule="active")) == {"B": None}
    unmatched = _coins(state.awaiting_pump(fixture_signals, RUN, LOADED, include_unmatched=True), "last_pumping_time")
    # D's only pump is before the floor date, N never pumped, G's pump ties its cross.
    assert unmatched == {"C": dt.datetime(2024, 1, 8, 8), "D": None, "N": None}


def test_no_dead_crosses_gives_empty_results(spark, fixture_signals):
    no_dead = fixture_signals.where(F.col("signal_type") != "deadcross")
    assert state.awaiting_golden_cross(no_dead, RUN, LOADED).count() == 0
    assert state.awaiting_pump(no_dead, RUN, LOADED).count() == 0
    assert state.golden_cross_floor(no_dead, RUN).count() == 0


def test_independent_of_partitioning(spark):
    d = sf_dir("sf0.01")
    log = state.log_signals(spark, d)
    a = sorted(state.awaiting_pump(log, **P).collect())
    b = sorted(state.awaiting_pump(log.repartition(3, "created_time"), **P).collect())
    assert a == b and len(a) > 0
