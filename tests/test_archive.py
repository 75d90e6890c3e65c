"""Archive repair, the unified history and the history of coin names."""

import datetime as dt
import unicodedata
from collections import Counter

import pytest

from sigframe import schemas
from sigframe.operators import archive, names
from sigframe.operators import archive_sql, names_sql
from sigframe.sources import sinks, tables
from tests.helpers import assert_same_rows, duck, rows_of_df, sf_dir

CASES = [
    (archive.run_repair_weekly_archive, archive_sql.REPAIRED_WEEKDAYS),
    (archive.run_unify_signal_history, archive_sql.UNIFIED_HISTORY),
    (names.run_coin_dimension_history, names_sql.COIN_DIMENSION_HISTORY),
]
MONDAY = dt.date(2024, 5, 13)


def moment(text):
    return dt.datetime.fromisoformat(text)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, run, sql):
    d = sf_dir(folder)
    assert_same_rows(run(spark, d), duck(d), sql)


def small_archive(spark):
    """Record a was exported three times, b has no weekdays, and c lost its header."""
    header = [("a", "WEEK_VOL_INFO", MONDAY, "C", "k", "e")] * 3 + [("b", "WEEK_VOL_INFO", MONDAY, "D", "k", "e")]
    sunday, saturday = moment("2024-05-12 09:00"), moment("2024-05-11 09:00")
    times = ([("a", "WEEK_VOL_TIME_DTL", sunday)] * 6 + [("a", "WEEK_VOL_TIME_DTL", saturday)] * 3
             + [("b", "WEEK_VOL_TIME_DTL", t) for t in (sunday, sunday, saturday)] + [("c", "WEEK_VOL_TIME_DTL", sunday)])
    # One copy of a weekday is missing; the same id under another type is another record.
    days = [("a", "WEEK_VOL_DAY_DTL", 0)] * 5 + [("a", "WEEK_VOL_DAY_DTL", 6)] * 3 + [("a", "WEEK_PUMPING_DAY_DTL", 1)]
    return tuple(spark.createDataFrame(rows, schema) for rows, schema in (
        (header, schemas.WEEK_HEADER), (times, schemas.WEEK_TIME_DTL), (days, schemas.WEEK_DAY_DTL)))


def test_repair_by_hand_and_again(spark):
    store, again = sinks.new_work_dir(spark, "repair"), sinks.new_work_dir(spark, "repair-again")
    days = rows_of_df(archive.repair_weekly_archive(spark, *small_archive(spark), store))
    assert days == Counter({("a", "WEEK_VOL_DAY_DTL", 0, False): 2, ("a", "WEEK_VOL_DAY_DTL", 6, False): 1,
                            ("b", "WEEK_VOL_DAY_DTL", 0, True): 2, ("b", "WEEK_VOL_DAY_DTL", 6, True): 1})
    repaired = [spark.read.schema(schema).parquet(f"{store}/{name}") for name, schema in (
        ("week_header", schemas.WEEK_HEADER), ("week_time_dtl", schemas.WEEK_TIME_DTL), ("week_day_dtl", schemas.WEEK_DAY_DTL))]
    assert [table.count() for table in repaired] == [2, 6, 6]
    orphans = spark.read.parquet(f"{store}/orphan_details")
    assert {(r.id, r.source_table) for r in orphans.collect()} == {("c", "WEEK_VOL_TIME_DTL"), ("a", "WEEK_PUMPING_DAY_DTL")}
    second = rows_of_df(archive.repair_weekly_archive(spark, *repaired, again))
    assert second == Counter({(*row[:3], False): n for row, n in days.items()})


def test_history_takes_the_largest_count_of_one_source(spark):
    header, times, _ = small_archive(spark)
    sunday = moment("2024-05-12 09:00:00.700")
    docs = [(str(i), "week_vol_time", MONDAY, "C", "k", "e", [sunday] * 3, [0] * 3, sunday) for i in range(2)]
    log = [(str(i), "vol", None, "C", "k", "e", "R", sunday, 1.0, None, sunday) for i in (0, 0, 1)]
    docs, log = spark.createDataFrame(docs, schemas.WEEKLY_SIGNAL_DOC), spark.createDataFrame(log, schemas.SIGNAL_LOG)
    once = rows_of_df(archive.unify_signal_history(header, times, docs, log))
    found = {row[1:2] + row[4:]: n for row, n in once.items()}
    assert found == {("C", moment("2024-05-12 09:00"), 3): 1, ("C", moment("2024-05-11 09:00"), 1): 1,
                     ("D", moment("2024-05-12 09:00"), 2): 1, ("D", moment("2024-05-11 09:00"), 1): 1}
    assert rows_of_df(archive.unify_signal_history(header.union(header), times.union(times), docs, log.union(log))) == once


def test_name_versions_by_hand(spark):
    composed, decomposed = (unicodedata.normalize(form, "가나") for form in ("NFC", "NFD"))
    spellings = [("09:00", "Velo", None), ("09:01", "Velo ", decomposed), ("12:00", "Velo", None), ("12:30", "Velox", None),
                 ("12:30", "Velox", None), ("12:31", None, "x"), ("15:00", " Velo", "new"), ("16:00", "velo", None)]
    rows = [(f"{n}", "vol", None, "C", korean, english, "R", moment(f"2025-03-03 {t}"), 1.0, None, moment("2025-03-04"))
            for n, (t, english, korean) in enumerate(spellings)]
    log = spark.createDataFrame(rows + rows[:3], schemas.SIGNAL_LOG)
    found = sorted((r.version, r.english_name, r.korea_name, f"{r.valid_from:%H:%M}", r.valid_to and f"{r.valid_to:%H:%M}")
                   for r in names.coin_dimension_history(log).collect())
    assert found == [(1, "Velo", composed, "09:00", "12:30"), (2, "Velox", None, "12:30", "15:00"),
                     (3, "Velo", "new", "15:00", "16:00"), (4, "velo", None, "16:00", None)]


def test_empty_tables(spark):
    header, times, days = (table.limit(0) for table in small_archive(spark))
    docs, log = (spark.createDataFrame([], s) for s in (schemas.WEEKLY_SIGNAL_DOC, schemas.SIGNAL_LOG))
    assert archive.repair_weekly_archive(spark, header, times, days, sinks.new_work_dir(spark, "no-archive")).count() == 0
    assert archive.unify_signal_history(header, times, docs, log).count() == 0
    assert names.coin_dimension_history(log).count() == 0


def test_copies_are_dropped_where_names_are_put_in_order(spark):
    plan = names.coin_dimension_history(spark.createDataFrame([], schemas.SIGNAL_LOG))._jdf.queryExecution().toString()
    assert "hashpartitioning(coin_code" in plan and "hashpartitioning(doc_id" not in plan
