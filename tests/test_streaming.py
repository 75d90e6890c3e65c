"""Streaming queries: final state equals the batch definition, across a restart."""

import datetime as dt
import os
from collections import Counter
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sigframe.sources import sinks
from sigframe.streaming import streaming_sql as S
from sigframe.streaming.alerts import run_stream_signal_alerts
from sigframe.streaming.counts import run_stream_signal_counts
from sigframe.streaming.staging import run_stream_daily_signals
from sigframe.streaming.state import run_stream_latest_cross_state
from sigframe.streaming.weekly import run_stream_weekly_signals
from tests.helpers import assert_same_rows, duck, sf_dir


def _land(table, folder, parts):
    """Write arrival-ordered chunks of the log as separate files, oldest first."""
    table = table.sort_by("ingested_at")
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(parts):
        path = os.path.join(folder, f"chunk-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def log_table():
    return pq.read_table(os.path.join(sf_dir("sf0.01"), "signal_log.parquet"))


RUNNERS = [
    (run_stream_daily_signals, S.STREAM_DAILY_SIGNALS),
    (run_stream_weekly_signals, S.STREAM_WEEKLY_SIGNALS),
    (run_stream_signal_counts, S.STREAM_SIGNAL_COUNTS_10MIN),
    (run_stream_latest_cross_state, S.STREAM_LATEST_CROSS_STATE),
    (run_stream_signal_alerts, S.STREAM_SIGNAL_ALERTS),
]


def _local_work(spark, name):
    root = sinks.new_work_dir(spark, name)
    return root.removeprefix("file:")


@pytest.mark.parametrize("run,sql", RUNNERS, ids=[r[0].__name__ for r in RUNNERS])
def test_stream_survives_restart(spark, log_table, run, sql):
    work = _local_work(spark, "stream-" + uuid.uuid4().hex[:6])
    landing = os.path.join(work, "landing")
    first, second = log_table.slice(0, log_table.num_rows // 2), log_table.slice(log_table.num_rows // 2)
    ordered = pa.concat_tables([first, second]).sort_by("ingested_at")
    half = ordered.num_rows // 2
    _land(ordered.slice(0, half), landing, 3)
    kwargs = {"finish": False} if run in (run_stream_weekly_signals, run_stream_signal_counts) else {}
    run(spark, landing, work, 1, **kwargs)
    # More documents land after the stop; the restarted query picks up only those.
    rest = ordered.slice(half)
    for i in range(2):
        chunk = rest.slice(i * rest.num_rows // 2, rest.num_rows // 2 + (rest.num_rows % 2 if i else 0))
        path = os.path.join(landing, f"later-{i}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_800_000_000 + i, 1_800_000_000 + i))
    out = run(spark, landing, work, 1)
    assert_same_rows(out, duck(sf_dir("sf0.01")), sql)


def test_period_emitted_once_and_amended_when_later(spark):
    from pyspark.sql import functions as F

    from sigframe.streaming.closing import PeriodCloser

    work = _local_work(spark, "closer")
    closer = PeriodCloser(spark, work, "d", lambda d: dt.datetime.combine(d + dt.timedelta(days=1), dt.time()),
                          lambda rows: rows.groupBy("d").agg(F.count(F.lit(1)).alias("n")),
                          dt.timedelta(days=1), arrival_col="arrived")
    schema = "d date, arrived timestamp_ntz"

    def batch(rows):
        return spark.createDataFrame([(dt.date.fromisoformat(a), dt.datetime.fromisoformat(b)) for a, b in rows],
                                     schema)

    closer.process_batch(batch([("2024-01-01", "2024-01-01 10:00")]), 0)
    assert closer.result(batch([]).schema).count() == 0  # not closed yet
    closer.process_batch(batch([("2024-01-01", "2024-01-02 01:00"), ("2024-01-03", "2024-01-03 00:00")]), 1)
    out = {r.d.isoformat(): r.n for r in closer.result(None).collect()}
    assert out == {"2024-01-01": 2}
    closer.process_batch(batch([("2024-01-01", "2024-01-09 00:00")]), 2)  # later than the allowance
    closer.process_batch(batch([("2024-01-01", "2024-01-09 00:00")]), 2)  # a replayed batch adds nothing
    closer.close_all()
    out = {r.d.isoformat(): r.n for r in closer.result(None).collect()}
    assert out == {"2024-01-01": 3, "2024-01-03": 1}


def test_streams_equal_batch_operators(spark, log_table):
    from pyspark.sql import functions as F

    from sigframe.functions.signals import typed_signals
    from sigframe.operators import staging, weekly
    from sigframe.sources import tables

    work = _local_work(spark, "stream-vs-batch")
    landing = os.path.join(work, "landing")
    _land(log_table, landing, 4)
    log = tables.signal_log(spark, sf_dir("sf0.01"))
    day = "2025-04-13"
    streamed = run_stream_daily_signals(spark, landing, work, 2).where(F.col("std_dt") == F.lit(day).cast("date"))
    batch = staging.stage_daily_signals(log, day)
    assert Counter(streamed.drop("doc_id").collect()) == Counter(batch.collect())
    label = "2025-04-14"
    weeks = run_stream_weekly_signals(spark, landing, work, 2).where(F.col("std_dt") == F.lit(label).cast("date"))
    rollup = weekly.weekly_lists(typed_signals(log), label)

    def as_rows(df):
        return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())

    assert as_rows(weeks) == as_rows(rollup.select(*weeks.columns))


def _document(doc_id, event, arrival, feed="cross", cross_type="deadcross"):
    """A signal document made up for the test."""
    at = lambda text: None if text is None else dt.datetime.fromisoformat(text)
    return {"doc_id": doc_id, "feed": feed, "cross_type": cross_type, "coin_code": "KRW-A", "korea_name": "a",
            "english_name": "A", "created_time": at(event), "ingested_at": at(arrival)}


def _land_rows(log_table, landing, name, order, rows):
    os.makedirs(landing, exist_ok=True)
    path = os.path.join(landing, name)
    pq.write_table(pa.Table.from_pylist(rows, schema=log_table.schema), path)
    os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))


def test_document_landing_days_late_is_staged_once(spark, log_table):
    work = _local_work(spark, "late")
    landing = os.path.join(work, "landing")
    late = _document("d2", "2025-04-05 10:00", "2025-04-05 10:01")
    _land_rows(log_table, landing, "a.parquet", 0, [_document("d1", "2025-04-10 10:00", "2025-04-10 10:01")])
    _land_rows(log_table, landing, "b.parquet", 1, [late, late, _document("d3", "2025-04-10 11:00", "2025-04-10 11:01")])
    _land_rows(log_table, landing, "c.parquet", 2, [late])
    staged = run_stream_daily_signals(spark, landing, work, 1)
    assert sorted(r.doc_id for r in staged.collect()) == ["d1", "d2", "d3"]


@pytest.mark.parametrize("run,column,rows", [
    (run_stream_daily_signals, "doc_id", 1), (run_stream_weekly_signals, "coin_code", 1),
    (run_stream_signal_counts, "signal_type", 1), (run_stream_latest_cross_state, "coin_code", 1)],
    ids=["daily", "weekly", "counts", "state"])
def test_stream_survives_a_first_batch_without_usable_rows(spark, log_table, run, column, rows):
    work = _local_work(spark, "empty-first")
    landing = os.path.join(work, "landing")
    _land_rows(log_table, landing, "a.parquet", 0, [_document("d0", None, "2025-04-10 10:01")])
    assert run(spark, landing, work, 1).count() == 0
    _land_rows(log_table, landing, "b.parquet", 1, [_document("d1", "2025-04-10 10:00", "2025-04-10 10:01")])
    assert run(spark, landing, work, 1).select(column).count() == rows


def test_a_batch_is_shuffled_once_to_meet_the_staged_table(spark):
    from sigframe import schemas
    from sigframe.streaming.staging import staged_rows

    rows = staged_rows(spark.createDataFrame([], schemas.SIGNAL_LOG).hint("merge"))
    held = spark.createDataFrame([], "std_dt date, doc_id string").hint("merge")
    plan = rows.join(held, ["std_dt", "doc_id"], "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2
