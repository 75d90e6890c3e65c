"""Emitting time periods once, complete, from a stream with very late data.

Windowed streaming aggregations in append mode emit a window when the
event-time watermark passes its end, and never emit the windows still open
when the input stops.  Signal documents can arrive up to about two months
late, and a finished backlog must still produce every period, so periods
are closed explicitly instead:

* every micro-batch appends its rows to a pending table partitioned by
  period and batch id (rewriting the same partition if a batch is
  replayed, so replays never duplicate rows) and records its latest
  arrival time;
* a period closes once the latest arrival seen is past the period's end
  plus the lateness allowance; its rows are then reduced by a batch
  function, written into the period's output partition and the period is
  marked closed, so it is emitted exactly once;
* :meth:`PeriodCloser.close_all` closes everything still pending when the
  input has ended;
* a document later than the allowance, for a period already closed, is
  not lost: the period is emitted again from all its rows (an amendment,
  recorded in the ``amended`` table).  Size the allowance with the arrival
  delay reports so that amendments stay exceptional.

All state lives in tables under one folder, so a restarted query continues
from its checkpoint and these tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.session import bounded_tasks
from sigframe.sources import sinks


class PeriodCloser:
    """Collects streamed rows per period and emits each period once.

    ``period_col`` holds a DATE; ``period_end`` maps a period value to the
    ``datetime`` at which its events end; ``reduce`` turns a closed period's
    pending rows into output rows (which must keep ``period_col``).
    """

    def __init__(self, spark: SparkSession, root: str, period_col: str,
                 period_end: Callable[[dt.date], dt.datetime],
                 reduce: Callable[[DataFrame], DataFrame], lateness: dt.timedelta,
                 arrival_col: str = "ingested_at", output_partitions=()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.period_col = period_col
        self.period_end = period_end
        self.reduce = reduce
        self.lateness = lateness
        self.arrival_col = arrival_col
        self.output_partitions = [period_col, *output_partitions]

    @property
    def output_path(self) -> str:
        return f"{self.root}/output"

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str) -> DataFrame | None:
        path = self._path(name)
        if not sinks.table_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler."""
        batch = batch.persist()
        try:
            rows = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
            sinks.write_partitions(rows, self._path("pending"), [self.period_col, "_batch"])
            # A small index of the periods each batch touched and the latest
            # arrival it saw, so closing never lists the pending rows.
            touched = batch.groupBy(self.period_col).agg(F.max(self.arrival_col).alias("latest")).withColumn(
                "_batch", F.lit(batch_id).cast("bigint"))
            sinks.write_partitions(touched, self._path("index"), ["_batch"])
        finally:
            batch.unpersist()
        self._close(until=self._watermark())

    def _watermark(self) -> dt.datetime | None:
        index = self._read("index")
        if index is None:
            return None
        latest = index.agg(F.max("latest")).first()[0]
        return None if latest is None else latest - self.lateness

    def _pending_batches(self) -> dict:
        """Latest batch id holding rows of each pending period."""
        df = self._read("index")
        if df is None:
            return {}
        rows = df.groupBy(self.period_col).agg(F.max("_batch")).collect()
        return {r[0]: r[1] for r in rows}

    def _closed_batches(self) -> dict:
        """Batch id at which each period was last emitted."""
        df = self._read("closed")
        if df is None:
            return {}
        rows = df.groupBy(self.period_col).agg(F.max("closed_batch")).collect()
        return {r[0]: r[1] for r in rows}

    def _close(self, until: dt.datetime | None) -> None:
        # Period labels are tiny metadata (one value per day or week), so
        # they are listed on the driver; the rows themselves never are.
        pending = self._pending_batches()
        closed = self._closed_batches()
        open_periods = [p for p in pending if p not in closed]
        if until is not None:
            due = [p for p in open_periods if self.period_end(p) <= until]
        else:
            due = open_periods
        amend = [p for p, b in pending.items() if p in closed and b > closed[p]]
        todo = sorted(set(due) | set(amend))
        if not todo:
            return
        rows = self._read("pending").where(F.col(self.period_col).isin(todo)).drop("_batch")
        with bounded_tasks(rows):
            sinks.write_partitions(self.reduce(rows), self.output_path, self.output_partitions)
        marks = self.spark.createDataFrame([(p, pending[p]) for p in todo],
                                           f"{self.period_col} date, closed_batch bigint")
        sinks.append_rows(marks, self._path("closed"))
        if amend:
            sinks.append_rows(marks.where(F.col(self.period_col).isin(sorted(amend))), self._path("amended"))

    def result(self, row_schema) -> DataFrame:
        """The emitted periods; empty (with the output columns) before any closes."""
        out = self._read("output")
        if out is None:
            return self.reduce(self.spark.createDataFrame([], row_schema))
        return out

    def close_all(self) -> None:
        """Close every pending period: the input has ended."""
        self._close(until=None)
