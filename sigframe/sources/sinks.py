"""Table sinks with rerun-safe semantics.

* :func:`write_partitions` replaces only the partitions present in the
  result (dynamic partition overwrite), so rerunning a day or a week
  replaces it instead of duplicating it, other dates survive, and an empty
  result leaves the table untouched.
* :func:`replace_table` lets a finished table take the place of another.
* :func:`replace_snapshot` swaps a whole current-state table but keeps the
  stored one when the new result is empty.
* :func:`merge_into` upserts rows by key.

Work folders for intermediate tables come from the session's
``spark.checkpoint.dir``, the shared folder the cluster names for reliable
intermediate data; a job never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingCheckpointDir(RuntimeError):
    """The session names no shared folder for intermediate tables."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise MissingCheckpointDir("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/sigframe-work/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared root when unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/sigframe-checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by checkpointing it to the shared folder.

    Used before a result is written over one of its own inputs and before
    it is read twice; a lost executor then recomputes nothing upstream.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_partitions(df: DataFrame, path: str, partition_by, fmt: str = "parquet", gathered: bool = False) -> None:
    """Write ``df`` into ``path``, replacing only the partitions it holds.

    Rows are gathered by partition first, so a partition gets as many files
    as its size needs and not one from every task.  ``gathered`` says that
    they are already, which saves a shuffle.
    """
    (
        (df if gathered else df.hint("rebalance", *[F.col(c) for c in partition_by])).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def append_rows(df: DataFrame, path: str, partition_by=(), fmt: str = "parquet") -> None:
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds data; a folder left by an empty write doesn't count."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    # Spark skips names that begin like these, unless they name a partition.
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return any("=" in name or not name.startswith(("_", ".")) for name in names)


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path`` with a declared schema; no rows before its first write."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def written(df: DataFrame, path: str, partition_by) -> DataFrame:
    """Write ``df`` by partitions and return the table as stored, columns in the same order."""
    write_partitions(df, path, partition_by)
    return read_table(df.sparkSession, path, df.schema).select(*df.columns)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=(), gathered: bool = False) -> None:
    """Write ``df`` beside the table at ``path``, then let it take the table's place.

    Rows are gathered by partition first unless they are ``gathered`` already.

    A write that fails leaves the old table as it was.  The old table stays in
    a hidden folder beside the new one, for readers that still use its files;
    it can be removed when these are done.  ``df`` may read the old table.
    """
    spark, (parent, _, name) = df.sparkSession, path.rstrip("/").rpartition("/")
    mark = uuid.uuid4().hex
    new, old = (f"{parent}/.{name}.{state}-{mark}" for state in ("new", "old"))
    if partition_by and not gathered:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    df.write.partitionBy(*partition_by).format(fmt).save(new)
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(to_path(path)) and not fs.rename(to_path(path), to_path(old)):
        raise OSError(f"the table at {path} could not be set aside")
    if not fs.rename(to_path(new), to_path(path)):
        raise OSError(f"the new table stays at {new} and the old one at {old}")


def replace_snapshot(df: DataFrame, path: str, on_empty: str = "keep", fmt: str = "parquet") -> bool:
    """Replace the snapshot at ``path`` with ``df``.

    With ``on_empty="keep"`` an empty result leaves the stored snapshot in
    place (downstream readers keep seeing the last non-empty state); with
    ``"clear"`` it is replaced by an empty table.  Returns True when the
    snapshot was written.
    """
    if on_empty not in ("keep", "clear"):
        raise ValueError("on_empty must be 'keep' or 'clear'")
    result = materialize(df)
    if on_empty == "keep" and result.isEmpty():
        return False
    replace_table(result, path, fmt)
    return True


def latest_per_key(df: DataFrame, key, order_by) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values within each key.

    A maximum over a struct led by the ordering columns aggregates
    partially on the map side, so even a key with very many copies is
    reduced before the shuffle rather than gathered into one task.
    """
    rest = [c for c in df.columns if c not in key and c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])).alias("_best")
    out = df.groupBy(*key).agg(best)
    return out.select(*[F.col(c) if c in key else F.col("_best." + c).alias(c) for c in df.columns])


def merge_into(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    key,
    order_by=(),
    partition_by=(),
    fmt: str = "parquet",
    partition_from_key: bool = False,
) -> None:
    """Upsert ``updates`` into the table at ``path`` by ``key`` (nulls equal).

    With ``order_by``, the row with the greatest ``order_by`` values wins
    among stored and incoming rows alike, so replaying an older load never
    overwrites a newer one; without it, incoming rows replace stored rows of
    equal key.  When the table is partitioned, only partitions holding an
    incoming key are rewritten, so a key must stay in its partition:
    ``partition_from_key`` says that the partition columns follow from the
    key; otherwise a key that moves is rejected before anything is written.
    """
    incoming = latest_per_key(updates, key, order_by) if order_by else updates.dropDuplicates(list(key))
    if not table_exists(spark, path):
        if partition_by:
            write_partitions(incoming, path, partition_by, fmt)
        else:
            incoming.write.mode("overwrite").format(fmt).save(path)
        return
    stored = spark.read.format(fmt).load(path)
    if partition_by and not partition_from_key and not set(partition_by) <= set(key):
        before = stored.select(*[F.col(c).alias(f"_{c}") for c in (*key, *partition_by)])
        same_key = [before[f"_{c}"].eqNullSafe(incoming[c]) for c in key]
        stays = reduce(and_, [F.col(f"_{c}").eqNullSafe(F.col(c)) for c in partition_by])
        if not before.join(incoming, reduce(and_, same_key)).where(~stays).isEmpty():
            raise ValueError("a key of the update is stored in another partition")
    if partition_by:
        touched = incoming.select(*partition_by).distinct()
        stored = stored.join(touched, list(partition_by), "left_semi")
    incoming = incoming.select(*stored.columns)
    if order_by:
        merged = latest_per_key(stored.unionByName(incoming), key, order_by)
    else:
        stored = stored.dropDuplicates(list(key))
        same_key = reduce(and_, [stored[c].eqNullSafe(incoming[c]) for c in key])
        merged = stored.join(incoming, same_key, "left_anti").unionByName(incoming)
    merged = materialize(merged)
    if partition_by:
        write_partitions(merged, path, partition_by, fmt)
    else:
        replace_table(merged, path, fmt)
