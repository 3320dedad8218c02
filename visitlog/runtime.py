"""Where jobs keep intermediate state: the cluster's shared checkpoint folder.

Materialized intermediates, streaming progress and job outputs that a query
reads back all live under the folder named by ``spark.checkpoint.dir``, which
every executor can reach. The folder is read from the session. Only when it
is unset and Spark runs in local mode does this module choose a private
temporary folder; on a cluster an unset folder is an error.
"""

from __future__ import annotations

import datetime
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``checkpoint()``."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="visitlog-"))
    return configured or sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of ``name`` under the shared folder."""
    return os.path.join(shared_dir(spark), "visitlog-runs", f"{name}-{uuid.uuid4().hex}")


def export_folder(spark: SparkSession, name: str) -> str:
    """The lasting folder of an export; each run in it replaces the one before for readers."""
    return os.path.join(shared_dir(spark), "visitlog-exports", name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Lost executors then cost a re-read of the checkpoint, not a recompute,
    and every later use sees exactly the same partitions.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class ScratchTables:
    """Intermediate tables of one run, in a fresh folder that the run makes for itself.

    A table can grow by several writes, and its parts can go as soon as they are used.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark, self._folder = spark, run_folder(spark, name)
        self._schemas, self._keys = {}, {}

    def add(self, table: str, rows: DataFrame, key: str | None = None, rows_at_once: int = 1 << 20) -> None:
        """Append ``rows`` to ``table``, in one part for each value of ``key``.

        Readers hold up to ``rows_at_once`` rows in memory; large rows need a small number.
        """
        writer = rows.write.mode("append").options(**{"compression": "zstd", "parquet.block.row.count.limit": rows_at_once})
        (writer.partitionBy(key) if key else writer).parquet(f"{self._folder}/{table}")
        self._schemas[table], self._keys[table] = rows.schema, key

    def read(self, table: str) -> DataFrame:
        return self._spark.read.schema(self._schemas[table]).parquet(f"{self._folder}/{table}")

    def drop(self, table: str, value: int) -> None:
        """Delete the part of ``table`` whose key is ``value``; nothing may read it later."""
        path, fs = _fs(self._spark, f"{self._folder}/{table}/{self._keys[table]}={value}")
        fs.delete(path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, shuffle files go when the write that made them ends.

    Otherwise they stay until the driver collects its garbage. It suits steps that write
    each result once; releases of Spark without the setting ignore it.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` in full, with its file system, as Spark names the files below it."""
    hadoop_path, fs = _fs(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


# ------------------------------------------------------------ output versions
#
# Outputs are never deleted or overwritten in place. Each run of a job writes
# a fresh folder ``run-<utc time>-<id>`` under its output folder and, once all
# of its outputs are written, an empty ``_COMPLETE`` marker. Readers take the
# newest complete run, so a rerun replaces the earlier output for every reader
# while a run that fails midway is simply never seen.

_MARKER = "_COMPLETE"


def new_run_id() -> str:
    """A sortable, unique id: UTC time to the microsecond plus a random suffix."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    hadoop_path, fs = _fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def start_run(out_dir: str) -> str:
    """The folder for a new run of a job writing under ``out_dir``."""
    return os.path.join(out_dir, f"run-{new_run_id()}")


def finish_run(spark: SparkSession, run_dir: str) -> str:
    """Mark ``run_dir`` complete; from now on readers see it."""
    hadoop_path, fs = _fs(spark, os.path.join(run_dir, _MARKER))
    fs.create(hadoop_path, False).close()
    return run_dir


def latest_run(spark: SparkSession, out_dir: str) -> str:
    """The newest complete run folder under ``out_dir``."""
    runs = sorted(
        name
        for name in child_names(spark, out_dir)
        if name.startswith("run-") and path_exists(spark, os.path.join(out_dir, name, _MARKER))
    )
    if not runs:
        raise FileNotFoundError(f"no complete run under {out_dir}")
    return os.path.join(out_dir, runs[-1])
