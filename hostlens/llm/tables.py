"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.sources.store import new_run_id, shared_dir, write_run
from hostlens.sources.tables import table_path

#: Up to so many ids, a set of ids is sent to all executors (8 MB); beyond it, it is joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: So many texts at once go to a Python worker in jobs that keep much for each of them.
BATCH_ROWS = 1_000


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The corpus table `name`, stored as `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(base_dir, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    Later steps then start from files that every executor can read, however
    many executors are lost, and no step before them runs again.
    """
    spark = df.sparkSession
    return spark.read.parquet(write_run(df, f"{shared_dir(spark)}/hostlens/llm", name, new_run_id()))


def sized(ids: DataFrame, name: str) -> DataFrame:
    """Keep a table of ids, marked for broadcasting if it has at most `BROADCAST_IDS` rows."""
    ids = staged(ids, name)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def in_small_batches(job: Callable) -> Callable:
    """What `job` runs sends at most `BATCH_ROWS` rows at once to Python workers.

    A batch stands in the memory of both the executor and the worker, next to
    its result. The first argument of `job` is a DataFrame.
    """

    @wraps(job)
    def run(docs: DataFrame, *args, **kwargs):
        conf, key = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
        before = int(conf.get(key))
        conf.set(key, min(before, BATCH_ROWS) if before > 0 else BATCH_ROWS)
        try:
            return job(docs, *args, **kwargs)
        finally:
            conf.set(key, before)

    return run
