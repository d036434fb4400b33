"""Running a stream whose micro-batches each store what they change.

A micro-batch writes its changes to a folder named by its batch id, in one
Spark write, and readers add up the folders. A batch that Spark replays after
a failure writes to the same folder again, so no batch counts twice or is
skipped, and nothing that earlier batches wrote is written again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.sources.store import shared_dir


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Folder of a stream's checkpoint and results, distinct per source location."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/hostlens/streams/{job}/{tag}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Store what a batch has to say under its id, and read it back."""
    path = f"{root}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The rows of all stored batches (with a smaller id than `before`, if given); None if there are none."""
    try:
        rows = spark.read.parquet(root)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def run_to_end(stream: DataFrame, changes: Callable[[DataFrame, int], DataFrame], home: str) -> DataFrame:
    """Process every available input of `stream` and return the changes of all batches so far."""
    spark = stream.sparkSession
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: write_batch(changes(batch, batch_id), f"{home}/changes", batch_id) and None)
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = read_batches(spark, f"{home}/changes")
    return changes(spark.createDataFrame([], stream.schema), 0) if stored is None else stored
