"""Stored results that are replaced in full, never left half written.

Each write of a result goes to a fresh folder named by its run id; only after
Spark has committed it is a small manifest row published for that run. Readers
take the newest published run, so a job stopped part way leaves the previous
complete result visible, and a rerun replaces it in full. Older runs stay on
disk for the storage retention policy to expire; this module never deletes.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MANIFEST = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    In local mode, when the setting is absent, a fresh folder is made and set;
    on a cluster the setting is required, since a machine-local folder would
    not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local-cluster") or not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="hostlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def store_root(spark: SparkSession, job: str) -> str:
    """Default home of a job's stored tables, under the shared folder."""
    return f"{shared_dir(spark)}/hostlens/{job}"


def new_run_id() -> str:
    """Sortable, unique id for one run of a job."""
    seconds, rest = divmod(time.time_ns(), 10**9)
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds)) + f"-{rest:09d}-{uuid.uuid4().hex[:6]}"


def _run_path(root: str, name: str, run_id: str) -> str:
    return f"{root}/{name}/run_id={run_id}"


def write_run(df: DataFrame, root: str, name: str, run_id: str) -> str:
    """Write `df` as Parquet for this run; a retried write replaces its own folder."""
    path = _run_path(root, name, run_id)
    df.write.mode("overwrite").parquet(path)
    return path


def kept(df: DataFrame, job: str, name: str) -> DataFrame:
    """Write `df` once for this run of a job and read it back, for steps that go over it several times."""
    spark = df.sparkSession
    return spark.read.parquet(write_run(df, store_root(spark, job), name, new_run_id()))


def publish(spark: SparkSession, root: str, run_id: str, entries: list[tuple[str, str, int]]) -> DataFrame:
    """Make the written results of a run visible to readers, all at once.

    `entries` are (name, path, row_count). The manifest is one small folder
    per run, written after every result of the run is committed.
    """
    rows = [(run_id, name, path, int(count)) for name, path, count in entries]
    manifest = spark.createDataFrame(rows, MANIFEST)
    manifest.coalesce(1).write.mode("overwrite").json(f"{root}/_manifests/run_id={run_id}")
    return manifest


def latest_manifest(spark: SparkSession, root: str, before: str | None = None) -> DataFrame | None:
    """Manifest rows of the newest published run (older than `before`, if given).

    Returns None if nothing is published.
    """
    try:
        all_runs = spark.read.schema(MANIFEST).json(f"{root}/_manifests/*/*.json")
        if before is not None:
            all_runs = all_runs.where(all_runs.run_id < before)
        newest = all_runs.agg({"run_id": "max"}).first()[0]
    except Exception as err:  # no manifest folder yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    if newest is None:
        return None
    return all_runs.where(all_runs.run_id == newest)


def store_table(spark: SparkSession, df: DataFrame, root: str, name: str, run_id: str | None = None) -> DataFrame:
    """Replace the stored table `name` under `root` with `df`; return the stored rows."""
    run_id = run_id or new_run_id()
    path = write_run(df, root, name, run_id)
    stored = spark.read.parquet(path)
    publish(spark, f"{root}/{name}", run_id, [(name, path, stored.count())])
    return stored


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest published version of the stored table `name`."""
    manifest = latest_manifest(spark, f"{root}/{name}")
    if manifest is None:
        raise FileNotFoundError(f"no published table {name} under {root}")
    return spark.read.parquet(manifest.first()["path"])
