"""Reading the warehouse inputs under their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from hostlens.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored input does not carry the declared column types."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(found, declared, name: str) -> None:
    """Fail unless every declared column exists with exactly the declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema, name: str = "", every_file: bool = False) -> DataFrame:
    """Read Parquet at `path` under `schema`, refusing files of other types.

    Only file footers are read to check the types; the data itself is scanned
    lazily with column pruning and filter pushdown as usual. `every_file`
    compares the types of all files, in a job of their own, not just of one.
    """
    try:
        found = spark.read.option("mergeSchema", every_file).parquet(path).schema
    except Py4JJavaError as err:
        if "CANNOT_MERGE_SCHEMAS" not in str(err):
            raise
        raise SchemaMismatch(f"{name or path}: its files differ in their types") from err
    check_schema(found, schema, name or path)
    return spark.read.schema(schema).parquet(path)


def read_input(spark: SparkSession, base_dir: str, name: str, every_file: bool = False) -> DataFrame:
    """One of the six warehouse tables, stored as `<base_dir>/<name>.parquet`."""
    return read_declared(spark, table_path(base_dir, name), INPUT_SCHEMAS[name], name, every_file)


@dataclass(frozen=True)
class Inputs:
    """The six warehouse tables the study reads."""

    users: DataFrame
    users_cs: DataFrame
    users_info: DataFrame
    segments: DataFrame
    shows: DataFrame
    orders: DataFrame


def load_inputs(spark: SparkSession, base_dir: str) -> Inputs:
    return Inputs(
        users=read_input(spark, base_dir, "dw_users"),
        users_cs=read_input(spark, base_dir, "dw_users_cs"),
        users_info=read_input(spark, base_dir, "dw_users_info"),
        segments=read_input(spark, base_dir, "dw_user_segments"),
        shows=read_input(spark, base_dir, "dw_shows"),
        orders=read_input(spark, base_dir, "dw_orders"),
    )
