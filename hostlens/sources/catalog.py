"""Warehouse inputs and stored results as named tables of the session's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.schemas import INPUT_SCHEMAS
from hostlens.sources.store import new_run_id, store_root, write_run
from hostlens.sources.tables import Inputs, check_schema


def named_inputs(spark: SparkSession, schema: str) -> Inputs:
    """The six warehouse tables of the catalog schema `schema`; other column types than declared are refused."""

    def table(name: str) -> DataFrame:
        found = spark.table(f"{schema}.{name}")
        check_schema(found.schema, INPUT_SCHEMAS[name], f"{schema}.{name}")
        return found.select(*INPUT_SCHEMAS[name].fieldNames())

    return Inputs(
        users=table("dw_users"),
        users_cs=table("dw_users_cs"),
        users_info=table("dw_users_info"),
        segments=table("dw_user_segments"),
        shows=table("dw_shows"),
        orders=table("dw_orders"),
    )


def replace_tables(spark: SparkSession, schema: str, results: dict[str, DataFrame], properties: dict[str, str]) -> None:
    """Make each result the named table `schema`.name, in place of an earlier one.

    All results are written to new folders first; only then does each name
    change over, in one step, from the old folder to the new one. A job that
    stops while writing leaves every table as it was. Old folders stay for the
    storage retention policy. `properties` are kept with each table.
    """
    run_id = new_run_id()
    paths = {name: write_run(df, f"{store_root(spark, 'catalog')}/{schema}", name, run_id) for name, df in results.items()}
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    kept = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
    for name, path in paths.items():
        table = f"{schema}.{name}"
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({kept})")
            spark.catalog.refreshTable(table)
        else:
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}' TBLPROPERTIES ({kept})")


def table_property(spark: SparkSession, table: str, key: str) -> str:
    """A property kept with a table by `replace_tables`."""
    return spark.sql(f"SHOW TBLPROPERTIES {table} ('{key}')").first()["value"]
