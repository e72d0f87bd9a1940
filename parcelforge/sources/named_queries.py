"""Stored Spark SQL queries, run by name with named parameters over registered tables.

A stored query is a file `<name>.sql` in a query folder (by default the `queries` package).
Its tables are registered as temporary views under their table names, and named parameters
(`:name`) are bound by Spark, never pasted into the text.
"""

from __future__ import annotations

from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def load_query(name: str, folder: str | None = None) -> str:
    """Text of the stored query `name` from `folder` or the packaged queries."""
    if folder is None:
        return resources.files("parcelforge.queries").joinpath(f"{name}.sql").read_text("utf-8")
    return Path(folder, f"{name}.sql").read_text("utf-8")


def run_named_query(spark: SparkSession, name: str, tables: dict[str, DataFrame],
                    args: dict | None = None, folder: str | None = None) -> DataFrame:
    """Run the stored query `name` with `args` over `tables`.

    The tables are temporary views while Spark analyses the query; the caller's own views with the
    same names are put back afterwards.
    """
    temporary = {t.name.lower() for t in spark.catalog.listTables() if t.isTemporary}
    own = {view: spark.table(view) for view in tables if view.lower() in temporary}
    try:
        for view, df in tables.items():
            df.createOrReplaceTempView(view)
        return spark.sql(load_query(name, folder), args=args or {})
    finally:
        for view in tables:
            if view in own:
                own[view].createOrReplaceTempView(view)
            else:
                spark.catalog.dropTempView(view)
