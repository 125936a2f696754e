"""Lasting tables with declared columns, in parts that can be replaced one by one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_table(spark: SparkSession, name: str, columns: str, location: str, parts: Sequence[str] = ()) -> None:
    """Declare table ``name`` at ``location`` unless it exists; ``parts`` are the columns that divide its files."""
    divided = f"PARTITIONED BY ({', '.join(parts)})" if parts else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {divided} LOCATION {_quoted(location)}")


def publish(df: DataFrame, name: str) -> None:
    """Replace all rows of table ``name``; values must fit its declared columns.

    Columns that ``df`` lacks are NULL, and other columns are ignored.  A part with
    many rows is written by several tasks.
    """
    spark = df.sparkSession
    target = spark.table(name)
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    chosen = df.select([c for c in target.columns if c in df.columns]).to(target.schema)
    (chosen.hint("rebalance", *parts) if parts else chosen).write.insertInto(name, overwrite=True)


def replace_part(df: DataFrame, name: str, part: str, value: str) -> None:
    """Replace the rows of table ``name`` whose ``part`` is ``value``; files of all other parts stay untouched.

    ``df`` has the table's other columns.  Without rows, the part ends up empty.
    """
    spark = df.sparkSession
    columns = ", ".join(f"`{c}`" for c in spark.table(name).columns if c != part)
    spark.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION (`{part}` = {_quoted(value)}) SELECT {columns} FROM {{rows}}", rows=df
    )
