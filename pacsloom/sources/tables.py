"""Reading the Parquet tables of a table folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail early, with the missing names, when ``df`` lacks a needed column."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    required: Iterable[str] = (),
) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; column pruning and filters push down."""
    df = spark.read.parquet(table_path(folder, name))
    return require_columns(df, required, name)
