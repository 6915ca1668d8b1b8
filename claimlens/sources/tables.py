"""Table readers with fixed schemas.

Tables are Parquet files or folders named after the table inside one directory.
Reading with the declared schema lets Catalyst prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one register table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def _equals_if_set(column: str, value) -> Column | None:
    return None if value is None else F.col(column) == F.lit(value)


def scan_snapshots(
    spark: SparkSession,
    tables_dir: str,
    capture_id: int | None = None,
    entity_num: int | None = None,
) -> DataFrame:
    """Every captured page and fragment, unchanged, with optional filters.

    A NULL filter keeps everything. Catalog segments carry no entity number, so
    they are kept only when no entity filter is set. The filters reach the
    Parquet scan as pushed predicates.
    """
    df = read_table(spark, tables_dir, "page_captures")
    for cond in (_equals_if_set("capture_id", capture_id), _equals_if_set("entity_num", entity_num)):
        if cond is not None:
            df = df.where(cond)
    return df


def scan_ledger(spark: SparkSession, tables_dir: str, entity_num: int | None = None) -> DataFrame:
    """Ledger rows of one entity, or of all entities when entity_num is None."""
    df = read_table(spark, tables_dir, "claim_ledger")
    if entity_num is not None:
        df = df.where(F.col("entity_num") == F.lit(entity_num))
    return df
