"""Reading the lake's Parquet tables by name from a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaxlake.schema import TABLE_SCHEMAS
from vaxlake.session import configure


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; the session is set up for the jobs first.

    The ingest tables are read with their declared schemas: columns are
    taken by name, a missing column reads as NULL, and an extra one is
    ignored, so a change in the files cannot change the jobs' types.
    """
    configure(spark)
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
