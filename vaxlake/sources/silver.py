"""Silver: the flat typed Parquet table, and its name in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaxlake.schema import SILVER_COLUMNS
from vaxlake.session import configure


SORT_COLUMN = "vacina_dataAplicacao"


def write_silver(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite the silver table.

    With ``partition_by`` only the partitions present in ``rows`` are
    replaced (dynamic partition overwrite); without it the folder is
    replaced. Timestamps are written as INT64 microseconds (session setting).
    """
    configure(rows.sparkSession)
    if partition_by:
        # Without this every task would write a file for every partition it holds rows of.
        rows = rows.hint("rebalance", *partition_by)
    if SORT_COLUMN in rows.columns:
        # Rows arrive hash-partitioned from the deduplication; sorting each
        # partition by application time (no shuffle) gives row groups narrow
        # min/max ranges, so date filters pushed to the scan skip most of them.
        rows = rows.sortWithinPartitions(SORT_COLUMN)
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*[f"`{c}`" for c in SILVER_COLUMNS])


def is_stored(spark: SparkSession, name: str) -> bool:
    """True if the catalog has a table of that name and a finished write lies at its location."""
    if not spark.catalog.tableExists(name):
        return False
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    done = spark._jvm.org.apache.hadoop.fs.Path(location, "_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def register_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> DataFrame:
    """Name a Parquet folder as an external catalog table and return ``spark.table(name)``.

    Re-registering replaces the entry; dropping an external table leaves
    its files. A partitioned table lists its partitions on registration.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)
