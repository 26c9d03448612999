"""Adding batches of silver rows to a silver table without repeats.

Silver written this way is partitioned by application day and by the name of
the batch that added the rows. A batch appends the rows that no batch has
stored yet and never replaces files, so replaying it, or using its name
again, neither loses nor repeats rows. Rows are compared by a 256-bit digest
of all 40 columns, which is stored with them; the comparison reads only the
digests of the application days that the batch touches. One writer at a time
may add to a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.functions.dates import utc_day
from vaxlake.schema import SILVER_COLUMNS
from vaxlake.session import configure

APP_DAY = "app_day"
# The folder name Spark gives a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
BATCH = "batch_id"
ROW_KEY = "row_key"
# Rows of one day that a task merges; days with more are split.
ROWS_PER_TASK = 200_000


class _Files:
    """Hadoop file-system access for the driver-side folder checks."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark._jvm
        self.conf = spark._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self.jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        p = self._path(path)
        return p.getFileSystem(self.conf).exists(p)

    def has_data(self, path: str) -> bool:
        """True once a write to ``path`` has committed data (a visible file or partition)."""
        p = self._path(path)
        fs = p.getFileSystem(self.conf)
        if not fs.exists(p):
            return False
        return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


def folder_exists(spark: SparkSession, path: str) -> bool:
    return _Files(spark).exists(path)


def day_folder(path: str, day) -> str:
    value = NULL_PARTITION if day is None else day.isoformat()
    return f"{path.rstrip('/')}/{APP_DAY}={value}"


def _read_days(spark: SparkSession, path: str, days, batch: str | None = None,
               schema: str | None = None) -> DataFrame | None:
    """The table's rows in the given day folders only (and one batch, if given).

    Listing just these folders keeps the cost of a batch independent of how
    many days and batches the table already holds.
    """
    files = _Files(spark)
    folders = [day_folder(path, d) for d in days]
    if batch is not None:
        folders = [f"{f}/{BATCH}={batch}" for f in folders]
    folders = [f for f in folders if files.exists(f)]
    if not folders:
        return None
    reader = spark.read.option("basePath", path)
    return (reader.schema(schema) if schema else reader).parquet(*folders)


def row_digest() -> Column:
    """SHA-256 of a silver row; fields are named in the digested text, so NULLs can't shift values."""
    row = F.to_json(F.struct(*[f"`{c}`" for c in SILVER_COLUMNS]),
                    {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.unhex(F.sha2(row.cast("binary"), 256))


def day_sizes(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """How many rows there are of each application day, within the groups of ``by``; reads only these columns."""
    return rows.groupBy(*by, utc_day(F.col("vacina_dataAplicacao")).alias(APP_DAY)).agg(F.count(F.lit(1)).alias("rows"))


def _day_part(sizes: dict) -> Column:
    """The part of its day that a row belongs to: 0, unless the day has more rows than one task should write."""
    day, parts = F.coalesce(F.col(APP_DAY).cast("string"), F.lit("")), F.lit(1)
    for d, rows in sizes.items():
        if rows > ROWS_PER_TASK:
            parts = F.when(day == F.lit("" if d is None else d.isoformat()), F.lit(-(-rows // ROWS_PER_TASK))).otherwise(parts)
    return F.pmod(F.xxhash64(ROW_KEY), parts)


def merge_batch(rows: DataFrame, path: str, batch, sizes: dict | None = None) -> list:
    """Add the rows that the table does not hold yet under the name ``batch``; return the days touched.

    ``rows`` are typed silver rows, repeats allowed. ``sizes`` has the number
    of rows of each application day in them; without it a one-column pass
    counts them (the days are few, bounded by the calendar). The rows are then
    shuffled once, by day, together with the digests that the table holds of
    these days: there equal rows meet, and the new ones are written. Large days
    are dealt to several tasks by digest.
    """
    spark = rows.sparkSession
    configure(spark)
    if sizes is None:
        sizes = dict(map(tuple, day_sizes(rows).collect()))
    found = rows.select(*[f"`{c}`" for c in SILVER_COLUMNS], utc_day(F.col("vacina_dataAplicacao")).alias(APP_DAY),
                        row_digest().alias(ROW_KEY), F.lit(False).alias("stored"))
    existing = _read_days(spark, path, sizes, schema=f"{ROW_KEY} binary, {APP_DAY} date")
    if existing is not None:
        found = found.unionByName(existing.select(APP_DAY, ROW_KEY, F.lit(True).alias("stored")), allowMissingColumns=True)
    equal = Window.partitionBy(APP_DAY, "part", ROW_KEY).orderBy(F.col("stored").desc())
    new = (found.withColumn("part", _day_part(sizes)).repartition(APP_DAY, "part")
           .withColumn("copy", F.row_number().over(equal)).where((F.col("copy") == 1) & ~F.col("stored")))
    (new.drop("part", "copy", "stored").withColumn(BATCH, F.lit(str(batch)))
     .write.mode("append").partitionBy(APP_DAY, BATCH).parquet(path))
    return list(sizes)


def batch_rows(spark: SparkSession, path: str, batch, days=None) -> DataFrame:
    """The rows one batch added; with ``days`` (as ``merge_batch`` returns) only those folders are listed."""
    if days is None:
        return spark.read.parquet(path).where(F.col(BATCH) == F.lit(str(batch)))
    rows = _read_days(spark, path, days, str(batch))
    if rows is None:
        return spark.read.parquet(path).where(F.lit(False))
    return rows


def merged_silver(spark: SparkSession, path: str) -> DataFrame:
    """The merged table as plain silver: the 40 columns."""
    return spark.read.parquet(path).select(*[f"`{c}`" for c in SILVER_COLUMNS])


def compact(spark: SparkSession, path: str, out_path: str, days=None) -> DataFrame:
    """Rewrite a merged table as plain day-partitioned silver, one file set per day.

    Merged and streamed silver gather a few files per (day, batch); this
    rewrites them as ``app_day`` partitions of silver columns only. A range
    partitioning on (app_day, row_key) gives tasks of even size, so a busy
    day is written by several tasks. ``days`` limits the rewrite to those
    days; only the days written are replaced in ``out_path``.
    """
    configure(spark)
    merged = spark.read.parquet(path)
    if days is not None:
        merged = merged.where(F.col(APP_DAY).isin(list(days)))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = merged.repartitionByRange(n, APP_DAY, ROW_KEY).select(
        *[F.col(f"`{c}`") for c in SILVER_COLUMNS], APP_DAY)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(APP_DAY).parquet(out_path))
    return spark.read.parquet(out_path)
