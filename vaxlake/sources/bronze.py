"""Bronze: gzip JSON envelope files under date=YYYY-MM-DD folders.

A page is one line ``{"id": [...]}``, usually in a file of its own; each
element is a hit or an array of hits (older files nest a page in element 0).
Reading declares
``id array<string>``, so both shapes arrive as JSON text and no inference
pass runs over bronze.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions.json import envelope_line
from vaxlake.schema import ENVELOPE_SCHEMA
from vaxlake.session import configure

DAY_FOLDER = "date"


def write_envelope_lines(lines: DataFrame, path: str, day_col: str = "slice_day",
                         line_col: str = "line", mode: str = "overwrite", per_file: int = 1) -> None:
    """Write gzip files of ``per_file`` rows at most under ``date=<day>/``, replacing only those days, or adding to them.

    Each row is one envelope line. By default a page has a file of its own,
    as gzip cannot be split; small pages are better written several to a
    file, since creating a file costs more than filling it. Dynamic partition
    overwrite means a rerun replaces the days it writes and leaves other days
    alone.
    """
    out = lines.select(F.col(line_col).alias("value"), F.col(day_col).alias(DAY_FOLDER))
    (out.write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", per_file)
     .option("compression", "gzip")
     .partitionBy(DAY_FOLDER)
     .text(path))


def write_hit_pages(pages: DataFrame, path: str, mode: str = "overwrite", per_file: int = 1) -> None:
    """Write packed pages: rows of (slice_day, page, hits array of hit JSON texts)."""
    write_envelope_lines(pages.select("slice_day", envelope_line(F.col("hits")).alias("line")), path, mode=mode, per_file=per_file)


def read_envelopes(spark: SparkSession, path: str, days: list[dt.date] | None = None) -> DataFrame:
    """Read envelope files with their day: columns ``id array<string>, slice_day date``.

    With ``days``, only their folders are listed and read; ``basePath`` keeps
    the ``date`` partition column then. Without any day folder the result is empty.
    """
    configure(spark)
    wanted = "*" if days is None else "{" + ",".join(day.isoformat() for day in days) + "}"
    folders = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{DAY_FOLDER}={wanted}")
    if not folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders):
        return spark.createDataFrame([], "id array<string>, slice_day date")
    df = (spark.read.schema(ENVELOPE_SCHEMA)
          .option("basePath", path)
          .json(folders.toString()))
    return df.select("id", F.col(DAY_FOLDER).cast("date").alias("slice_day"))
