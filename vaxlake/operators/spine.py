"""A day spine: one row per calendar day of a range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions.dates import as_date, date_literal


def date_spine(spark: SparkSession, start, end, name: str = "slice_day") -> DataFrame:
    """Days d with start <= d < end; empty when end <= start.

    Built with ``spark.range``, so it is a distributed relation like any
    other, and adaptive execution picks how it is joined.
    """
    n_days = max((as_date(end) - as_date(start)).days, 0)
    return spark.range(n_days).select(F.date_add(date_literal(start), F.col("id").cast("int")).alias(name))
