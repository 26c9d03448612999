"""String helpers: bracket stripping and the day-slice keys the ingest uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_brackets(c: Column | str) -> Column:
    """Delete every '[' and ']' and nothing else."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"[\[\]]", "")


def day_request_bounds(day: Column) -> Column:
    """A struct of the day token, the request's inclusive bounds and the bronze folder."""
    token = F.date_format(day, "yyyy-MM-dd")
    return F.struct(token.alias("day_token"),
                    F.concat(token, F.lit("T00:00:00")).alias("lower_bound"),
                    F.concat(token, F.lit("T23:59:59")).alias("upper_bound"),
                    F.concat(F.lit("date="), token).alias("partition_path"))
