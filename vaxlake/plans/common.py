"""Inputs shared by the dose jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaxlake.operators.filters import INGEST_END, INGEST_START, filter_dashboard
from vaxlake.operators.refine import silver_rows
from vaxlake.session import configure
from vaxlake.sources.silver import read_silver
from vaxlake.sources.tables import read_table


# Session setting with the folder of a written silver table, for jobs that should read it.
STORED_SILVER = "vaxlake.silver.path"


def hits_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dose_hits")


def silver_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver rows: the stored table that the session names, or else built from the hits under ``base_dir``."""
    stored = spark.conf.get(STORED_SILVER, None)
    if stored:
        configure(spark)
        return read_silver(spark, stored)
    return silver_rows(hits_table(spark, base_dir))


def silver_in_window(spark: SparkSession, base_dir: str, states=None) -> DataFrame:
    """Silver rows applied inside the ingest window (NULL times dropped)."""
    return filter_dashboard(silver_table(spark, base_dir), INGEST_START, INGEST_END, states)
