"""Turns raw documents into packed training sequences, stage by stage.

Each stage reads what the one before it kept, as a Parquet table in the
shared checkpoint folder, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm.language_id import MIN_SCORE, UNKNOWN, identify_languages
from vaxlake.llm.line_dedup import without_boilerplate
from vaxlake.llm.mixing import mix_documents
from vaxlake.llm.packing import default_vocabulary, pack_documents
from vaxlake.llm.shared import documents
from vaxlake.llm.simhash import one_per_group
from vaxlake.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` from the text and drop documents without a recognisable language."""
    found = identify_languages(docs, F.lit(True))
    return (found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SCORE))
            .withColumn("lang", F.col("lang_pred")).select(*docs.columns))


def cut_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sources share, except where they occur first."""
    return (without_boilerplate(docs).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", cut_boilerplate_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
