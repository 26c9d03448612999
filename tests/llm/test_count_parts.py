"""The language model's counts don't depend on how many parts of the key range add them up."""

import pytest
from pyspark.sql import functions as F

from vaxlake.llm.lm_scoring import BLOCKS_PER_PART, score_texts


def test_scores_are_the_same_with_more_parts(spark):
    """Made-up texts; with one shuffle partition, many blocks need more parts than the least number."""
    docs = spark.range(240).select(F.col("id").alias("doc_id"), F.concat_ws(
        " ", F.lit("the"), F.col("id") % 7, F.lit("of"), F.col("id") % 5, F.col("id")).alias("text"))
    width = spark.conf.get("spark.sql.shuffle.partitions")
    scores = []
    try:
        spark.conf.set("spark.sql.shuffle.partitions", 1)
        for partitions in (1, 8 * BLOCKS_PER_PART):
            rows = score_texts(docs.coalesce(1) if partitions == 1 else docs.repartition(partitions), F.col("doc_id") % 7 != 2)
            scores.append({r["doc_id"]: (r["n_known"], r["train_tokens"], r["base_score"], r["score"]) for r in rows.collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
    assert len(scores[0]) == 240 and scores[0].keys() == scores[1].keys()
    for doc_id, expected in scores[0].items():
        assert scores[1][doc_id] == pytest.approx(expected, rel=1e-4)
