"""Merging silver rows: one shuffle of whole rows, large days dealt to several tasks."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import DataFrameWriter

from tests.conftest import normalized
from vaxlake.operators import merge


def test_rows_are_shuffled_once_and_large_days_split(spark, silver, tmp_path, monkeypatch):
    """The rows are made up for this test."""
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 10)
    path, plans = str(tmp_path / "silver"), []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: plans.append(
        self._df._jdf.queryExecution().executedPlan().toString()) or write(self, *a, **k))
    day = dt.datetime(2022, 1, 3, 12)
    rows = silver(*[{"doc": f"d{i % 40}", "at": day} for i in range(80)], {"doc": "late"}, {"doc": "late"})
    merge.merge_batch(rows, path, "first")
    merge.merge_batch(rows.union(silver({"doc": "new", "at": day})), path, "second")
    assert all(plan.count("Exchange ") == 1 for plan in plans) and len(plans) == 2
    assert normalized(merge.merged_silver(spark, path).collect()) == normalized(rows.union(silver({"doc": "new", "at": day})).distinct().collect())
    assert len(glob.glob(f"{path}/*/batch_id=second/*.parquet")) == 1
