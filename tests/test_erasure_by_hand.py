"""Erasing people from bronze and silver, on made-up records."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from vaxlake.plans.erasure import read_elements, read_files, store_files, without_people

DAY = dt.date(2022, 1, 1)


def hit(doc, person, **more):
    return json.dumps({"_id": doc, "_source": {"document_id": doc, "paciente_id": person, **more}})


FILES = [
    (DAY, "a/1.json", [hit("1", "ann"), None, hit("2", "bob", extra={"x": [1]}), f"[{hit('3', 'ann')}, {hit('4', None)}]", "[]"]),
    (DAY, "a/2.json", [hit("5", "Ann"), hit("6", "annette"), '{"_id": "7", "_source": {"paciente_id": "bob"']),
    (DAY, "a/3.json", ['{"_id": "8", "note": "for joann x', f"[{hit('9', 'ann')}, 7]", "7", hit("10", "carl")]),
    (DAY, "a/4.json", [hit("1", "ann")]),
    (DAY, "a/5.json", []), (DAY, "a/6.json", None),
]


def files_on_disk(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def test_many_tasks_write_files_that_one_task_read(spark, tmp_path):
    files = [(DAY, f"a/{i}.json", [hit(str(i), "ann")]) for i in range(40)]
    store_files(spark.createDataFrame(files, "slice_day date, object_key string, id array<string>").coalesce(1), str(tmp_path))
    tasks = {os.path.basename(f).split("-")[1] for f in files_on_disk(tmp_path)}
    assert len(tasks) > 1
    assert sorted((r["slice_day"], r["object_key"], r["id"]) for r in read_files(spark, str(tmp_path)).collect()) == sorted(files)


def test_files_are_parsed_once_to_find_people_and_once_to_remove_them(spark, tmp_path):
    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")

    spark.createDataFrame(FILES, "slice_day date, object_key string, id array<string>").write.parquet(f"{tmp_path}/files")
    files = spark.read.parquet(f"{tmp_path}/files")
    left = without_people(files, spark.createDataFrame([("ann",)], "paciente_id string"))
    assert parses(left) == 2 * parses(files.select(read_elements(F.col("id")).alias("elements")))
