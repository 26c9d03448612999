"""Casts of source text, including malformed values."""

import datetime as dt

from pyspark.sql import functions as F

from vaxlake.functions.casts import (cast_columns, parse_us_date, parse_us_timestamp, to_date_iso,
                                     to_double, to_int, to_long, to_timestamp_utc)

NUMBERS = [("42", 42, 42, 42.0), (" 42 ", 42, 42, 42.0), ("007", 7, 7, 7.0), ("1.9", 1, 1, 1.9),
           ("034.0", 34, 34, 34.0), ("-5", -5, -5, -5.0),
           ("3000000000", None, 3000000000, 3000000000.0), ("1e3", None, None, 1000.0),
           ("", None, None, None), ("None", None, None, None), ("abc", None, None, None),
           (None, None, None, None)]

TIMES = [
    ("2022-01-03T00:00:00.000Z", dt.datetime(2022, 1, 3), dt.date(2022, 1, 3), None, None),
    ("2022-01-03", dt.datetime(2022, 1, 3), dt.date(2022, 1, 3), None, None),
    ("2022-01-03T22:30:00-03:00", dt.datetime(2022, 1, 4, 1, 30), dt.date(2022, 1, 3), None, None),
    ("01/05/2022", None, None, dt.date(2022, 1, 5), None),
    ("01/05/2022 13:04:05", None, None, None, dt.datetime(2022, 1, 5, 13, 4, 5)),
    ("1/5/2022", None, None, None, None),
    ("2022-02-30", None, None, None, None),
    ("2022-02-30T00:00:00.000Z", None, None, None, None),
    ("02/30/2022", None, None, None, None),
    ("01/05/2022 24:00:00", None, None, None, None),
    ("", None, None, None, None),
]


def test_numeric_casts(spark):
    df = spark.createDataFrame([(t,) for t, *_ in NUMBERS], "t string")
    got = df.select("t", to_int("t"), to_long("t"), to_double("t")).collect()
    assert [tuple(r) for r in got] == [tuple(x) for x in NUMBERS]


def test_time_casts(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TIMES], "t string")
    got = df.select("t", to_timestamp_utc("t"), to_date_iso("t"), parse_us_date("t"),
                    parse_us_timestamp("t")).collect()
    assert [tuple(r) for r in got] == [tuple(x) for x in TIMES]


def test_birth_date_ignores_time_part(spark):
    df = spark.createDataFrame([("1990-07-26T00:00:00Z",), ("1990-07-26",)], "t string")
    assert [r[0] for r in df.select(to_date_iso("t")).collect()] == [dt.date(1990, 7, 26)] * 2


def test_cast_columns_replaces_in_place_and_rejects_unknown_mode(spark):
    df = spark.createDataFrame([("7", "x")], "a string, b string")
    out = cast_columns(df, "int", "a")
    assert out.columns == ["a", "b"] and out.first()["a"] == 7
    try:
        cast_columns(df, "decimal", "a")
    except ValueError as err:
        assert "decimal" in str(err)
    else:
        raise AssertionError("unknown mode accepted")


def test_casts_stay_in_codegen(spark):
    df = spark.createDataFrame([("1",)], "t string").select(to_int("t"), to_timestamp_utc(F.col("t")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_casts_read_utc_even_if_the_session_zone_was_changed(spark):
    from vaxlake.operators.refine import type_records
    from vaxlake.schema import RECORD_FIELDS
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        values = {f: None for f in RECORD_FIELDS}
        values["vacina_dataAplicacao"] = "2022-01-03"
        df = spark.createDataFrame([tuple(values[f] for f in RECORD_FIELDS)],
                                   ", ".join(f"`{f}` string" for f in RECORD_FIELDS))
        got = type_records(df).select("vacina_dataAplicacao", F.unix_micros("vacina_dataAplicacao")).first()
        assert got[1] == 1641168000000000  # 2022-01-03 00:00 UTC
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
