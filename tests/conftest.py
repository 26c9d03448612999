"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import os
import sys
import time

import duckdb
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["dose_hits", "bronze_pages", "search_responses", "busy_day_responses", "ingest_runs", "events"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from vaxlake.session import build_session
    session = build_session("vaxlake-tests", master="local[*]", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "6g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


# Short names of the silver columns that made-up rows set most.
SHORT = {"doc": "document_id", "patient": "paciente_id", "at": "vacina_dataAplicacao",
         "label": "vacina_descricao_dose", "home": "paciente_endereco_uf", "facility": "estabelecimento_valor",
         "facility_uf": "estabelecimento_uf", "indexed": "index_timestamp", "imported": "data_importacao_datalake"}


@pytest.fixture
def silver(spark):
    """Builds silver rows from the fields given; all others are NULL."""
    from pyspark.sql import Row

    from vaxlake.schema import SILVER_SCHEMA

    def build(*rows: dict):
        empty = {f.name: None for f in SILVER_SCHEMA.fields}
        return spark.createDataFrame(
            [Row(**(empty | {SHORT.get(k, k): v for k, v in r.items()})) for r in rows], SILVER_SCHEMA)
    return build


def found(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def duck_views(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from '{base_dir}/{t}.parquet'")
    return con


def normalized(rows) -> list[tuple]:
    out = [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
