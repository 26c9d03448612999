"""Property: packing hits into bronze pages, writing and reading them back loses nothing.

The hits are generated for the test: random ids with shared index times,
several versions of one id, NULL fields, brackets and non-ASCII text.
"""

import datetime as dt
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from vaxlake.plans.pipelines import bronze_round_trip
from vaxlake.schema import DOSE_HITS_SCHEMA, RECORD_FIELDS, SILVER_COLUMNS
from tests.conftest import normalized

texts = st.one_of(st.none(), st.sampled_from(["L[1]", "FX[2]4410", "São Paulo", "", " 34 ", "1ª Dose", '"q"']))


@st.composite
def hits(draw):
    n = draw(st.integers(1, 25))
    rows = []
    for i in range(n):
        hit_id = f"h{draw(st.integers(0, 8))}"
        day = dt.date(2022, 1, draw(st.integers(1, 3)))
        source = {f: draw(texts) for f in ("vacina_lote", "estabelecimento_razaoSocial", "paciente_idade")}
        source.update(document_id=hit_id, **{"@version": str(draw(st.integers(1, 2)))})
        record = Row(**{f: source.get(f) for f in RECORD_FIELDS})
        rows.append((hit_id, "idx", "_doc", None, [str(1641000000000 + draw(st.integers(0, 3)))], day,
                     0, i, dt.datetime(2022, 4, 2), record))
    return rows


@settings(max_examples=8, deadline=None)
@given(hits(), st.integers(1, 6))
def test_round_trip_returns_the_input(spark, rows, page_size):
    df = spark.createDataFrame(rows, DOSE_HITS_SCHEMA)
    out = bronze_round_trip(df, tempfile.mkdtemp(prefix="roundtrip-"), page_size)
    expected = df.select("slice_day", "hit_id", *[df["source"][f].alias(c) for f, c in zip(RECORD_FIELDS, SILVER_COLUMNS)]).distinct()
    assert normalized(out.collect()) == normalized(expected.collect())
