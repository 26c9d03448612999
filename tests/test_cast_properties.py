"""Property test: the integer and double casts agree with a plain Python reading of the text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from vaxlake.functions.casts import to_double, to_int, to_long

INT_RE = re.compile(r"([+-]?[0-9]+)(\.[0-9]*)?")
DEC_RE = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?")


def python_int(text, bits):
    if text is None:
        return None
    m = INT_RE.fullmatch(text.strip(" "))
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def python_double(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if DEC_RE.fullmatch(t) else None


numbers = st.one_of(
    st.integers(-10 ** 20, 10 ** 20).map(str),
    st.tuples(st.integers(-10 ** 12, 10 ** 12), st.integers(0, 999)).map(lambda t: f"{t[0]}.{t[1]}"),
    st.integers(0, 10 ** 6).map(lambda i: f"  {i:08d} "),
    st.sampled_from(["", "None", "1e3", "-", "+7", "1.", ".5", "3,5", "0x10", " 12 3", "9" * 30,
                     "\t12", "12\n", "-0", "+", "2147483648", "-2147483649", "1.9.1", "١٢"]),
    st.text(alphabet="0123456789.+-eE ", max_size=8),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=40))
def test_casts_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", to_int("t").alias("i"), to_long("t").alias("l"), to_double("t").alias("d")).collect()
    for r in rows:
        assert r["i"] == python_int(r["t"], 32), r
        assert r["l"] == python_int(r["t"], 64), r
        assert r["d"] == python_double(r["t"]), r
