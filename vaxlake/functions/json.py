"""JSON helpers for search responses, hits and bronze envelopes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxlake.schema import HIT_SCHEMA, RESPONSE_RAW_HITS_SCHEMA

_TEXT_ARRAY = T.ArrayType(T.StringType())


# JSON as the standard has it: no single quotes, no NaN.
_STANDARD = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_whole_json(text: Column) -> Column:
    """True if text holds exactly one JSON value and nothing after it.

    ``from_json`` stops after the first value. Text that closes a wrapping
    object early can't close a wrapping array as well, so it must fit both.
    """
    in_array = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), _TEXT_ARRAY, _STANDARD)) == 1
    return F.coalesce(in_array & _fits_object(text), F.lit(False))


def _fits_object(text: Column) -> Column:
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"end":1}'))
    return F.coalesce(F.from_json(wrapped, "end int", _STANDARD)["end"] == 1, F.lit(False))


def whole_json(text: Column, kind: T.DataType) -> Column:
    """Parse text that holds exactly one JSON value; NULL if anything follows it."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(kind), _STANDARD)
    return F.when((F.size(parsed) == 1) & _fits_object(text), F.get(parsed, 0))


def canonical_json(text: Column) -> Column:
    """One text for all writings of a JSON value: keys in order, no white space; NULL if it does not parse.

    An object that repeats a key has no single value and gives NULL.
    """
    return F.when(is_whole_json(text), F.to_json(F.try_parse_json(text)))


def response_raw_hits(body: Column | str) -> Column:
    """The ``hits.hits`` array of a response body, each hit as its JSON text.

    NULL when the body does not parse or has no array there: error bodies,
    truncated bodies. Keeping hits as text preserves fields the hit schema
    does not declare.
    """
    c = F.col(body) if isinstance(body, str) else body
    return whole_json(c, RESPONSE_RAW_HITS_SCHEMA)["hits"]["hits"]


def parse_hit(text: Column | str) -> Column:
    """Parse one hit's JSON text against the declared hit schema."""
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, HIT_SCHEMA)


def first_sort_value(hit: Column) -> Column:
    """First element of a parsed hit's sort array, as a bigint."""
    return F.get(hit["sort"], 0).try_cast("long")


def last_cursor(raw_hits: Column) -> Column:
    """The cursor after a page: first sort value of its last hit, as integer text.

    NULL for an empty page, which ends paging.
    """
    last = F.try_element_at(raw_hits, F.lit(-1))
    return first_sort_value(parse_hit(last)).cast("string")


def envelope_elements(element: Column | str) -> Column:
    """Hit texts of one envelope element.

    A JSON object is one hit and a JSON array gives each hit in it. Parsing
    the element as an array of text handles both shapes without touching
    brackets inside values. An element that does not parse, or a NULL
    element (from an empty or null id list), gives one NULL hit, which
    becomes an all-NULL record.
    """
    c = F.col(element) if isinstance(element, str) else element
    head = F.ltrim(c)
    hits = (F.when(head.startswith("["), whole_json(c, _TEXT_ARRAY))
            .when(head.startswith("{") & whole_json(c, T.StringType()).isNotNull(), F.array(c)))
    return F.coalesce(hits, F.array(F.lit(None).cast("string")))


def envelope_line(hits_json: Column) -> Column:
    """One bronze file line ``{"id": [hit, ...]}`` from an array of hit JSON texts."""
    return F.concat(F.lit('{"id": ['), F.array_join(hits_json, ", "), F.lit("]}"))


def to_json_keep_nulls(c: Column) -> Column:
    """JSON text of a struct with NULL fields written as null, not dropped."""
    return F.to_json(c, {"ignoreNullFields": "false"})
