"""Reading a paginated search service straight into a DataFrame.

``PagedSearchDataSource`` is a Spark Python data source. It makes one input
partition per day of ``[start, end)``, so days are fetched in parallel on
the executors, while the pages of one day are fetched in sequence with
keyset cursors (``search_after``), as the service requires. Each page is
yielded as rows as soon as it arrives; a day is never held in memory.

The sort is the date field, then a unique tie-break field, and the cursor
sent back is the last hit's whole sort array with its JSON types, so hits
that tie on the date are never skipped. The day range is half-open
(``gte`` midnight, ``lt`` next midnight), so a hit at 23:59:59.5 belongs to
its day. A page that fails (error status, network error or unparsable
body) is retried with exponential backoff up to ``max_retries`` times;
after that the task fails, and Spark's task retries then fail the job.

Options: ``url``, ``start``, ``end`` (yyyy-MM-dd, end exclusive),
``date_field`` (default ``vacina_dataAplicacao``), ``sort_field`` (default
``@timestamp``), ``tiebreak_field`` (default ``document_id``),
``page_size`` (default 10000), ``slices_per_day`` (default 1: split each
day into that many equal application-time ranges, each its own partition
and cursor chain, so a busy day is fetched in parallel), ``max_partitions``
(default unset: cap the number of concurrent tasks, and so of concurrent
requests, by giving each task several slices in turn), ``resume`` (default unset: a JSON object of
days and index times in milliseconds; only these days of the range are fetched, each whole and
from its index time on, or from its first hit where that is null), ``max_retries`` (default 5), ``timeout``
seconds (default 60), ``backoff`` seconds (default 1), ``method`` (HTTP
method of the search request, default POST), ``auth_env`` (name
of an environment variable on the executors holding an Authorization
header value), and ``fetcher`` (``module:function`` taking the request
body, the options and the attempt number and returning
``(status, text)``; the default sends the body over HTTP).
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from vaxlake.session import configure

SCHEMA = "slice_day date, day_part int, page int, pos int, hit_id string, index_ms bigint, hit string"


class SliceUnit:
    """One cursor chain: a day, or one of ``parts`` equal time ranges of a day."""

    def __init__(self, day: str, part: int, parts: int, cursor: list | None = None):
        self.day, self.part, self.parts, self.cursor = day, part, parts, cursor

    def bounds(self) -> tuple[str, str]:
        base = dt.datetime.fromisoformat(self.day)
        lower = base + dt.timedelta(seconds=86400 * self.part // self.parts)
        upper = base + dt.timedelta(seconds=86400 * (self.part + 1) // self.parts)
        return lower.isoformat(timespec="seconds"), upper.isoformat(timespec="seconds")


class DayPartition(InputPartition):
    """The cursor chains one task reads, in sequence."""

    def __init__(self, units: list[SliceUnit]):
        super().__init__(units)
        self.units = units


def http_fetch(body: dict, options: dict, attempt: int) -> tuple[int, str]:
    """POST the search body as JSON and return (status, response text)."""
    headers = {"Content-Type": "application/json"}
    auth_env = options.get("auth_env")
    if auth_env and os.environ.get(auth_env):
        headers["Authorization"] = os.environ[auth_env]
    request = urllib.request.Request(options["url"], data=json.dumps(body).encode("utf-8"),
                                     headers=headers, method=options.get("method", "POST"))
    try:
        with urllib.request.urlopen(request, timeout=float(options.get("timeout", 60))) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _load_fetcher(spec: str | None):
    if not spec:
        return http_fetch
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def day_query(unit: SliceUnit, options: dict, cursor: list | None) -> dict:
    """The search body for one page of one day (or part of a day)."""
    date_field = options.get("date_field", "vacina_dataAplicacao")
    lower, upper = unit.bounds()
    body = {
        "size": int(options.get("page_size", 10000)),
        "query": {"range": {date_field: {"gte": lower, "lt": upper}}},
        "sort": [{options.get("sort_field", "@timestamp"): "asc"},
                 {options.get("tiebreak_field", "document_id"): "asc"}],
    }
    if cursor is not None:
        body["search_after"] = cursor
    return body


def page_hits(text: str) -> list | None:
    """The hits of a response body, or None when it is not a valid search response."""
    try:
        hits = json.loads(text)["hits"]["hits"]
    except (ValueError, KeyError, TypeError):
        return None
    return hits if isinstance(hits, list) else None


class PagedSearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        start = dt.date.fromisoformat(self.options["start"])
        end = dt.date.fromisoformat(self.options["end"])
        days = [(start + dt.timedelta(days=i)).isoformat() for i in range(max((end - start).days, 0))]
        if "resume" in self.options:
            since = json.loads(self.options["resume"])
            # The empty tie-break value sorts first, so hits that share the index time come again.
            units = [SliceUnit(day, 0, 1, None if since[day] is None else [since[day], ""])
                     for day in days if day in since]
        else:
            parts = max(int(self.options.get("slices_per_day", 1)), 1)
            units = [SliceUnit(day, k, parts) for day in days for k in range(parts)]
        cap = int(self.options.get("max_partitions", 0)) or len(units)
        groups = [units[i::cap] for i in range(min(cap, len(units)))]
        return [DayPartition(g) for g in groups]

    def _fetch_page(self, fetch, body: dict) -> list:
        retries = int(self.options.get("max_retries", 5))
        backoff = float(self.options.get("backoff", 1.0))
        last_error = None
        for attempt in range(retries + 1):
            try:
                status, text = fetch(body, self.options, attempt)
                hits = page_hits(text) if status == 200 else None
                if hits is not None:
                    return hits
                last_error = f"status {status}"
            except (OSError, ValueError) as err:
                last_error = repr(err)
            if attempt < retries:
                time.sleep(min(backoff * (2 ** attempt), 60.0))
        raise RuntimeError(f"page failed after {retries + 1} attempts: {last_error}; "
                           f"search_after={body.get('search_after')}")

    def read(self, partition) -> Iterator[tuple]:
        if partition is None:
            return
        fetch = _load_fetcher(self.options.get("fetcher"))
        for unit in partition.units:
            yield from self._read_unit(fetch, unit)

    def _read_unit(self, fetch, unit: SliceUnit) -> Iterator[tuple]:
        day = dt.date.fromisoformat(unit.day)
        cursor, page = unit.cursor, 0
        while True:
            hits = self._fetch_page(fetch, day_query(unit, self.options, cursor))
            if not hits:
                return
            for pos, h in enumerate(hits):
                sort = h.get("sort") or [None]
                index_ms = sort[0] if isinstance(sort[0], int) else None
                yield (day, unit.part, page, pos, h.get("_id"), index_ms, json.dumps(h, ensure_ascii=False))
            cursor = hits[-1].get("sort")
            if cursor is None:
                raise RuntimeError("a hit has no sort values; the service must sort the search")
            page += 1


class PagedSearchDataSource(DataSource):
    """``spark.read.format("paged_search")``: all hits of a date range, days in parallel."""

    @classmethod
    def name(cls) -> str:
        return "paged_search"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedSearchReader(self.options)


def paged_search_scan(spark, url: str, start, end, **options):
    """Read every hit of ``[start, end)`` from the search service at ``url``."""
    configure(spark)  # executors import this module to run the reader
    spark.dataSource.register(PagedSearchDataSource)
    reader = spark.read.format("paged_search").option("url", url).option("start", str(start)).option(
        "end", str(end))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
