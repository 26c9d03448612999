"""A stand-in for the search service, answering from a JSON file of hits.

The hits are made up for the tests. The stand-in filters by the day range,
sorts by (index time, tie-break field), honours ``search_after`` and the
page size, and can fail a chosen page a number of times.
"""

from __future__ import annotations

import json
import os


def _key(hit, sort_field, tiebreak):
    src = hit["_source"]
    return [src[sort_field], src[tiebreak]]


def fetch(body: dict, options: dict, attempt: int) -> tuple[int, str]:
    with open(options["index_file"], encoding="utf-8") as f:
        hits = json.load(f)
    (field, bounds), = body["query"]["range"].items()
    sort_field, tiebreak = (next(iter(s)) for s in body["sort"])
    chosen = [h for h in hits if bounds["gte"] <= h["_source"][field] < bounds["lt"]]
    chosen.sort(key=lambda h: _key(h, sort_field, tiebreak))
    after = body.get("search_after")
    if after is not None:
        chosen = [h for h in chosen if _key(h, sort_field, tiebreak) > after]
    page = chosen[: body["size"]]
    fail_after = options.get("fail_after")
    if fail_after is not None and after is not None and str(after[1]) == fail_after:
        counter = os.path.join(options["state_dir"], "failures")
        failures = int(open(counter).read()) if os.path.exists(counter) else 0
        if failures < int(options.get("fail_times", "1")):
            with open(counter, "w") as f:
                f.write(str(failures + 1))
            return 503, '{"error": "busy", "status": 503}'
    out = [dict(h, sort=_key(h, sort_field, tiebreak)) for h in page]
    return 200, json.dumps({"took": 1, "hits": {"hits": out}})
