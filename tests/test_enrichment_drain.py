"""Enrichment rounds, against a version that asks for one batch after the other."""

import json
import os

import pyarrow.parquet as pq
import pytest

from ledgerflow.plans import jobs

FIELDS = {"city": "city", "region": "region", "country": "country", "phone_number": "phone_number",
          "url": "URL", "gpt_category": "gpt_category"}


def _reply(names, entries):
    known = [entries[n] for n in names if n in entries]
    return None if None in known else ("[" + ", ".join(known) + "]")[:640]


def _items(names, entries):
    """The objects that a batch of names gets, dropping the last name while the reply is cut off."""
    while names:
        reply = _reply(names, entries)
        if reply is None:
            return []
        if reply.endswith("]"):
            try:
                items = json.loads(reply)
            except ValueError:
                return []
            return items if all(isinstance(i, dict) for i in items) else []
        names = names[:-1]
    return []


def _drained(seed, entries):
    rows = [dict(r, enriched_round=None) for r in seed]
    number = 0
    while True:
        number += 1
        waiting = [r for r in rows if r["merchant_id"] is not None
                   and r["city"] is None and r["region"] is None and r["country"] is None]
        names = sorted(r["merchant_id"] for r in waiting)
        updates = {}
        for i in range(0, len(names), 3):
            for item in _items(names[i:i + 3], entries):
                updates[(item.get("merchant") or "").strip()] = item
        for r in rows:
            if r["merchant_id"] in updates:
                item = updates[r["merchant_id"]]
                r.update({c: (item.get(key) or "").strip() for c, key in FIELDS.items()})
        filled = [r for r in waiting if r["city"] is not None]
        for r in filled:
            r["enriched_round"] = number
        if not filled:
            return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drain_equals_sequential_rounds(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    entries = {r["merchant"]: r["entry"] for r in pq.read_table(f"{d}/provider_entry.parquet").to_pylist()}
    want = _drained(pq.read_table(f"{d}/merchant_seed.parquet").to_pylist(), entries)
    got = [r.asDict() for r in jobs.merchant_enrichment_drain(spark, d).collect()]
    assert max(r["enriched_round"] or 0 for r in want) > 1

    def ordered(rows):
        return sorted((sorted(r.items()) for r in rows), key=repr)

    assert ordered(got) == ordered(want)
