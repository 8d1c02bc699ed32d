"""A live provider, stopped and started again. Merchants and their metadata are made up."""

import json

import pytest

from ledgerflow.operators.drain import drain
from ledgerflow.operators.enrichment import ask_directory
from ledgerflow.plans.live_enrichment import directory_provider, enrich_live
from ledgerflow.plans.store import MERCHANT_COLUMNS, LedgerStore, new_store_root


def entry(name, **more):
    return json.dumps({"merchant": name, "city": "Town", **more})


ENTRIES = {
    **{f"SHOP {i}": entry(f"SHOP {i}") for i in range(6)}, "ZLONG": entry("ZLONG", region="x" * 700), "DOWN": None,
    "TEXT": "no object", "LOST": entry("Lost"), "SHOP 6": entry("SHOP 6")}


@pytest.fixture
def seed(spark):
    names = [*ENTRIES, "UNKNOWN", None]
    return spark.createDataFrame([(n, *[None] * 8) for n in names], ", ".join(f"{c} string" for c in MERCHANT_COLUMNS))


def bag(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_no_call_is_made_twice(spark, seed, tmp_path):
    whole = LedgerStore(spark, new_store_root(spark, "live"))
    log = enrich_live(whole, directory_provider(ENTRIES), seed)
    assert {r.outcome for r in log.collect()} == {"accepted", "cut", "failed", "refused"}

    asked, answer = tmp_path / "asked", directory_provider(ENTRIES)

    class Stopped(BaseException):
        """Ends the worker, as a lost executor would."""

    def provider(names, limit):
        if len(asked.read_text().splitlines()) >= limit:
            raise Stopped
        with asked.open("a") as file:
            file.write("|".join(names) + "\n")
        return answer(names)

    asked.write_text("")
    store = LedgerStore(spark, new_store_root(spark, "live"))
    for limit in (3, 7):
        with pytest.raises(Exception, match="Stopped"):
            enrich_live(store, lambda names, limit=limit: provider(names, limit), seed)
    for _ in range(2):  # goes on to the end, and then has nothing left to ask
        again = enrich_live(store, lambda names: provider(names, 1000), seed)
        assert bag(again) == bag(log) and bag(store.merchants()) == bag(whole.merchants())
        assert len(asked.read_text().splitlines()) == log.count()


def test_same_dimension_as_recorded_replies(spark, seed):
    entries = spark.createDataFrame(list(ENTRIES.items()), "merchant string, entry string")
    drained = drain(LedgerStore(spark, new_store_root(spark, "drain")), seed, lambda names: ask_directory(names, entries))
    store = LedgerStore(spark, new_store_root(spark, "live"))
    enrich_live(store, directory_provider(ENTRIES), seed)
    assert bag(store.merchants()) == bag(drained.select(*MERCHANT_COLUMNS))
