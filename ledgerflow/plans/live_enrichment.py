"""Enrichment by a live provider that is never asked the same twice.

    pending names -> table `names` -> batches ask the provider, each answer kept in a file of its own
                  -> table `calls` -> accepted metadata -> new dimension version -> next round

A task writes each answer before it goes on. If it runs again, after a lost executor or a restart of
the job, it finds the answer and doesn't ask. A round's names are written before its first call, so a
restart deals out the same batches, and applying a round's metadata again changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.drain import pending_in_order
from ledgerflow.operators.enrichment import parse_enrichment_json, parsed_reply
from ledgerflow.operators.merchants import apply_merchant_metadata
from ledgerflow.plans.store import LedgerStore
from ledgerflow.sources.dropzone import file_system

Provider = Callable[[list[str]], "str | None"]

CALLS = "batch long, attempt int, merchants array<string>, reply string"


def directory_provider(entries: dict[str, str | None], reply_limit: int = 640) -> Provider:
    """A provider that answers from known texts by merchant, for trials without a live one.

    Unknown names are left out, a text that is None makes the call fail, and long replies are cut off.
    """
    def answer(names: list[str]) -> str | None:
        known = [entries[name] for name in names if name in entries]
        return None if None in known else f"[{', '.join(known)}]"[:reply_limit]

    return answer


def asked_once(files: fs.FileSystem, path: str, provider: Provider, names: list[str]) -> str | None:
    """The provider's answer, from the file `path` if it was asked before. An error counts as no answer."""
    if files.get_file_info(path).type == fs.FileType.File:
        with files.open_input_stream(path) as file:
            return json.loads(file.read())["reply"]
    try:
        reply = provider(names)
    except Exception:  # whatever went wrong at the provider, the names stay pending
        reply = None
    part = f"{path}.{uuid.uuid4().hex}"
    with files.open_output_stream(part) as file:
        file.write(json.dumps({"merchants": names, "reply": reply}).encode())
    files.move(part, path)
    return reply


def ask_batches(batches: DataFrame, provider: Provider, folder: str) -> DataFrame:
    """Asks about each batch (batch, merchants), again without the last name while replies are cut off.

    Gives one row a call: batch, attempt, merchants, reply. Answers are kept in `folder`.
    """
    def ask(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = file_system(folder)
        files.create_dir(path)
        for part in parts:
            calls = []
            for batch, merchants in zip(part["batch"], part["merchants"]):
                names, reply = list(merchants), "cut"
                for attempt in range(1, len(names) + 1):
                    reply = asked_once(files, f"{path}/{batch}-{attempt}.json", provider, names)
                    calls.append((batch, attempt, names, reply))
                    if reply is None or reply.endswith("]"):
                        break
                    names = names[:-1]
            yield pd.DataFrame(calls, columns=["batch", "attempt", "merchants", "reply"])

    return batches.mapInPandas(ask, CALLS)


def enrich_live(store: LedgerStore, provider: Provider, seed: DataFrame | None = None, job: str = "live",
                batch_size: int = 3) -> DataFrame:
    """Asks about all pending merchants, round by round, until a round fills none; returns the call log.

    Outcomes are failed (no answer), cut (off), refused (no list of objects) and accepted. A job of the same
    name goes on where it stopped; once it has ended, it gives the same log. Take a new name to ask about
    merchants that came since. Two copies of a task that run at the same time may both ask.
    """
    if store.merchants() is None:
        store.commit_merchants(seed)
    base = f"enrichment/{job}"
    number = store.last_part(f"{base}/names", "round") or 1
    while True:
        names = store.write_once(lambda: pending_in_order(store, store.merchants()), f"{base}/names/round={number}")
        batches = (names.groupBy((F.floor(F.col("place") / batch_size) + 1).alias("batch"))
                   .agg(F.array_sort(F.collect_list(F.struct("place", "merchant_id"))).alias("names"))
                   .select("batch", F.col("names.merchant_id").alias("merchants")).repartition("batch"))
        answers = ask_batches(batches, provider, store.path(f"{base}/answers/round={number}"))
        outcome = (F.when(F.col("reply").isNull(), "failed").when(~F.col("reply").endswith("]"), "cut")
                   .when(parsed_reply(F.col("reply")).isNull(), "refused").otherwise("accepted"))
        calls = store.write_once(lambda: answers.withColumn("outcome", outcome), f"{base}/calls/round={number}")
        updates = parse_enrichment_json(calls.where("outcome = 'accepted'").withColumnRenamed("batch", "batch_id"))
        store.commit_merchants(apply_merchant_metadata(store.merchants(), updates))
        if names.join(updates, "merchant_id", "left_semi").isEmpty():
            log = store.spark.read.schema(f"round int, {CALLS}, outcome string").parquet(store.path(f"{base}/calls"))
            return log.select("round", "batch", "attempt", "merchants", "reply", "outcome")
        number += 1
