"""Merchant metadata enrichment through an external provider.

The provider takes a batch of merchant names and answers with text that should be a JSON array
of objects (merchant, city, region, country, phone_number, URL, gpt_category). Replies are kept
as a log (batch_id, attempt, merchants, reply); which reply of a batch counts is decided on that
log with grouped window functions, and replies are parsed by Spark's JSON reader. Calling a live
provider is the only Python step, done per partition with `mapInPandas`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

REPLY_FIELDS = ("merchant", "city", "region", "country", "phone_number", "URL", "gpt_category")
REPLY_SCHEMA = "array<struct<" + ", ".join(f"`{k}`: string" for k in REPLY_FIELDS) + ">>"
# Strict JSON: double-quoted strings only.
JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
DEFAULT_RETRIES = 3

# Reference SQL (DuckDB dialect) over `enrichment_reply`: one row per object of each reply
# that is a bracketed JSON array of objects, values trimmed, missing keys and nulls as ''.
PARSE_ENRICHMENT_JSON_SQL = r"""
WITH arrays AS (
    SELECT batch_id, attempt, reply FROM enrichment_reply
    WHERE starts_with(reply, '[') AND ends_with(reply, ']') AND json_valid(reply)
      AND json_type(reply) = 'ARRAY'),
items AS (
    SELECT batch_id, attempt, i AS pos, json_extract(reply, '$[' || i || ']') AS item
    FROM arrays, range(json_array_length(reply)::BIGINT) t(i)),
whole AS (
    SELECT batch_id, attempt FROM items GROUP BY batch_id, attempt
    HAVING bool_and(json_type(item) = 'OBJECT'))
SELECT batch_id, attempt, CAST(pos AS INTEGER) AS pos,
       regexp_replace(coalesce(json_extract_string(item, '$."merchant"'), ''), '^\s+|\s+$', '', 'g') AS merchant_id,
       regexp_replace(coalesce(json_extract_string(item, '$."city"'), ''), '^\s+|\s+$', '', 'g') AS city,
       regexp_replace(coalesce(json_extract_string(item, '$."region"'), ''), '^\s+|\s+$', '', 'g') AS region,
       regexp_replace(coalesce(json_extract_string(item, '$."country"'), ''), '^\s+|\s+$', '', 'g') AS country,
       regexp_replace(coalesce(json_extract_string(item, '$."phone_number"'), ''), '^\s+|\s+$', '', 'g') AS phone_number,
       regexp_replace(coalesce(json_extract_string(item, '$."URL"'), ''), '^\s+|\s+$', '', 'g') AS url,
       regexp_replace(coalesce(json_extract_string(item, '$."gpt_category"'), ''), '^\s+|\s+$', '', 'g') AS gpt_category
FROM items JOIN whole USING (batch_id, attempt)
"""

REPLY_LOG_SCHEMA = ("batch_id bigint, attempt int, merchants array<string>, reply string, "
                    "received_at timestamp")


def bracketed(reply: Column) -> Column:
    """The reply, untrimmed, starts with '[' and ends with ']'."""
    return reply.startswith("[") & reply.endswith("]")


def parsed_reply(reply: Column) -> Column:
    """The reply as array<struct>, NULL unless it is one JSON array whose elements are all objects."""
    # Inside an outer array, text that follows the reply's own array is an error or a second element.
    whole = F.from_json(F.concat(F.lit("["), reply, F.lit("]")), f"array<{REPLY_SCHEMA}>", JSON_OPTIONS)
    items = F.get(whole, 0)
    return F.when(bracketed(reply) & (F.size(whole) == 1)
                  & F.forall(items, lambda item: item.isNotNull()), items)


def _field(item: Column, key: str) -> Column:
    value = F.coalesce(item[key], F.lit(""))
    return F.regexp_replace(value, r"(?U)^\s+|\s+$", "")


def parse_enrichment_json(replies: DataFrame) -> DataFrame:
    """One row per object of each acceptable reply, with trimmed values ('' when missing).

    Keys are case-sensitive; 'merchant' becomes merchant_id and 'URL' becomes url.
    """
    parsed = replies.select("batch_id", "attempt", parsed_reply(F.col("reply")).alias("items"))
    return (parsed.where(F.col("items").isNotNull())
            .select("batch_id", "attempt", F.posexplode("items").alias("pos", "item"))
            .select("batch_id", "attempt", F.col("pos").cast("int").alias("pos"),
                    _field(F.col("item"), "merchant").alias("merchant_id"),
                    _field(F.col("item"), "city").alias("city"),
                    _field(F.col("item"), "region").alias("region"),
                    _field(F.col("item"), "country").alias("country"),
                    _field(F.col("item"), "phone_number").alias("phone_number"),
                    _field(F.col("item"), "URL").alias("url"),
                    _field(F.col("item"), "gpt_category").alias("gpt_category")))


def accepted_attempts(replies: DataFrame, retry_limit: int = DEFAULT_RETRIES) -> DataFrame:
    """Per batch, the attempt whose reply is used, if any: (batch_id, attempt).

    Walking a batch's attempts in order: a NULL reply or one that is not a JSON array of objects
    uses up one of `retry_limit` retries; a reply that is not bracketed (cut off) drops the
    last name and retries without using one. The first acceptable reply is used unless the
    retries ran out or the batch became empty before it. Batches are small groups of attempts.
    """
    kind = (F.when(F.col("reply").isNull(), F.lit("error"))
            .when(~bracketed(F.col("reply")), F.lit("cut"))
            .when(parsed_reply(F.col("reply")).isNull(), F.lit("error"))
            .otherwise(F.lit("ok")))
    before = (Window.partitionBy("batch_id").orderBy("attempt")
              .rowsBetween(Window.unboundedPreceding, -1))
    walked = (replies.select("batch_id", "attempt", F.size("merchants").alias("n_names"),
                             kind.alias("kind"))
              .withColumn("errors_before",
                          F.coalesce(F.sum((F.col("kind") == "error").cast("int")).over(before),
                                     F.lit(0)))
              .withColumn("cuts_before",
                          F.coalesce(F.sum((F.col("kind") == "cut").cast("int")).over(before),
                                     F.lit(0)))
              .withColumn("first_names",
                          F.first("n_names").over(Window.partitionBy("batch_id")
                                                  .orderBy("attempt"))))
    first_ok = (walked.where(F.col("kind") == "ok")
                .groupBy("batch_id")
                .agg(F.min_by(F.struct("attempt", "errors_before", "cuts_before", "first_names"),
                              F.col("attempt")).alias("a")))
    usable = ((F.col("a.errors_before") < retry_limit)
              & (F.col("a.cuts_before") < F.col("a.first_names")))
    return first_ok.where(usable).select("batch_id", F.col("a.attempt").alias("attempt"))


def enrich_merchants(replies: DataFrame, retry_limit: int = DEFAULT_RETRIES) -> DataFrame:
    """Metadata rows from each batch's accepted reply; batches without one give no rows."""
    chosen = accepted_attempts(replies, retry_limit)
    used = replies.join(chosen, ["batch_id", "attempt"], "left_semi")
    return parse_enrichment_json(used)


Provider = Callable[[list[str]], "str | None"]


def call_provider(pending: DataFrame, provider: Provider, batch_size: int = 3,
                  retry_limit: int = DEFAULT_RETRIES) -> DataFrame:
    """Sends pending merchant names to a live provider in batches and logs every attempt.

    Each partition batches its own names, so no global ordering or single task is needed.
    Per batch: exceptions and unparseable replies use up a retry; a cut-off reply drops the
    last name and tries again. Returns the reply log, ready for `enrich_merchants`.
    """
    import json

    def run(frames):
        for frame in frames:
            names = frame["merchant_id"].tolist()
            out = []
            for start in range(0, len(names), batch_size):
                batch = names[start:start + batch_size]
                batch_id = int(hashlib.sha256("\n".join(batch).encode()).hexdigest()[:15], 16)
                retries, attempt = retry_limit, 0
                while retries > 0 and batch:
                    attempt += 1
                    try:
                        reply = provider(list(batch))
                    except Exception:
                        reply = None
                    out.append((batch_id, attempt, list(batch), reply, pd.Timestamp.utcnow()))
                    if reply is None:
                        retries -= 1
                    elif not (reply.startswith("[") and reply.endswith("]")):
                        batch = batch[:-1]
                    else:
                        try:
                            items = json.loads(reply)
                            ok = isinstance(items, list) and all(isinstance(i, dict) for i in items)
                        except ValueError:
                            ok = False
                        if ok:
                            break
                        retries -= 1
            yield pd.DataFrame(out, columns=["batch_id", "attempt", "merchants", "reply",
                                             "received_at"])

    names = pending.select("merchant_id").where(F.col("merchant_id").isNotNull())
    return names.mapInPandas(run, REPLY_LOG_SCHEMA)


def ask_directory(names: DataFrame, entries: DataFrame, batch_size: int = 3,
                  reply_limit: int = 640) -> DataFrame:
    """The reply log of a provider that answers from a directory of merchants' entries.

    `names` has merchant_id and place, counted from 0 in the order in which to ask. A reply holds the
    entries of the batch's names, as one JSON array cut after `reply_limit` characters. An entry that
    is NULL makes the call fail. The log holds each batch once for every number of names it may
    shrink to, so `accepted_attempts` can pick the one that a caller would have reached.
    """
    known = entries.select(F.col("merchant").alias("merchant_id"), "entry", F.lit(True).alias("found"))
    batches = (names.join(known, "merchant_id", "left")
               .groupBy(F.floor(F.col("place") / batch_size).alias("batch_id"))
               .agg(F.array_sort(F.collect_list(F.struct("place", "merchant_id", "found", "entry")))
                    .alias("batch")))
    attempts = batches.select("batch_id", "batch", F.explode(
        F.sequence(F.lit(1), F.size("batch"))).alias("attempt"))
    asked = attempts.withColumn(
        "asked", F.slice("batch", F.lit(1), F.size("batch") - F.col("attempt") + 1))
    found = F.filter("asked", lambda name: name["found"])
    text = F.concat(F.lit("["), F.array_join(F.transform(found, lambda name: name["entry"]), ", "),
                    F.lit("]"))
    fails = F.exists(found, lambda name: name["entry"].isNull())
    return asked.select("batch_id", "attempt", F.col("asked.merchant_id").alias("merchants"),
                        F.when(~fails, F.substring(text, 1, reply_limit)).alias("reply"),
                        F.current_timestamp().alias("received_at"))
