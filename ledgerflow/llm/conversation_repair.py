"""Repairs the order of roles in conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant turns that alternate from
user to assistant. Each turn is kept, deleted or given another role, and empty turns may be inserted.

The cheapest edits are a lightest derivation, found by Knuth's generalisation of Dijkstra's algorithm.
An item says that the turns up to a place are repaired and which role came last; a deduction joins
it with an edit. It adds to the cost and appends to the list of edits, so no conclusion is lighter than
its premises, and each item is final when it leaves the agenda. Repair ends with the goal item.

Turns stream through in blocks. What all items at the end of a block agree on is settled and leaves at
once, so memory holds a block and the few turns that are still open, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby, islice
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1  # for each truncated turn that isn't deleted

#: For the role that came last: the initials that may follow.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
SOUND_PAIRS = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}

BLOCK_TURNS = 1000
# From any role one gets to any other's remaining edits for at most this much, so a dearer item is lost.
WORTH_KEEPING = 7

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


def options(role: str | None, fault: str | None, last: str) -> Iterator[tuple[str, int, str]]:
    """The edits of a turn after the role `last`: name, cost and the role that then came last."""
    yield DELETE, COST[DELETE], last
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    initial = (role or " ")[0]
    if initial in FOLLOWING[last]:
        yield KEEP, COST[KEEP] + extra, initial
    if initial != FOLLOWING[last][-1]:
        yield REROLE, COST[REROLE] + extra, FOLLOWING[last][-1]


def lightest(turns: list[tuple[str | None, str | None]], entries: list[tuple[int, str]],
             closing: bool) -> list[tuple[int, int, str, str]]:
    """The lightest items after a block of (role, fault), each (cost, entry, edits, last role).

    `entries` are the (cost, last role) of the items before it, in the order of their edits. Of equal
    costs the edits first in ASCII order are lighter. If `closing`, only the goal item is returned.
    """
    agenda = [(cost, entry, "", 0, last) for entry, (cost, last) in enumerate(entries)]
    heapify(agenda)
    final, ends = set(), []
    while agenda:
        cost, entry, edits, place, last = heappop(agenda)
        if (place, last) in final:
            continue
        final.add((place, last))
        if place == len(turns):
            if not closing:
                ends.append((cost, entry, edits, last))
                continue
            if last in COMPLETE:
                return [(cost, entry, edits, last)]
        else:
            for edit, more, then in options(*turns[place], last):
                if (place + 1, then) not in final:
                    heappush(agenda, (cost + more, entry, edits + edit, place + 1, then))
        then = FOLLOWING[last][-1]
        if (place, then) not in final:
            heappush(agenda, (cost + COST[INSERT], entry, edits + INSERT, place, then))
    return ends


def cheapest_edits(turns: Iterable[tuple], block: int = BLOCK_TURNS) -> Iterator[tuple[str, list[tuple]]]:
    """The edits of one conversation, in parts, each with the turns that it is about.

    A turn is a tuple that starts with role and fault.
    """
    turns = iter(turns)
    entries, open_edits, waiting = [(0, "")], [""], []
    closing = False
    while not closing:
        part = list(islice(turns, block))
        closing = len(part) < block
        waiting += part
        ends = lightest([turn[:2] for turn in part], entries, closing)
        bound = min(ends)[0] + WORTH_KEEPING
        # In the order of all edits so far: none of the lists before the block begins another one.
        ends = sorted((end for end in ends if end[0] <= bound), key=itemgetter(1, 2))
        entries = [(cost, last) for cost, _, _, last in ends]
        open_edits = [open_edits[entry] + edits for _, entry, edits, _ in ends]
        settled = commonprefix(open_edits)
        used = len(settled) - settled.count(INSERT)
        yield settled, waiting[:used]
        waiting = waiting[used:]
        open_edits = [edits[len(settled):] for edits in open_edits]


def repaired_turns(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Each turn (role, fault, turn, text) of one conversation, and each inserted one, after its edit.

    Gives (place, edit, fault, unsound, turn, role, text); `unsound` tells that the role as found may
    not follow the one found before.
    """
    place, last, before = 0, "", None
    for edits, part in cheapest_edits(turns):
        source = iter(part)
        for edit in edits:
            expected = FOLLOWING[last][-1]
            if edit == INSERT:
                last = expected
                yield place, edit, None, False, None, ROLES[expected], ""
            else:
                role, fault, turn, text = next(source)
                initial = (role or "")[:1]
                unsound = before is not None and before + initial not in SOUND_PAIRS
                before = initial
                if edit == REROLE:
                    role = ROLES[expected]
                if edit != DELETE:
                    last = role[0]
                yield place, edit, fault, unsound, turn, role, text
            place += 1


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*part), schema)],
                              schema=schema)


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their first `fault`, in order, whole conversations together.

    Blank: no text but white space. Duplicate: role and text of an earlier turn. Truncated: no end mark
    last. Turns with equal numbers are ordered by role and text, those without a number come first.
    """
    first = F.col("turn").asc_nulls_first()
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(first)
    fault = (F.when(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)), BLANK)
             .when(F.col("copy") > 1, DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED))
    # Both orders are sorts within the partitions of one shuffle, by conversation.
    return (turns.repartition("conv_id").withColumn("copy", F.row_number().over(copies))
            .sortWithinPartitions("conv_id", first, "role", "text", "copy")
            .select("conv_id", "role", fault.alias("fault"), "turn", "text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text; other columns are left out) with the edit that each needs.

    Gives conv_id, place (from 0), edit (K, R, D or I), fault, unsound (the role found may not follow the
    one before), turn, role and text; the role is the new one. Deleted turns are still there. Rows without
    a conv_id form one conversation. A null role is none, a null text is blank. The turns of a
    conversation come in order and from one task, which reads them as a stream.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((key, *turn) for key, found in groupby(_rows(batches), itemgetter(0))
                for turn in repaired_turns(row[1:] for row in found))
        return _batches(rows, arrow)

    kinds = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    schema = (f"conv_id {kinds['conv_id']}, place long, edit string, fault string, unsound boolean, "
              f"turn {kinds['turn']}, role string, text string")
    arrow = _arrow_schema(turns, schema)
    return with_faults(turns).mapInArrow(repair, schema)


def _arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_schema(_parse_datatype_string(schema))


def summarize_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of `conversations`: its faults, what its repair costs, and a digest.

    gaps: turn numbers missing between the first and last; blank, duplicate, truncated: turns by first
    fault; illegal: neighbours whose roles may not follow each other; cost and audit: the cheapest edits;
    repaired_sha256: of the lines `role:text` left. Conversations without turns have zeros and empty texts.
    """
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_summary(key, rows) for key, rows in groupby(_rows(batches), itemgetter(0))), arrow)

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = (f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, "
              + ", ".join(f"{name} long" for name in counts) + ", audit string, repaired_sha256 string")
    arrow = _arrow_schema(turns, schema)
    found = repair_conversations(turns).mapInArrow(summarize, schema).withColumnRenamed("conv_id", "_id")
    nothing = {**dict.fromkeys(counts, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (conversations.select("conv_id").distinct()
            .join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id").fillna(nothing))


def _summary(key, rows: Iterator[tuple]) -> tuple:
    """A conversation's row of `summarize_repairs`, from its edited turns."""
    first = last = None
    numbers = illegal = cost = 0
    faults, edits, digest, line = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), [], hashlib.sha256(), b""
    for _, _, edit, fault, unsound, turn, role, text in rows:
        edits.append(edit)
        cost += COST[edit]
        illegal += unsound
        if fault:
            faults[fault] += 1
        if turn is not None and turn != last:  # turns come in order
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        if edit != DELETE:
            cost += TRUNCATED_COST if fault == TRUNCATED else 0
            digest.update(line + f"{role}:{text}".encode())
            line = b"\n"
    gaps = last - first + 1 - numbers if numbers else 0
    return key, gaps, *faults.values(), illegal, cost, "".join(edits), digest.hexdigest()
