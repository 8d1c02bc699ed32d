import hashlib
import re
from collections import defaultdict

from ledgerflow.llm.exact_dedup import drop_exact_copies, exact_copies

SCHEMA = "doc_id long, text string, keep_id string, row string"
ROWS = ([(i, "the very same text", "x", None) for i in range(500, 900)]  # most rows: split and joined again
        + [(7, "the  very\tsame text", "x", None), (3, "a b", "y", "r"), (2, "ab", "y", "r"), (1, "A b", "y", "r"),
           (4, None, None, None), (5, "", None, None), (6, " \n", None, None), (8, "a\u00a0b", None, None),
           (9, "long " * 30_000, None, None), (10, "long " * 30_000 + "er", None, None),
           (None, "no id", None, None), (11, "no id", None, None)])


def expected(rows):
    groups = defaultdict(list)
    for key, text, *_ in rows:
        content = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[content].append((-len(text or ""), key is None, key))
    return {(key, min(group)[2], len(group), hashlib.sha256(content.encode()).hexdigest())
            for content, group in groups.items() for *_, key in group}


def test_matches_brute_force(table):
    found = exact_copies(table(ROWS, SCHEMA)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found} == expected(ROWS)
    assert len(found) == len(ROWS)
    assert {r.doc_id for r in found if r.kept} == {r.keep_id for r in found}


def test_keeps_one_whole_row_of_each_group(table):
    rows = ROWS + [ROWS[0], ROWS[-3]]  # repeated rows
    left = drop_exact_copies(table(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "keep_id", "row"]
    assert sorted(r.doc_id for r in left.collect()) == sorted({keep for _, keep, *_ in expected(rows)})


def test_empty_table(table):
    assert exact_copies(table([], SCHEMA)).count() == 0
    assert drop_exact_copies(table([], SCHEMA)).count() == 0
