import random

import numpy as np

from ledgerflow.llm.substring_dedup import WINDOW, chunk_digests, chunk_starts, drop_repeated_passages
from ledgerflow.llm.word_hashes import WordHashes


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(count))


def test_chunks_resist_insertions():
    text = words(1, 400)
    parts = [WordHashes().of(t.split()) for t in (text, "some new words " + text)]
    first, second = (set(chunk_digests(w, chunk_starts(w)).tolist()) for w in parts)
    assert len(first - second) <= 2
    assert np.diff(chunk_starts(parts[0])).max() <= WINDOW


def test_repeated_passages_go_and_the_rest_stays(table):
    passages = [words(100 + i, 51 + i % 3) for i in range(40)]
    rows, clean = [], {}
    for i in range(200):
        before, after = words(1000 + i, 30 + i), words(5000 + i, 40)
        rows.append((i, f"{before}\n{passages[i % 40]} {after}", "r"))
        clean[i] = before, passages[i % 40], after
    found = {r.row.doc_id: r for r in drop_repeated_passages(table(rows, "doc_id long, text string, shared string"))
             .collect()}
    for i, (before, passage, after) in clean.items():
        text = found[i].clean_text
        if i < 40:
            assert text == rows[i][1] and found[i].removed_words == 0
        else:
            assert passage not in text and text.startswith(before) and text.endswith(after)


def test_odd_rows(table):
    passage = words(3, 60)
    rows = [(None, passage), (None, passage), (1, None), (2, ""), (3, "short"), (4, passage + " " + passage),
            (5, passage), (5, passage), (6, "same " * 5000)]
    found = drop_repeated_passages(table(rows, "doc_id long, text string")).collect()
    texts = sorted((str(r.row.doc_id), r.clean_text if r.clean_text is None else len(r.clean_text.split())) for r in found)
    assert len(texts) == len(rows)
    assert [n for key, n in texts if key == "None"] == [60, 60]
    assert ("1", None) in texts and ("2", 0) in texts and ("3", 1) in texts
    assert [n for key, n in texts if key == "4"][0] < 90
    assert [n for key, n in texts if key == "5"][0] < 30
    assert drop_repeated_passages(table([], "doc_id long, text string")).count() == 0
