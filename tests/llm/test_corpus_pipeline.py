"""All stages over made-up documents, with faults that each of them has to find."""

import random
from collections import defaultdict

import corpus_pipeline
from ledgerflow.llm.packing import TOKEN_BUDGET

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_in_turn(spark, table, tmp_path):
    rng = random.Random(2)

    def words(n, kind="w"):
        return [f"{kind}{''.join(rng.choices('abcdefgh', k=4))}" for _ in range(n)]

    good = [words(150) for _ in range(120)]
    passage = words(70)
    good[1] = good[1][:60] + passage + good[1][60:]
    good[2] = good[2][:90] + passage + good[2][90:]
    texts = [" ".join(text) for text in good]
    texts += [texts[5].replace(" ", "  "), " ".join([*good[6][:-1], "changed"])]  # an exact and a near copy of others
    bad = [" ".join([*words(50), "awful", *words(50), "awful", *words(48)]) for _ in range(60)]
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate([*texts, *bad])]
    rows += [(1000, None, None, None, None), (1001, "", "en", "web", 0)]
    labels = [(i, 1, int(i >= len(texts))) for i in range(len(rows) - 2)]
    table(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    table(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}

    assert set(packed) == set(range(120)) - {5} | {120}  # of exact copies the longest stays
    joined = " ".join(r.text for r in packed.values())
    assert joined.count(" ".join(passage[15:-12])) == 1  # the later copy of the passage is cut, but for its ends
    whole = [i for i in packed if i not in (2, 5, 120)]
    assert all(packed[i].text == texts[i] for i in whole)
    batches = defaultdict(list)
    for r in packed.values():
        batches[r.bucket_length, r.batch].append(r)
    for (length, _), batch in batches.items():
        assert sorted(r.slot for r in batch) == list(range(len(batch))) and length * len(batch) <= TOKEN_BUDGET
        assert all(len(r.text.split()) <= length for r in batch)
