import hashlib
import os
import random

import pytest
import tiktoken

from ledgerflow.llm.byte_bpe import ByteBpe, encode_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ByteBpe(ranks).ranks, special_tokens={})


def test_same_ids_as_the_public_library(ranks, reference):
    rng = random.Random(2)
    signs = [chr(c) for c in (*range(0x3100), *range(0x1F300, 0x1F650))]
    texts = ["".join(rng.choice(signs if rng.random() < 0.4 else " \n\t'sabe1\x1c\x85\u3000") for _ in range(n % 30))
             for n in range(3000)] + ["", "ab" * 3000, "we'll  see\n \n it's <|endoftext|> ", "\u00e9t\u00e9 " * 500]
    bpe = ByteBpe(ranks)
    found = bpe.encode(texts)
    assert found == [reference.encode_ordinary(t) for t in texts]
    assert [bpe.decode(ids).decode() for ids in found] == texts


def test_documents(table, ranks, reference):
    rows = [(1, "Some text, twice."), (1, "Some text, twice."), (None, None), (3, "")]
    found = encode_documents(table([(*r, 0) for r in rows], "doc_id long, text string, ids int"), ranks).collect()
    for (key, text), row in zip(rows, found):
        ids = reference.encode_ordinary(text or "")
        assert (row.doc_id, row.n_tokens, row.ids) == (key, len(ids), ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_documents(table([], "doc_id long, text string"), ranks).count() == 0
