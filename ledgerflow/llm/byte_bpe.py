"""Byte-level BPE encoding and decoding with a vocabulary of merge ranks.

A text is split by the vocabulary's pattern, and each match is encoded on its own. Within a match
a segment tree over its byte positions holds, for every live token, the rank of the pair that it
forms with its right neighbour. The root is the leftmost pair of lowest rank; merging it updates
the leaves of the merged token, the absorbed one and the left neighbour, each in logarithmic time,
so a match of n bytes takes O(n log n) even if it is megabytes of letters without a break. The
trees of many matches are rows of one array and take their merges side by side.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

#: The pattern that goes with the public 50k rank files: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
                 .replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                 .replace(r"\S", r"\P{White_Space}"))
NO_PAIR = np.int64(1) << 62
KNOWN_WORDS = 800_000
TREE_CELLS = 1 << 21
TEXTS_AT_ONCE = 200


class ByteBpe:
    """Encodes texts to token ids and ids back to bytes; `rank_file` is the file's content."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.names = {rank: str(rank) for rank in self.tokens}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, tuple[int, ...]] = {}
        self.open_words: set[str] = set()
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # Every way to put a token together from two others, by the pair of their ids.
        self.size = max(self.tokens) + 1
        made = sorted((ranks[t[:i]] * self.size + ranks[t[i:]], rank) for t, rank in ranks.items()
                      for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip(*made))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text.

        A single space between two words always starts a match, so words can be encoded alone and
        remembered. Where other white space touches a space, matches depend on what lies around
        them; such a text is split as a whole.
        """
        known, parts = self.known, []
        for text in texts:
            first, *rest = text.split(" ")
            parts.append([first, *map(" ".__add__, rest)])
        new = set().union(*parts).difference(known)
        self.open_words.update(w for w in new if w[-1:].isspace() or w[0:1] == " " and w[1:2].isspace())
        whole = [i for i, words in enumerate(parts) if not self.open_words.isdisjoint(words)]
        for i in whole:
            parts[i] = [texts[i]]
            new.add(texts[i])
        matches = {word: self.split(word) for word in new}
        ids_of = self._encode_matches(set(chain.from_iterable(matches.values())))
        for word, found in matches.items():
            known[word] = tuple(chain.from_iterable(map(ids_of.__getitem__, found)))
        ids = [list(chain.from_iterable(map(known.__getitem__, words))) for words in parts]
        for i in whole:
            known.pop(texts[i], None)
        if len(known) > KNOWN_WORDS:
            known.clear()
            self.open_words.clear()
        return ids

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def _encode_matches(self, matches: Iterable[str]) -> dict[str, list[int]]:
        ids, by_height = {}, {}
        for match in matches:
            piece = match.encode()
            whole = self.ranks.get(piece)
            if whole is None:
                by_height.setdefault((len(piece) - 1).bit_length(), []).append((match, piece))
            else:
                ids[match] = [whole]
        for height, group in by_height.items():
            step = max(1, TREE_CELLS >> height)
            for i in range(0, len(group), step):
                names, pieces = zip(*group[i:i + step])
                ids.update(zip(names, self._merge(pieces, height)))
        return ids

    def _pair_keys(self, left, right, position, height: int):
        """rank << height | position of the pairs that two arrays of ids form, or NO_PAIR."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        there = (self.pairs[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(there, self.merged[at] << height | position, NO_PAIR)

    def _merge(self, pieces: tuple[bytes, ...], height: int) -> list[list[int]]:
        """Merges each piece, of up to 2 ** height bytes, until no pair is left."""
        leaves, count = 1 << height, len(pieces)
        text = np.frombuffer(b"".join(p.ljust(leaves, b"\0") for p in pieces), np.uint8)
        lengths = np.array([len(p) for p in pieces])[:, None]
        places = np.arange(leaves + 1)
        # Ids by position, -1 for none; one more column, so that the last token has a neighbour.
        ids = np.full((count, leaves + 1), -1, np.int64)
        ids[:, :-1] = self.bytes[text].reshape(count, leaves)
        ids[places >= lengths] = -1
        after = np.tile(np.minimum(places + 1, leaves), (count, 1))
        before = np.tile(places - 1, (count, 1))
        # Of two nodes the smaller key has the lower rank, and of equal ranks the left position.
        tree = np.full((count, 2 * leaves), NO_PAIR)
        tree[:, leaves:] = self._pair_keys(ids[:, :-1], ids[:, 1:], places[:-1], height)
        for level in range(height - 1, -1, -1):
            below = tree[:, 2 << level:4 << level]
            tree[:, 1 << level:2 << level] = np.minimum(below[:, ::2], below[:, 1::2])
        rows = np.arange(count)
        while len(rows := rows[tree[rows, 1] != NO_PAIR]):
            best = tree[rows, 1]
            left = best & (leaves - 1)
            absorbed = after[rows, left]
            right = after[rows, absorbed]
            ids[rows, left], ids[rows, absorbed] = best >> height, -1
            after[rows, left], before[rows, right] = right, left
            tree[rows, leaves + absorbed] = NO_PAIR
            tree[rows, leaves + left] = self._pair_keys(ids[rows, left], ids[rows, right], left, height)
            has = before[rows, left] >= 0
            row, prior = rows[has], before[rows, left][has]
            tree[row, leaves + prior] = self._pair_keys(ids[row, prior], ids[row, left[has]], prior, height)
            touched = np.concatenate([rows, rows, row])
            node = leaves + np.concatenate([absorbed, left, prior])
            for _ in range(height):
                node = node >> 1
                tree[touched, node] = np.minimum(tree[touched, 2 * node], tree[touched, 2 * node + 1])
        live = ids >= 0
        flat, ends = ids[live].tolist(), np.cumsum(live.sum(1)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def _shared(rank_file: bytes, pattern: str) -> ByteBpe:
    """One encoder per Python worker, so that its tasks share the pieces known so far."""
    return ByteBpe(rank_file, pattern)


def encode_documents(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id",
                     text_col: str = "text", pattern: str = SPLIT_PATTERN,
                     with_ids: bool = True) -> DataFrame:
    """Per row of `docs`: its id, n_tokens, digests of the ids and the decoded bytes, and `ids`.

    Whole texts are encoded; a null text counts as empty and has no tokens. Rows are independent,
    so repeated rows give repeated results and null ids stay null. `ids_sha256` is taken over the
    decimal ids joined by commas, `decoded_sha256` over the bytes that the ids decode to.
    Without `with_ids` the column `ids` is left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)  # one vocabulary, under a few MB

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _shared(shared.value, pattern)
        for batch in batches:
            rows = []
            texts = batch["text"].fillna("").tolist()
            encoded = (ids for i in range(0, len(texts), TEXTS_AT_ONCE)
                       for ids in bpe.encode(texts[i:i + TEXTS_AT_ONCE]))
            for key, ids in zip(batch["id"], encoded):
                joined = ",".join(map(bpe.names.__getitem__, ids)).encode()
                rows.append((key, len(ids), hashlib.sha256(joined).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest(), ids)[:4 + with_ids])
            yield pd.DataFrame(rows, columns=columns).astype({"id": object})

    columns = ["id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][:4 + with_ids]
    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, n_tokens long, "
              "ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
    return (docs.selectExpr(f"`{id_col}` id", f"`{text_col}` text").mapInPandas(encode, schema)
            .withColumnRenamed("id", id_col))
