"""Secrets in texts: fixed patterns, and a conditional random field for what these miss.

The patterns find assignments to names like `password`, access key ids and long hexadecimal numbers.
The field looks at every word of eight characters or more; shorter ones are too short for a secret.
Such a word is cut into runs of letters and digits, and single signs. Each gets the tag begin, inside or
outside, by its shape, the words around it and the kind of file, and so that the tags of the whole word
fit best together (Viterbi). Most words have shapes that no surroundings can make a secret. That is
worked out once for each shape.

The field is trained on made-up lines: sentences, settings and logs, with random secrets or with
harmless things, both with and without digits.
"""

from __future__ import annotations

import base64
import random
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 8
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "tagged")

LONG_WORD = re.compile(r"\S{%d,}" % MIN_LENGTH)
TOKEN = re.compile(r"[^\W_]+|\S")
WORD = re.compile(r"[^\W\d_]+")
TURN = re.compile(r"[0-9][^0-9]|[a-z][A-Z]")  # from digits to letters, or from small letters to capitals
OUTSIDE, BEGIN, INSIDE = range(3)
NEVER = -1e9
SLOTS = 1 << 14  # weights that features share by their hash: the first half for shapes, the other for what is around
TRAINING_LINES = 1600

#: Lines for training; {} stands for a secret in the first list and for something harmless in the second.
SECRET_LINES = (
    "export SERVICE_TOKEN={}", "client_secret: {}", "Authorization: Bearer {}", "the new password is {}",
    "Your login code for the router is {} and must not be shared.", 'credentials = ("admin", "{}")',
    "curl -H 'X-Auth: {}' https://service.example/v2/items", "mysql://root:{}@db.example:3306/shop",
    "private_key={}", "set the api key to {} before you start", "access_key {}", '"auth": "{}",', "pwd={}",
    "signature={}&expires=3600", "Le mot de passe est {}", "Das Kennwort lautet {}", "la clave es {}", "secret {}",
    "{}")
SAFE_LINES = (
    "Call us at {} before noon.", "released on {} in all regions", "version={}", "order {} was shipped", "from {} to",
    "see {} for details", "write to {} with questions", "the server {} is down", "id: {},", "price = {}", "({})",
    'timestamp: "{}",', "Rufen Sie {} an.", "le {} au soir", "el número {} de la calle", "{}", "size={}&page=2",
    "chapter {} explains it", "build {} passed", "*** {} ***", "the password is {}", "this token was {} yesterday",
    "a secret {} of the town", "the key to {} is patience", "{}: 12", "import {}", "Das ist {} und gut.", "c'est {} ici")

SYLLABLES = ("the an tion er ing re ver lich keit ein sch en heit zu ment eux que eau ción ado mente los con pro per ble "
             "ous al is or ti de na ra ter ung st au be ge ñ é ö str th ly ed").split()


def _pick(rng: random.Random, letters: str, low: int, high: int) -> str:
    return "".join(rng.choices(letters, k=rng.randint(low, high)))


def _made_up(rng: random.Random, secret: bool) -> str:
    """A random secret, or something harmless with digits."""
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    mixed = lower + lower.upper() + digits
    if secret:
        made = rng.choice((
            lambda: _pick(rng, "0123456789abcdef", 16, 64),
            lambda: _pick(rng, mixed, 16, 48),
            lambda: base64.b64encode(rng.randbytes(rng.randint(12, 40))).decode(),
            lambda: f"{_pick(rng, lower, 2, 4)}_{_pick(rng, lower, 3, 5)}_{_pick(rng, mixed, 20, 36)}",
            lambda: ".".join(_pick(rng, mixed + "-_", 16, 40) for _ in range(3)),
            lambda: "-".join(_pick(rng, "0123456789abcdef", n, n) for n in (8, 4, 4, 4, 12)),
            lambda: _pick(rng, mixed + "!#%&*?$", 10, 16),
            lambda: _pick(rng, lower + lower.upper(), 14, 40),
            lambda: _pick(rng, lower + lower.upper() + "!#%&*?$", 12, 20)))()
        return made
    name, number = _pick(rng, lower, 4, 9), lambda low, high: _pick(rng, digits, low, high)
    if rng.random() < 0.5:
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(4)]
        return rng.choice((
            lambda: " ".join(words), lambda: " ".join(words).title(), lambda: f"{words[0]}, {words[1]}. {words[2]}",
            lambda: words[0].upper(), lambda: "-".join(words[:3]), lambda: "_".join(words[:3]),
            lambda: "_".join(words[:2]).upper(), lambda: words[0] + words[1].title() + words[2].title(),
            lambda: f"https://{words[0]}.example/{words[1]}/{words[2]}.html", lambda: f"{words[0]}@{words[1]}.example",
            lambda: f"{words[0]}.{words[1]}({words[2]})", lambda: f'<{words[0]} {words[1]}="{words[2]}">',
            lambda: f"{words[0]}.{words[1]}{words[2].title()}{words[3].title()}({words[0]}{words[3].title()})",
            *[lambda: rng.choice((words[0], words[0].title())) + rng.choice("-=#*%$&.!?") * rng.randint(1, 5)] * 4,
            *[lambda: rng.choice("-=#*_.") * rng.randint(8, 24)] * 2))()
    return rng.choice((
        lambda: f"+{number(2, 2)} {number(3, 3)} {number(6, 7)}", lambda: f"{number(3, 3)}-{number(4, 4)}",
        lambda: f"{number(3, 3)}-{number(3, 3)}-{number(4, 4)}", lambda: ".".join(number(1, 3) for _ in range(4)),
        lambda: f"20{number(2, 2)}-0{number(1, 1)}-1{number(1, 1)}T0{number(1, 1)}:{number(2, 2)}:{number(2, 2)}Z",
        lambda: f"20{number(2, 2)}-0{number(1, 1)}-1{number(1, 1)}", lambda: f"{name}-{number(1, 2)}.{number(1, 2)}.{number(1, 2)}",
        lambda: f"https://{name}.example/{_pick(rng, lower, 3, 9)}/{number(1, 6)}", lambda: number(8, 20),
        lambda: f"{name}.{number(1, 3)}@{_pick(rng, lower, 3, 8)}.example", lambda: f"{name}{number(1, 4)}",
        lambda: f"{name.upper()}-{number(4, 6)}", lambda: f"{number(1, 3)},{number(3, 3)}.{number(2, 2)}",
        lambda: f"{name}_{_pick(rng, lower, 4, 9)}_{number(1, 3)}.txt", lambda: f"{number(1, 3)}{name}"))()


def labelled_lines(count: int = TRAINING_LINES, seed: int = 0) -> list[tuple[str, int, int]]:
    """Made-up lines, each with the start and end of its secret (0, 0 if it has none)."""
    rng, lines = random.Random(seed), []
    for i in range(count):
        value = _made_up(rng, i % 2 == 0)
        before, after = rng.choice(SECRET_LINES if i % 2 == 0 else SAFE_LINES).split("{}")
        lines.append((before + value + after, *((len(before), len(before) + len(value)) if i % 2 == 0 else (0, 0))))
    return lines


@lru_cache(1 << 16)
def token_shape(token: str) -> tuple[str, str, int]:
    """What a token is made of: a sign as it is, or the kinds of characters and how many; its share of
    vowels and number of letters; how often the kind of characters turns."""
    if not token[0].isalnum():
        return token, "00", 0
    low = token.lower()
    letters = len(token) if token.isalpha() else sum(map(str.isalpha, token))
    vowels = sum(map(low.count, "aeiouy")) * 5 // (letters or 1)
    case = ("" if not letters else "a" if token.islower() else "c" if low == token.upper() else
            "A" if token.isupper() else "Aa" if token.istitle() else "aA")
    turns = 0 if token.isalpha() and case != "aA" else min(len(TURN.findall(token)), 4)
    return f"{case}{'9' if letters < len(token) else ''}{len(token).bit_length()}", f"{vowels}{letters.bit_length()}", turns


@lru_cache(1 << 14)
def shape_features(shapes: tuple[tuple[str, str, int], ...], size: int) -> list[list[int]]:
    """The hashed features that each token of a word has by the shapes of the word's tokens alone."""
    kinds = ["", *(kind for kind, _, _ in shapes), ""]
    return [[crc32(f.encode()) % (SLOTS // 2) for f in (
        "all", f"k{own}", f"p{kinds[i]}", f"n{kinds[i + 2]}", f"v{letters}", f"t{turns}{own}", f"l{size}{own}", f"s{size}",
        f"pk{kinds[i]} {own}", f"nk{own} {kinds[i + 2]}")] for i, (own, letters, turns) in enumerate(shapes)]


def file_kind(text: str) -> str:
    """Whether a text looks like code or settings, by its share of signs that prose lacks."""
    signs = sum(map(text.count, "={};"))
    return f"{min(signs * 400 // (len(text) + 400), 9).bit_length()}"


def candidate_words(text: str, tagger: Tagger | None = None) -> Iterator[tuple[list[re.Match], list[list[int]]]]:
    """Each word that can be a secret: its tokens, and the hashed features of each.

    With a `tagger`, without the words that it finds to be none whatever is around them.
    """
    kind_of_file = None
    for found in LONG_WORD.finditer(text):
        shapes = tuple(map(token_shape, TOKEN.findall(found.group())))
        start, end = found.span()
        size = (end - start).bit_length()
        if tagger and not tagger.may_be_secret(shapes, size):
            continue
        kind_of_file = kind_of_file or file_kind(text)
        earlier = ["", "", *WORD.findall(text[max(0, start - 40):start].lower())][-2:]
        later = WORD.search(text, end, end + 20)
        after = later.group().lower() if later else ""
        tokens, features = list(TOKEN.finditer(text, start, end)), []
        for token, (own, _, _), shape in zip(tokens, shapes, shape_features(shapes, size)):
            features.append(shape + [SLOTS // 2 + i * (SLOTS // 8) + crc32(f.encode()) % (SLOTS // 8) for i, f in enumerate(
                (earlier[-1], earlier[-2], after, f"{kind_of_file}{own}"))])
            if token.group().isalpha():
                earlier.append(token.group().lower())
        yield tokens, features


class Tagger:
    """Weights of the features for each tag, and of neighbouring tags."""

    def __init__(self, weights: np.ndarray, links: np.ndarray):
        self.weights, self.links = weights, links.tolist()
        around = weights[SLOTS // 2:].reshape(4, SLOTS // 8, 3)
        #: The most that the four features of a token's surroundings can speak for a tag against outside.
        self.most = (around - around[..., :1]).max(1).sum(0)
        self.may_be_secret = lru_cache(1 << 16)(self._may_be_secret)

    def __reduce__(self):
        return Tagger, (self.weights, np.array(self.links))

    def _may_be_secret(self, shapes: tuple[tuple[str, str, int], ...], size: int) -> bool:
        """Whether a word with tokens of these shapes can be tagged in any surroundings."""
        return any(best_tags((self.weights[shape_features(shapes, size)].sum(1) + self.most).tolist(), self.links))


def sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


def fit_tagger(lines: list[tuple[str, int, int]], rounds: int = 80, penalty: float = 1e-3) -> Tagger:
    """The tagger under which the lines' tags are most likely."""
    words, tags = [], []
    for text, start, end in lines:
        for tokens, features in candidate_words(text):
            inside = [start <= t.start() < end for t in tokens]
            tags.append([BEGIN if now and not before else INSIDE if now else OUTSIDE
                         for before, now in zip([False, *inside], inside)])
            words.append(features)
    count, steps = len(words), max(map(len, words))
    there = np.array([[i < len(w) for i in range(steps)] for w in words])
    features = np.zeros((count, steps, len(words[0][0])), np.int64)
    features[there] = np.concatenate(words)
    truth = np.zeros((count, steps, 3))
    truth[there, np.concatenate(tags)] = 1
    forbidden = np.zeros((3, 3))
    forbidden[OUTSIDE, INSIDE] = NEVER
    pairs = np.einsum("nsa,nsb->ab", truth[:, :-1], truth[:, 1:] * there[:, 1:, None])
    weights, moves = np.zeros((SLOTS, 3)), np.zeros((3, 3))
    speed = [(np.zeros_like(w), np.zeros_like(w)) for w in (weights, moves)]
    used = features[there]
    for step in range(1, rounds + 1):
        scores = np.where(there[..., None], weights[features].sum(2), 0.0)
        scores[:, 0, INSIDE] = NEVER
        links = moves + forbidden
        ahead, back = [scores[:, 0]], [np.zeros((count, 3))]
        for i in range(1, steps):
            new = sum_exp(ahead[-1][:, :, None] + links, 1) + scores[:, i]
            ahead.append(np.where(there[:, i, None], new, ahead[-1]))
        for i in range(steps - 1, 0, -1):
            new = sum_exp(links + (scores[:, i] + back[-1])[:, None, :], 2)
            back.append(np.where(there[:, i, None], new, back[-1]))
        back.reverse()
        total = sum_exp(ahead[-1], 1)[:, None]
        chance = np.exp(np.stack(ahead, 1) + np.stack(back, 1) - total[:, None])
        expected = sum((np.exp(ahead[i - 1][:, :, None] + links + (scores[:, i] + back[i] - total)[:, None, :])
                        * there[:, i, None, None]).sum(0) for i in range(1, steps))
        error = (truth - chance)[there]
        slope = np.stack([np.bincount(used.ravel(), np.repeat(error[:, tag], used.shape[1]), SLOTS)
                          for tag in range(3)], 1)
        for values, change, (mean, square) in zip((weights, moves), (slope, pairs - expected), speed):
            change = change / count - penalty * values
            mean += 0.1 * (change - mean)
            square += 0.01 * (change ** 2 - square)
            values += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Tagger(weights, moves + forbidden)


def best_tags(scores: list[list[float]], links: list[list[float]]) -> list[int]:
    """The tags of one word that fit best together."""
    total, origins = [scores[0][OUTSIDE], scores[0][BEGIN], NEVER], []
    for own in scores[1:]:
        from_ = [max(range(3), key=lambda a: total[a] + links[a][b]) for b in range(3)]
        total = [total[a] + links[a][b] + own[b] for b, a in enumerate(from_)]
        origins.append(from_)
    tags = [max(range(3), key=total.__getitem__)]
    for from_ in reversed(origins):
        tags.append(from_[tags[-1]])
    return tags[::-1]


def tagged_spans(text: str, model: Tagger) -> Iterator[tuple[int, int]]:
    """Start and end of each secret that the field finds."""
    for tokens, features in candidate_words(text, model):
        start = end = 0
        for token, tag in zip(tokens, best_tags(model.weights[features].sum(1).tolist(), model.links)):
            if tag != INSIDE:
                if end - start >= MIN_LENGTH:
                    yield start, end
                start = end = token.start()
            if tag != OUTSIDE:
                end = token.end()
        if end - start >= MIN_LENGTH:
            yield start, end


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """The patterns' matches as (start, kind, end), leftmost ones that don't overlap within a kind."""
    spans = [(m.start(), kind, m.end()) for kind, pattern in (("access", ACCESS), ("hex", HEX))
             for m in pattern.finditer(text)]
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        # A match whose value is too short still uses up its text.
        spans += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_LENGTH]
    return spans


def find_secrets(text: str, model) -> list[tuple[int, str, int]]:
    """All secrets of a text as (start, kind, end) by start, then kind; tagged ones where no pattern matches."""
    spans = pattern_spans(text)
    spans += [(start, "tagged", end) for start, end in tagged_spans(text, model)
              if not any(a < end and start < b for a, _, b in spans)]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[1])))


@lru_cache(maxsize=1)
def default_model():
    return fit_tagger(labelled_lines())


def scan_secrets(docs: DataFrame, text_col: str = "text", model=None) -> DataFrame:
    """`docs` as struct `row`, with `secrets`: kind, start and end of each, in code points.

    Kinds are assign, access, hex and, for those that only the field finds, tagged. Whole texts are
    scanned; a text that is null or empty has none. `model` is what `fit_tagger` returns, by default one
    trained on the made-up lines.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or default_model())  # SLOTS weights a tag

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"kind": kind, "start": start, "end": end}
                              for start, kind, end in find_secrets(text or "", shared.value)] for text in batch])

    scanned = F.pandas_udf(scan, "array<struct<kind: string, start: long, end: long>>")
    return docs.select(F.struct("*").alias("row"), scanned(text_col).alias("secrets"))


def describe_secrets(docs: DataFrame) -> DataFrame:
    """For each of `docs` (doc_id, text) the matches of each pattern, a digest of them, and all secrets.

    Secrets are written as `kind:start:end`, joined by commas; the digest leaves out the tagged ones.
    """
    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    matched = F.filter("secrets", lambda s: s["kind"] != "tagged")
    return scan_secrets(docs.select("doc_id", "text")).select(
        "row.doc_id", *map(count, KINDS[:3]), F.sha2(listed(matched), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
