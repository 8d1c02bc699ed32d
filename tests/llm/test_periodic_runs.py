import hashlib
import random

from ledgerflow.llm.periodic_runs import (SuffixTree, collapse_runs, describe_runs, find_runs,
                                          lyndon_lengths)


def brute_force(words):
    """All runs by comparing every word with the one a period later."""
    runs, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and not any(
                    all(words[i] == words[i + q] for i in range(start, start + length - q))
                    for q in range(1, period)):
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def odd_texts():
    rng = random.Random(7)
    for size in range(0, 90):
        yield [b"ab"[i:i + 1] for i in rng.choices((0, 1), weights=(5, 1), k=size)]
        root = [b"w%d" % rng.randrange(4) for _ in range(rng.randrange(1, 9))]
        yield [b"x"] * (size % 3) + (root * 12)[:size] + rng.choices(root, k=5) + root * (size % 7)


def test_runs_equal_brute_force():
    for words in odd_texts():
        assert find_runs(words) == brute_force(words), words


def test_tree_answers():
    rng = random.Random(1)
    items = [rng.randrange(2) for _ in range(60)]
    tree = SuffixTree(items)
    suffixes = sorted(range(61), key=lambda i: items[i:])
    assert tree.rank[suffixes].tolist() == list(range(61))
    turned = sorted(range(61), key=lambda i: [-x for x in items[i:]])
    assert tree.reverse_rank()[turned].tolist() == list(range(61))
    for a in range(61):
        for b in range(a):
            same = 0
            while a + same < 60 and items[a + same] == items[b + same]:
                same += 1
            assert tree.common(*([x] for x in map(int, (a, b)))).tolist() == [same]
    assert lyndon_lengths(SuffixTree([1, 2, 1, 3, 1]).rank[:-1]).tolist() == [4, 1, 2, 1, 1]


def test_tables(table):
    spam = "buy now " * 5000
    rows = [(1, None, "a"), (2, "", "b"), (3, "one two", "c"), (4, "so  so\tso so so so x so", "d"),
            (5, spam, "e"), (5, spam, "e"), (None, "a a a a a", "f")]
    found = collapse_runs(table(rows, "doc_id long, text string, runs string")).collect()
    assert [(r.row.doc_id, r.row.runs, [tuple(x) for x in r.runs], r.collapsed_text) for r in found] == [
        (1, "a", [], ""), (2, "b", [], ""), (3, "c", [], "one two"),
        (4, "d", [], "so so so so so so x so"),
        (5, "e", [(0, 10000, 2)], "buy now"), (5, "e", [(0, 10000, 2)], "buy now"), (None, "f", [], "a a a a a")]
    assert collapse_runs(table([], "text string")).count() == 0


def test_description(table):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [(1, "a " * 7 + "x " + "b c " * 5 + "x " + "d e " * 5), (2, None)]
    assert [tuple(r) for r in describe_runs(table(rows, "doc_id long, text string")).collect()] == [
        (1, 3, 8, 10, 2, 5000, digest("0,7,1\n8,10,2\n19,10,2\n"), digest("a x b c x d e")),
        (2, 0, None, None, None, None, digest(""), digest(""))]
