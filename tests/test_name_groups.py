"""Names of made-up merchants, against a version that compares all pairs."""

import random
import re
from collections import Counter, defaultdict

from ledgerflow.operators.name_groups import merchant_name_groups


def one_error(a, b):
    if a == b or min(len(a), len(b)) < 5 or a[0] != b[0] or any(c.isdigit() for c in a + b):
        return False
    a, b = sorted((a, b), key=len)
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    apart = [i for i in range(len(a)) if a[i] != b[i]]
    return len(a) == len(b) and (len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1
                                 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])


def linked(a, b):
    a, b = (re.findall(r"[^\W_]+", name.lower()) for name in (a, b))
    apart = [(x, y) for x, y in zip(a, b) if x != y]
    return "".join(a) == "".join(b) != "" or len(a) == len(b) and len(apart) == 1 and one_error(*apart[0])


def brute_force(rows):
    counts = Counter(name for name in rows if name is not None)
    group = {name: name for name in counts}
    for a in counts:
        for b in counts:
            if group[a] != group[b] and linked(a, b):
                old, new = group[a], group[b]
                group = {name: new if g == old else g for name, g in group.items()}
    members = defaultdict(list)
    for name, g in group.items():
        members[g].append(name)
    return {(name, min(found, key=lambda n: (-counts[n], n)), len(found)) for found in members.values() for name in found}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(6)
    names = ["Café Léger", "CAFE LEGER", "café-léger", "***", "--", "", "Shop 12345", "Shop 12346", "shop12345", "Uber", "Ubre",
             "STARBUCKS", "Starbcuks", "Starbuck", "Starbuc", "tarbucks", "Star Bucks", "abcde fghij", "abcdx fghix"]
    for stem in ("market street", "blue garden cafe", "aabbab"):
        for _ in range(60):
            letters = list(stem)
            for _ in range(rng.randrange(3)):
                i = rng.randrange(len(letters))
                letters[i:i + 1] = rng.choice(("", letters[i] * 2, "x", letters[i].upper(), f"{letters[i]} "))
            names.append("".join(letters))
    rows = rng.choices(names, k=400) + names + [None]
    found = merchant_name_groups(spark.createDataFrame([(n,) for n in rows], "tx_merchant string")).collect()
    assert {tuple(r) for r in found} == brute_force(rows) and len(found) == len(set(rows)) - 1
    assert max(r.names for r in found) > 20
    assert merchant_name_groups(spark.createDataFrame([], "tx_merchant string")).count() == 0
