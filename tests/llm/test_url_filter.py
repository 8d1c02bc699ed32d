from ledgerflow.llm.url_filter import MIN_CHANCE, block_chance, fit_url_model, judge_urls, labelled_urls


def judge(table, urls):
    rows = judge_urls(table([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")).collect()
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(rows, key=lambda r: r.page_id)]


def test_rules_and_parts(table):
    assert judge(table, [
        "https://A.Example.NET/en/X?q=/de/", "http://example.net/fr/", "x://notexample.com/de/1", "http://b.example.com/de/1",
        "http://Example.org/fr/a#top", "http://example.net", "http://\u00c9a.org/fr/", None, "no scheme", "a://b.net/c://d",
    ]) == [
        ("a.example.net", "/en/X", "example.net/en/", "allow"), ("example.net", "/fr/", "net/", "block"),
        ("notexample.com", "/de/1", None, "allow"), ("b.example.com", "/de/1", "example.com/de/", "block"),
        ("example.org", "/fr/a", "org/fr/", "allow"), ("example.net", "", None, "allow"),
        ("\u00c9a.org", "/fr/", "org/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("b.net", "/c://d", "net/", "block"),
    ]


def test_held_out_urls():
    rows, blocked = labelled_urls(), {0: [], 1: []}
    for fold in range(5):
        weights = fit_url_model(tuple(row for i, row in enumerate(rows) if i % 5 != fold))
        for host, path, unwanted in rows[fold::5]:
            blocked[unwanted].append(block_chance(host, path, weights) >= MIN_CHANCE)
    assert sum(blocked[0]) <= 0.12 * len(blocked[0]) and sum(blocked[1]) >= 0.45 * len(blocked[1])


def test_model_on_unseen_sites(table):
    # Invented host names that aren't in the training table.
    bad = ["http://royal-casino-bonus.example.com/a", "http://www.pokerbets24.example.org/b", "http://buy-pills.example.com/"]
    good = ["http://www.riverside-school.example.com/a", "http://garden-journal.example.org/b", "http://citynews.example.com/"]
    assert [v for *_, v in judge(table, bad)] == ["block"] * 3
    assert [v for *_, v in judge(table, good)] == ["allow"] * 3
    assert judge(table, []) == []
