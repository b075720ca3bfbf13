"""URL parts, rules by hand-computed cases, and held-out accuracy of the model."""

import random
import re

from opslens.llm import url_filter as uf
from opslens.llm.url_labels import labelled_urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/fr/"), ("block", "com/fr/1")]


def test_parts_and_rules(spark):
    cases = {
        None: ("", "", None), "no scheme.org/": ("", "", None), "http://A.Example.ORG/ES/x": ("a.example.org", "/ES/x", "org/"),
        "http://www.example.org/es/?q=/": ("www.example.org", "/es/", "example.org/es/"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/"), "http://x.org": ("x.org", "", None),
        "http://x.org?u=http://y.com/fr/": ("x.org", "", None), "https://x.com/fr/12#t": ("x.com", "/fr/12", "com/fr/1"),
        "//a://b.com/fr/2": ("b.com", "/fr/2", "com/fr/"), "http://com/fr/\nx": ("com", "/fr/\nx", "com/fr/"), "": ("", "", None),
    }
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate(cases)], "page_id long, url string, rule string")
    labelled = spark.createDataFrame([], "url string, blocked boolean")
    found = {r.url: r for r in uf.judge_urls(pages, labelled, RULES).collect()}
    assert {url: (r.host, r.path, r.rule) for url, r in found.items()} == cases
    verdicts = dict((pattern, verdict) for verdict, pattern in RULES)
    assert all(r.verdict == verdicts.get(r.rule, "allow") for r in found.values())
    assert uf.judge_urls(pages.limit(0), labelled, []).count() == 0


def test_held_out_accuracy():
    pick = random.Random(6)
    def made_up(blocked):
        name = "".join(pick.choices("abcdehilmnorstu", k=8))
        bad = pick.choice(["casino", "pills", "bets"])
        return (f"{pick.choice(['www.', ''])}{f'{bad}-{name[:4]}' if blocked else name}.example", f"/{pick.randrange(999)}", blocked)
    rows = [made_up(i % 5 == 0) for i in range(900)]
    weights = uf.train(rows[:600])
    right = sum((weights[own].sum() > 0) == row[2] for row in rows[600:] for own in [uf.features(*row[:2])])
    assert right >= 0.97 * 300


def parts(url):
    host, path = re.match(r"[a-z]+://([^/?#]*)([^?#]*)", url).groups()
    return host, path


def accuracy(weights, rows):
    return sum((weights[uf.features(*parts(url))].sum() > 0) == blocked for url, blocked in rows) / len(rows)


def test_labelled_urls_teach_unseen_hosts():
    rows = labelled_urls()
    folds = [accuracy(uf.train([(*parts(url), blocked) for at, (url, blocked) in enumerate(rows) if at % 10 != fold]),
                      rows[fold::10]) for fold in range(10)]
    assert sum(folds) / 10 >= 0.85


def test_unwanted_pages_on_hosts_without_a_known_word():
    """Made-up hosts that share no word with the labelled ones; only the path gives some away."""
    rows = [(f"https://{name}.invalid/{path}", blocked) for name in ("quokka", "zumbido", "fjordvik", "kwartz")
            for path, blocked in [("slots/free-spins", True), ("buy/viagra-online", True), ("live/porn", True),
                                  ("recipes/soup", False), ("en/640", False), ("2020/02/council-meeting", False)]]
    known = {word for url, _ in labelled_urls() for word in re.findall("[a-z]+", parts(url)[0])}
    assert not known & {word for url, _ in rows for word in parts(url)[0].split(".")}
    weights = uf.train([(*parts(url), blocked) for url, blocked in labelled_urls()])
    assert accuracy(weights, rows) >= 0.9
