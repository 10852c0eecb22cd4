"""Word runs, hard negatives and address rules against brute force on small made-up rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierwise.llm.pagetext import main_text
from tierwise.llm import hardnegatives, urlrules, wordruns


def runs_by_hand(words):
    """Every run by comparing each word with the one a period further."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and j > i:
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_text(pick):
    words = []
    for _ in range(pick.randint(1, 5)):
        words += [pick.choice("abcé"[:pick.randint(1, 4)]) for _ in range(pick.randint(1, 9))] * pick.randint(1, 8)
        words = words[: len(words) - pick.randint(0, 2)]
    return pick.choice(["", " ", "\t\n"]) + pick.choice([" ", "\x0b", "\n\n"]).join(words) + pick.choice(["", "\r"])


def test_runs_equal_brute_force(spark):
    pick = random.Random(3)
    long = " ".join(["menu", "home", "about"] * 9000)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x\u00a0y " * 8, long, *(repetitive_text(pick) for _ in range(300))]
    rows = [(i, t, "old", 1) for i, t in enumerate(texts)] + [(5, texts[5], "old", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period int")
    out = wordruns.find_runs(docs)
    assert out.columns == ["doc_id", "text", "period", "runs", "collapsed"]
    found = out.collect()
    assert len(found) == len(rows)
    for r in found:
        words = re.findall("[^\x20\x09-\x0D]+", r.text or "")
        expected = [(0, 27000, 3)] if r.text == long else runs_by_hand(words)
        assert [tuple(x) for x in r.runs] == expected
        gone = {i for start, length, q in expected for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert wordruns.find_runs(docs.limit(0)).count() == 0


def test_grammar_tells_how_far_places_agree():
    random_ = np.random.default_rng(2)
    for letters in (1, 2, 5):
        s = np.r_[-1, random_.integers(0, letters, 300), -2]
        grammar = wordruns.Grammar.of(s)
        a, b = (x.ravel() for x in np.meshgrid(np.arange(1, 301), np.arange(1, 301)))
        a, b = a[a != b], b[a != b]
        got = grammar.agreement(a, b)
        back = grammar.mirrored().agreement(len(s) - 1 - a, len(s) - 1 - b)
        for i in random_.integers(0, len(a), 2000):
            n = 0
            while s[a[i] + n] == s[b[i] + n]:
                n += 1
            m = 0
            while s[a[i] - m] == s[b[i] - m]:
                m += 1
            assert (got[i], back[i]) == (n, m)


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 64, 70), (33, 47, 101), (5, 130, 64), (64, 64, 64)])
def test_products_are_exact(shape):
    random_ = np.random.default_rng(1)
    for top in (300, 2 ** 27):
        a, b = random_.integers(-top, top, shape[:2]), random_.integers(-top, top, shape[1:])
        assert (hardnegatives.strassen(a, b) == a @ b).all()


def negatives_by_hand(rows, anchors):
    out = set()
    dot = {(i, j): sum(x * y for x, y in zip(a, b)) for i, (_, a) in rows.items() for j, (_, b) in rows.items()}
    for a in anchors:
        same = sorted((-dot[a, j], j) for j in rows if j != a and rows[j][0] == rows[a][0])[:5]
        for minus, p in same:
            fit = sorted((-dot[a, j], j) for j in rows
                         if rows[j][0] != rows[a][0] and 50 * -minus <= 100 * dot[a, j] <= 95 * -minus)[:3]
            out |= {(a, p, k, j, -minus, -n) for k, (n, j) in enumerate(fit, 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    for name, size in (("ANCHOR_TILE", 20), ("CANDIDATE_TILE", 50), ("SCORED_AT_ONCE", 7)):
        monkeypatch.setattr(hardnegatives, name, size)
    pick = random.Random(5)
    rows = [(i, pick.randint(0, 2), [pick.randint(-1, 4) / 8 + 0.001 for _ in range(5)]) for i in range(160)]
    rows[31:60] = [(i, 1, rows[30][2]) for i in range(31, 60)]  # one vector many times
    odd = [(200, None, [0.1] * 5), (201, 1, None), (202, 1, [None] * 5), (203, 1, [float("nan")] * 5), (None, 1, [0.1] * 5),
           (204, 0, [float("inf")] * 5), (205, 0, [0.1] * 4), (206, 0, []), rows[4], (207, 0, [1e30] * 5), (208, 7, [0.0] * 5)]
    schema = "vec_id long, label int, embedding array<float>"
    table = spark.createDataFrame(rows + odd, schema).withColumns({"id": F.lit("x"), "row": F.lit(1), "rank": F.lit(2)})
    got = [tuple(r) for r in hardnegatives.hard_negatives(table, F.col("vec_id") % 3 == 0).collect()]
    whole = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v in [*rows, odd[-1]]}
    expected = negatives_by_hand(whole, [i for i in whole if i % 3 == 0])
    assert len(got) == len(set(got)) and set(got) == expected and expected
    assert hardnegatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


# Made-up rules and addresses.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
         ("com", "/de/", "block"), ("NET", None, "block"), ("ads.net", "/ok*/x", "allow"), (None, "/track/", "block"),
         ("a.b", r"/\E.(", "block"), ("a.b", r"/\E.(", "allow"), ("a.b", r"/\E.(", "allow"), ("x.y", "/", None)]
URLS = [None, "", "no address", "http://example.org", "https://www.example.org/es/1?q=/de/", "http://example.org/en/123#x",
        "http://example.org/en/2", "http://notexample.org/es/", "HTTP://A.COM/de/", "http://a.com/DE/", "http://a.com/fr", "ftp://net",
        "http://x.ads.net/okay/then/x", "http://ads.net/no/x", "http://ads.network/", "http://q.z/track/?", "http://a.b/\\E.(:",
        "http://x.y/", "x://http://example.org/es/", "http://com/de/\n/1", "http://example.org:80/es/", "http://é.org/ü"]


def verdict_by_hand(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = (0, False, "", "allow")
    for h, p, verdict in RULES:
        h, p = (h or "").lower(), p or ""
        fits = (not h or host == h or host.endswith("." + h)) and re.match(".*".join(map(re.escape, p.split("*"))), path, re.S)
        if verdict and fits:
            best = max(best, (len(h + p), verdict == "block", h + p, verdict))
    return host, path, best[2] or None, best[3]


def test_url_verdicts_equal_brute_force(spark):
    rows = [(i, u, "old", 7) for i, u in enumerate(URLS)] + [(0, URLS[4], "old", 7)] * 3
    pages = spark.createDataFrame(rows, "page_id long, url string, Rule string, word int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    out = urlrules.judge_urls(pages, rules)
    assert out.columns == ["page_id", "url", "word", "host", "path", "rule", "verdict"]
    got = out.collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == verdict_by_hand(r.url), r
    assert urlrules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.rule for r in urlrules.judge_urls(pages, rules.limit(0), "block").collect()} == {None}


def test_rules_are_filed_under_their_rarest_word(spark):
    rules = urlrules.compile_rules(spark.createDataFrame(RULES, "host string, path string, verdict string"))
    addresses = spark.createDataFrame([(["example", "org", "en"],), (["org"],), (["com", "de"],), (["com"],)], "words array<string>")
    filed = {(r.place.rule, r.word) for r in urlrules.file_by_rarest_word(rules, addresses).collect()}
    assert {("org/", "org"), ("example.org/es/", "es"), ("example.org/en/1", "en"), ("com/de/", "de"), ("net", "net")} <= filed
    assert ("ads.net/ok*/x", "ads") in filed


def paragraphs(*numbers):
    return [f"Paragraph {n} tells at some length how the river rose in spring, and what the town did about it." for n in numbers]


def html(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def test_side_texts_without_marks_go_on_pages_without_article():
    side = "<div><p>Open daily</p><p>Call us</p><p>12 Mill Lane</p></div>"
    foot = "<div><p>Made in 2020</p><p>All rights kept</p></div>"
    text = paragraphs(1, 2, 3, 4, 5)
    assert main_text(f"<body>{side}<h1>The flood</h1><div>{html(text)}</div>{foot}</body>") == "\n\n".join(["The flood", *text])
    assert main_text(f"<body>{side}{html(text)}{foot}</body>") == "\n\n".join(text)
    # Two sections with a short list between them are one text.
    page = (f"<body>{side}<div><div><h1>The flood</h1></div><div>{html(text[:3])}</div><ul><li>sand</li><li>boats</li></ul>"
            f"<div><h2>Later</h2>{html(text[3:])}</div></div>{foot}</body>")
    assert main_text(page) == "\n\n".join(["The flood", *text[:3], "sand", "boats", "Later", *text[3:]])
    assert main_text("<div><p>Short.</p></div>") == "Short."
