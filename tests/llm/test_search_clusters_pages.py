"""Ranked search and clustering against brute-force versions, and page texts
with known articles.  All rows and pages are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from eventide.llm import centroids, lexical_search, page_text

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def ranked(docs: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, doc is None, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:most], 1)]
    return found


@pytest.fixture(scope="module")
def library() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "ab_c", "x-y", "9"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(150)]
    docs += [(150, docs[0][1]), (0, docs[0][1]), (None, docs[0][1]), (151, None), (152, ""), (153, " -- "), (154, " ".join(rng.choices(words, k=90_000)))]
    items = [(i, " ".join(rng.sample(words[:30], 12))) for i in range(12)]
    return docs, items + [(20, None), (None, "w1 W2"), (21, ""), (22, "absent"), (23, items[0][1]), (24, " ".join(words))]


def test_search(spark, library, monkeypatch):
    docs, items = library
    table = spark.createDataFrame([(*d, 1, "r") for d in docs], "doc_id long, text string, score int, rank string").repartition(5)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, item int")
    want = Counter(ranked(docs, items, 7))
    assert Counter(map(tuple, lexical_search.search(table, asked, 7).collect())) == want
    monkeypatch.setattr(lexical_search, "TERMS", 20)  # several blocks of items
    assert Counter(map(tuple, lexical_search.search(table, asked, 7).collect())) == want
    assert lexical_search.search(table.limit(0), asked).count() == 0
    assert lexical_search.search(table, asked.limit(0)).count() == 0


def test_shared_sums_add_every_term_once():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 40, 15)).astype(np.uint64) for _ in range(30)] + [np.zeros(0, np.uint64)]
    sums = lexical_search.SharedSums(sets)
    values = np.arange(len(sums.terms)) ** 2 + 1
    got = sums(values, np.arange(len(values)), np.zeros(len(values), np.int64), 1)[:, 0]
    assert got.tolist() == [int(values[np.searchsorted(sums.terms, s)].sum()) for s in sets]
    assert sums.size - sums.first < sum(map(len, sets)) - len(sets)  # fewer additions than one by one


def clustered(rows: list[tuple], k: int, rounds: int) -> list[tuple]:
    kept = [(i, np.floor(np.array(v, np.float64) * 1024).astype(np.int64)) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    x = np.array([v for _, v in kept])
    order = sorted(range(len(kept)), key=lambda j: (kept[j][0] is None, hashlib.sha256(f"3:{kept[j][0]}".encode()).hexdigest()))
    means = x[order[:k]].copy()
    for again in range(rounds + 1):
        far = ((x[:, None] - means) ** 2).sum(axis=2)
        best, near = far.argmin(axis=1), far.min(axis=1)
        for c in range(len(means) if again < rounds else 0):
            if (best == c).any():
                means[c] = x[best == c].sum(axis=0) // (best == c).sum()
    return [(i, int(b), int(d), int(near[best == b].sum()), int(near.sum()), hashlib.sha256(",".join(map(str, means[b])).encode()).hexdigest())
            for (i, _), b, d in zip(kept, best, near, strict=True)]


@pytest.mark.parametrize("scale", [1.0, 9_000.0])  # the larger values are compared as integers, not as doubles
def test_clusters(spark, scale):
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(5, 64))
    rows = [(i, (scale * (middles[i % 5] + 0.3 * rng.normal(size=64))).tolist()) for i in range(600)]
    rows += [(i, rows[3][1]) for i in range(600, 900)] + [(None, rows[9][1])]  # a third are copies
    odd = [(-1, None), (-2, []), (-3, [1.0] * 63), (-4, [1.0] * 65), (-5, [None] + [1.0] * 63), (-6, [math.nan] + [1.0] * 63), (-7, [math.inf] * 64)]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows + odd], "vec_id long, embedding array<double>, cluster int, distance int").repartition(4)
    assert Counter(map(tuple, centroids.cluster(table).collect())) == Counter(clustered(rows + odd, 8, 10))
    few = table.where("vec_id < 3")
    assert Counter(map(tuple, centroids.cluster(few).collect())) == Counter(clustered(rows[:3], 8, 10))
    assert centroids.cluster(table.limit(0)).count() == 0


def test_clusters_refuse_vectors_without_a_distance(spark):
    with pytest.raises(Exception, match="too large"):
        centroids.cluster(spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>")).collect()


def test_curve_passes_every_cell_in_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3), axis=-1).reshape(-1, 3)
    keys = [key.tobytes() for key in centroids.hilbert_keys(cells, 2)]
    path = cells[sorted(range(64), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_boxes_keep_the_nearest_centroid():
    rng = np.random.default_rng(3)
    x, means = rng.integers(-50, 50, (400, 3)), rng.integers(-50, 50, (9, 3))
    x = x[np.lexsort(x.T // 20)].reshape(40, 10, 3)
    may = centroids.possible(x.min(axis=1), x.max(axis=1), means)
    best = centroids.nearest(x.reshape(-1, 3), means)[0].reshape(40, 10)
    assert all(may[i, b].all() for i, b in enumerate(best)) and not may.all()


SENTENCE = "A long enough sentence of the story makes the line surge over the window"
PARAGRAPHS = [f"{SENTENCE} {i}." for i in range(4)]
MARKED = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body class=menu>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Title &amp; more</h1></header><p><b>{PARAGRAPHS[0]}<br>
 &eacute;t&#233;<p>Yes.</p><aside>Read on</aside><div id='ad-1'>Buy</div><form><p>Vote</form><ul><li>one<li>two</ul>
<p>{PARAGRAPHS[1]}</p></article><section id="comments"><p>{SENTENCE}</p></section><footer>&copy; Site</footer>"""
PLAIN = f"""<div class="page with-sidebar"><div><a href="/">Home</a></div><div><a href="/a">About us</a></div><div>Today</div><div><a>x</a></div>
<div><a>y</a></div><div><a>z</a></div><div>{PARAGRAPHS[0]}</div><div>Short.</div><div>{PARAGRAPHS[1]} <a href="b">and a link</a></div>
<div><a>1</a></div><div><a>2</a></div><div><a>3</a></div><div>Printed by hand</div></div>"""


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<p> </p>", ""), ("<nav>Menu</nav>", ""), ("only text", "only text"), ("<p>a < b &lt; c", "a < b < c"),
    (MARKED, f"Title & more\n{PARAGRAPHS[0]} été\nYes.\none\ntwo\n{PARAGRAPHS[1]}"),
    (PLAIN, f"{PARAGRAPHS[0]}\nShort.\n{PARAGRAPHS[1]} and a link"),
    (f"<form><p>{SENTENCE}</p></form>", SENTENCE),
    (f"<article><p>Teaser</p></article><div><p>{SENTENCE}</p></div>", f"Teaser\n{SENTENCE}"),
])
def test_page_text(html, text):
    assert page_text.main_text(html) == text


@pytest.mark.parametrize("part", ["<div>", "<p>a", "<", "<!--", '<a title="', "</b>", "<script>", "&"])
def test_long_broken_pages_take_linear_time(part):
    page_text.main_text(part * 200_000)


def test_extract_text(spark):
    rows = [(1, "u", MARKED, "t"), (1, "u", MARKED, "t"), (2, None, None, None), (None, "v", "<p>" + "word " * 100_000, "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = page_text.extract_text(pages).collect()
    assert Counter((r.page_id, r.url, r.text) for r in got) == Counter((i, u, page_text.main_text(h)) for i, u, h, _ in rows)
    assert all(r.n_chars == len(r.text) for r in got) and max(r.n_chars for r in got) == 499_999
    assert page_text.extract_text(pages.limit(0)).count() == 0
