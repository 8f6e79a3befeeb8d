"""Page text and vector search, on small rows that the tests make up."""

import os
import random
import time

import numpy as np
from pyspark.sql import functions as F

from tallymat.llm import page_text, vector_search

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<div class="cookie-notice">We use cookies.</div><main><article><h1>Title</h1><p>The <b>fir</b>st&amp;best
 paragraph.<p>A second one.</p></article></main><section class="comments"><p>I liked this a lot.</p></section>
<script>var a = "<p>no</p>";</script><footer>About us</footer></body></html>"""


def test_main_text_of_a_page(spark, small_dir):
    weights = page_text.learn_labeller(spark.read.parquet(os.path.join(small_dir, "pages.parquet")))
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<nav>Menu</nav>")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(pages, weights).collect()}
    assert found == {1: "Title The first&best paragraph. A second one.", 2: "", 3: "", 4: ""}


# Invented words; the pages hold no real text.
_WORDS = "lorin sate mivel the orda keth and bruno sil of parade went nuver ti lake some gorin ash were under".split()


def _sentences(r: random.Random, least: int, most: int) -> str:
    words = [r.choice(_WORDS) for _ in range(r.randint(least, most))]
    return " ".join(words).capitalize() + "."


def unknown_page(r: random.Random) -> tuple[str, str]:
    """A page made up for tests, whose class names say nothing: a menu, perhaps a notice, an article, comments and a footer, and the article's text."""
    name = lambda: "".join(r.choices("bcdfgklmnprstvxz", k=r.randint(3, 7)))
    box = lambda inside: f'<div class="{name()}-{name()}">{inside}</div>'
    article = [_sentences(r, 3, 8), *(_sentences(r, 20, 70) for _ in range(r.randint(3, 9)))]
    menu = "".join(f'<li><a href="/{name()}">{r.choice(_WORDS)}</a></li>' for _ in range(r.randint(3, 8)))
    page = box(f"<ul>{menu}</ul>")
    if r.random() < 0.5:
        page += box(f"<p>{_sentences(r, 4, 12)}</p>")
    page += box(f"<h1>{article[0]}</h1>" + "".join(f"<p>{p}</p>" for p in article[1:]))
    page += box("".join(box(f"<p>{_sentences(r, 4, 25)}</p>") for _ in range(r.randint(1, 5))))
    page += box(f"<p>{_sentences(r, 3, 8)}</p>")
    return f"<html><body>{page}</body></html>", " ".join(article)


def test_main_text_of_pages_with_unknown_names(spark, small_dir):
    weights = page_text.learn_labeller(spark.read.parquet(os.path.join(small_dir, "pages.parquet")))
    r = random.Random(7)
    made = [unknown_page(r) for _ in range(40)]
    pages = spark.createDataFrame([(k, page) for k, (page, _) in enumerate(made)], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(pages, weights).collect()}
    assert found == {k: text for k, (_, text) in enumerate(made)}


def test_no_rows_when_there_are_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_text.extract_text(none, page_text.learn_labeller(none)).count() == 0


def test_tags_that_never_end():
    for tail in ("<a ", "<a \"'", "<! ", "<b '>"):
        start = time.monotonic()
        assert page_text.page_blocks("<p>Shown</p>" + tail * 50_000)[0] == (("p",), "Shown")
        assert time.monotonic() - start < 5
    assert page_text.page_blocks('<p title="a>b">One</p><p title="open>Two</p><p>Three</p>') == [(("p",), "One"), (("p",), "Two"), (("p",), "Three")]


def test_scripts_end_at_their_own_closing_tag():
    scripts = ["for(i=0;i<n;i++){f(i)}", "a<b", 'x="it\'s <b', "<!-- w('<script>a<b</script>') -->", "<!-- old", "if(a<!--b)c"]
    for script in scripts:
        for page in (f"<script>{script}</script><p>Shown</p>", f"<svg><script>{script}</SCRIPT ></svg><p>Shown</p><script>1</script>"):
            assert page_text.page_blocks(page) == [(("p",), "Shown")], page
    assert page_text.page_blocks("<p>Shown</p><style>a<b") == [(("p",), "Shown")]
    assert page_text.page_blocks("<svg><title/><!-- </svg> --><g>no</g></svg>Shown") == [((), "Shown")]


def test_every_word_of_a_block_counts():
    vector = lambda words: page_text.block_vectors([(("p",), " ".join(words))])[0]
    text = [f"w{k}" for k in range(100)]
    other = next(w for w in ("a", "b", "c", "d") if page_text._place(w, page_text.WORDS_SIZE) != page_text._place("w50", page_text.WORDS_SIZE))
    assert (vector(text) != vector([*text[:50], other, *text[51:]])).any()


def test_top_k_matches_brute_force(spark):
    x = np.random.default_rng(5).normal(size=(400, 8)).round(1)
    x[50:90] = x[50]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(1000, None), (1001, []), (1002, [None] * 8), (1003, [float("nan")] * 8), (1004, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.top_k(table, F.col("vec_id") % 20 == 0, 5).collect()}
    whole = np.floor(64 * x.astype(np.float32).astype(float))
    expected = {}
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:5]
        expected |= {(q, rank): (k, int(scores[k])) for rank, k in enumerate(order, 1)}
    assert found == expected


def test_search_without_clusters_costs_about_a_matrix_product():
    x = np.floor(np.random.default_rng(3).normal(size=(20_000, 64)) * 8)
    ids = np.arange(len(x))
    began = time.process_time()
    best = -np.sort(-(x[::10] @ x.T), axis=1)[:, 1:6]
    plain, began = time.process_time() - began, time.process_time()
    query, _, score = vector_search.search_block(x[::10], ids[::10], x, ids, 5)
    assert time.process_time() - began < plain
    assert (-np.sort(-score[np.argsort(query, kind="stable")].reshape(-1, 5), axis=1) == best).all()
