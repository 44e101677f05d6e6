"""Vector links, page texts and licences. All rows are made up for the tests."""

import numpy as np

from cityfeeds.llm import vector_duplicates as vector_module
from cityfeeds.llm.licenses import TEXTS, scan_licenses
from cityfeeds.llm.page_samples import PAGES
from cityfeeds.llm.page_text import best_stretch, learn, main_text, page_texts
from cityfeeds.llm.vector_duplicates import close_pairs, vector_duplicates


def test_tiles_find_exactly_the_close_pairs():
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16)).repeat(8, axis=0)
    v = base + rng.standard_normal(base.shape) * rng.uniform(0, 0.25, (len(base), 1))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    i, j = close_pairs(v, 0.98, slice(0, len(v)), slice(0, len(v)))
    assert set(zip(i.tolist(), j.tolist(), strict=True)) == set(zip(*(x.tolist() for x in np.nonzero(np.einsum("ik,jk->ij", v, v) >= 0.98)), strict=True))


def test_vector_links(spark):
    rows = [
        (1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [2.0, 0.0], 0), (4, [1.0, 0.0], 0), (5, [1.0, 0.0], 1), (6, [0.0, 0.0], 0), (7, None, 0),
        (8, [1.0, None], 0), (9, [float("nan"), 1.0], 0), (10, [1.0, 0.0], None), (11, [1.0, 0.25], 0), (12, [], 0),
    ]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert got[1] == (3, 1, True) and got[3] == (3, 1, False) and got[4] == (3, 1, False)
    assert got[2] == (4, 1, False) and got[11] == (1, 1, False)
    assert all(got[k] == (0, k, True) for k in (5, 6, 7, 8, 9, 10, 12))
    assert vector_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_vectors_of_every_length_are_linked(spark):
    rows = [(k, [1.0, k / 1000], 0) for k in range(5)] + [(k, [1.0, 1.0, k / 1000], 0) for k in range(10, 13)] + [(20, [1.0, 1.0, 0.0], 1)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {k: (4, 0) for k in range(5)} | {k: (2, 10) for k in range(10, 13)} | {20: (0, 20)}


def test_links_do_not_depend_on_the_number_of_blocks(spark, monkeypatch):
    rng = np.random.default_rng(5)
    v = rng.standard_normal((60, 8)).repeat(10, axis=0)
    v += rng.standard_normal(v.shape) * rng.uniform(0, 0.25, (len(v), 1))
    v[7] = v[3]
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = np.einsum("ik,jk->ij", unit, unit) >= 0.98
    reached = links | np.eye(len(v), dtype=bool)
    while (further := reached @ reached).sum() > reached.sum():
        reached = further
    want = {k: (int(links[k].sum()) - 1, int(np.argmax(reached[k]))) for k in range(len(v))}
    table = spark.createDataFrame([(k, x.tolist(), 0) for k, x in enumerate(v)], "vec_id long, embedding array<double>, label int").persist()
    for rows in (50, 10_000):
        monkeypatch.setattr(vector_module, "BLOCK_NUMBERS", 8 * rows)
        assert {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates(table).collect()} == want


def test_articles_inside_oddly_named_elements():
    weights = learn(PAGES)
    article = "<article><h1>Tides</h1><p>The tide comes in twice a day and leaves twice a day.</p></article>"
    side = "<div class='sidebar'><article><p>Old news about a boat.</p></article></div>"
    want = "Tides\nThe tide comes in twice a day and leaves twice a day."
    for page in (
        f"<body class='has-sidebar'>{article}{side}</body>",
        f"<body><div id='content-sidebar-wrap'>{article}{side}</div></body>",
        f"<body class='header-ad'><div class='banner'>{article.replace('article', 'main')}</div>{side}</body>",
        f"<body class='has-sidebar'>{article.replace('article', 'div')}{side}</body>",
    ):
        assert main_text(page, weights) == want


def test_an_article_is_found_whatever_its_element_is_called():
    weights = learn(PAGES)
    lines = [f"Paragraph {k} tells how the tide comes in and leaves twice a day." for k in range(8)]
    text = "".join(f"<p>{line}</p>" for line in lines)
    around = "<nav><a href='/'>Home</a> <a href='/a'>All the news</a></nav>{}<div class='comments'><article class='comment'><p>What a fine tale of the sea.</p></article></div>"
    for start in (
        "article", "div class='entry-content'", "main class='content has-sidebar'", "main class='with-banner'", "main id='nav-target'",
        "article class='post comments-open'", "article class='story share-enabled'", "article class='post type-post hentry category-social'",
        "div class='post ad-free'", "div id='search-results-article'", "div class='x'", "section class='no-footer'",
    ):
        page = around.format(f"<{start}>{text}</{start.split()[0]}>")
        assert main_text(page, weights) == "\n".join(lines), start
    for start in ("article class='comment'", "article id='comment-3' class='comment-body'", "div class='article-sidebar'", "div class='ad'", "aside"):
        assert main_text(f"<article>{text}</article><{start}><p>Not part of it.</p></{start.split()[0]}>", weights) == "\n".join(lines), start


def test_the_scan_equals_trying_every_stretch():
    rng = np.random.default_rng(4)
    for _ in range(300):
        scores = rng.integers(-5, 5, rng.integers(0, 12)).astype(float).tolist()
        first, last = best_stretch(scores)
        assert sum(scores[first:last]) == max([0.0, *(sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))])


def test_repeated_and_long_pages_with_further_columns(spark):
    long = "<article>" + "<p>The tide comes in.</p>" * 50_000 + "</article>"
    rows = [(1, "u", long, "x", 1), (1, "u", long, "x", 1), (2, "u", "<p>" * 20_000, "x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    got = sorted((r.page_id, r.n_chars) for r in page_texts(pages).collect())
    assert got == [(1, len("\n".join(["The tide comes in."] * 50_000)))] * 2 + [(2, 0)]
    assert page_texts(pages.limit(0)).count() == 0


def test_page_texts(spark):
    page = (
        "<html><head><title>T</title><script>if (a<b) '</p>'</script></head><body><nav><a href='/'>Home page of the site</a></nav>"
        "<div id='wrap'><h1>Fish &amp;\n chips</h1><p>Fry <b>the</b>fish<br>well, see <a href='/x'>here</a>.<div class='ads'>Buy oil now, very cheap oil</div>"
        "<p>Done</p></div><section class='comments'><p>I liked it a lot, thanks for this.</p></section><footer>All rights"
    )
    rows = [(1, "u", page), (2, "u", None), (3, "u", ""), (4, None, "<nav><a>Only a menu</a></nav>"), (5, "u", "<p>cut off <a href='x"), (6, "u", "<!-- never closed")]
    got = {r.page_id: r for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "Fish & chips\nFry thefish well, see here.\nDone"
    assert [got[k].text for k in (2, 3, 4, 5, 6)] == ["", "", "", "cut off", ""]
    assert got[1].n_chars == len(got[1].text)


def test_licenses_are_found_and_inherited(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/y.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
        ("z.py", None), ("q/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."), ("q/r/LICENSE", "All rights reserved."),
        ("q/r/s/t", "x"), ("q/r/s/t", "x"), (None, "Released under the MIT License."),
    ]
    got = {r.path: (r.license, r.found_in) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("MIT", "a/"), "a/b/y.py": ("Apache-2.0", "a/b/y.py"), "z.py": (None, None),
        "q/COPYING.txt": ("GPL-3.0", "q/COPYING.txt"), "q/r/LICENSE": ("proprietary", "q/r/LICENSE"), "q/r/s/t": ("proprietary", "q/r/"),
    }


def test_standard_headers_and_license_files(spark):
    text = lambda name: (TEXTS / f"{name}.txt").read_text()
    comment = lambda name: "# Tide tables for small harbours\n# Copyright 2020 A. Sailor\n#\n" + "".join(f"# {line}\n" for line in text(name).splitlines()) + "import tides\n" * 300
    headers = ["GPL-2.0", "GPL-3.0", "LGPL-3.0", "Apache-2.0", "MPL-2.0"]
    whole = ["GPL-3.0", "Apache-2.0", "MPL-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause"]
    rows = [(f"h/{x}.py", comment(f"{x}.header")) for x in headers]
    rows += [row for x in whole for row in ((f"{x}/LICENSE", "Copyright (c) 2020, A. Sailor\nAll rights reserved.\n\n" + text(x)), (f"{x}/src/a.py", "code"))]
    got = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {f"h/{x}.py": x for x in headers} | {f"{x}/{file}": x for x in whole for file in ("LICENSE", "src/a.py")}
