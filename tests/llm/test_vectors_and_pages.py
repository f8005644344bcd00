"""Neighbour search against brute force, and page text on small pages."""

import numpy as np

from tidewater.llm import html_text, neighbours


def test_neighbours_against_brute_force(spark):
    x = np.random.default_rng(1).standard_normal((1500, 16))
    x[100:130] = x[7]  # copies tie and go by id
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), block_rows=400, query_rows=30).collect()
    hits = 0
    for query in range(0, 1500, 20):
        scores = np.round(x @ x[query], 9)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert all(abs(r.score - x[query] @ x[r.vec_id]) < 1e-9 for r in own)
        hits += len(set(best.tolist()) & {r.vec_id for r in own})
    assert hits / (75 * 20) > 0.9 and len(found) == 75 * 20


def test_page_text(spark):
    shared = "one two three four five six seven eight nine"
    pages = [
        (1, "http://h/a", f"<p>{shared}</p><p>own words</p>"),
        (2, "http://h/b", f"<div>x &amp; y</div><p>{shared}</p> tail<nav>menu</nav><div class='ad'>buy</div>"),
        (3, "http://other/", f"<body><article><h1>T</h1><p>{shared}<br>a <b>b</b>c</article><footer>f</footer>"),
        (4, "http://h/c", f"<article>{shared}</article>"), (5, None, None), (6, "", "<script>var t='</p>';</script>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(table).collect()}
    assert found == {1: "own words", 2: "x & y tail", 3: f"T {shared} a bc", 4: shared, 5: "", 6: ""}


def test_names_of_the_whole_page_drop_no_text():
    source = "<body class='has-sidebar menu'><article class='post comment-open'>text</article><div class='menu'>x</div>"
    assert html_text.page_blocks(source) == (["text"], [], [False])


def test_comments_and_adverts_by_parts_of_their_names():
    source = ("<article class='post'><h1 id='comment-culture'>Title</h1><p>story</p><div class='reader-comments'>a</div>"
              "<div class='sidebar_left'>b</div><p class='ad-banner'>c</p></article><article class='comment'>d</article>"
              "<div class='has-sidebar'>outside</div>")
    assert html_text.page_blocks(source) == (["Title", "story"], ["outside"], [True, False])


def test_articles_keep_headings_and_openings_that_others_share(spark):
    title, opening = (" ".join(f"{x}{i}" for i in range(10)) for x in "to")
    pages = [(f"http://h/{i}", f"<article><h1>{title}</h1><p>{opening if i < 4 else i}</p><p>body {i}</p></article>")
             for i in range(10)]
    assert texts_of(spark, pages) == [f"{title} {opening if i < 4 else i} body {i}" for i in range(10)]


def test_passages_against_brute_force():
    words = np.random.default_rng(4).integers(0, 3, 400)
    left = np.concatenate((np.arange(150, 0, -1), np.arange(250, 0, -1)))
    for length in (1, 5, 8):
        rank = html_text.passages(words, left, length)
        runs = [tuple(words[k:k + length]) if left[k] >= length else None for k in range(400)]
        assert [x is None for x in runs] == (rank < 0).tolist()
        assert len(set(zip(runs, rank.tolist(), strict=True))) == len(set(runs)) == len(set(rank.tolist()))


def test_no_pages_give_no_text(spark):
    assert texts_of(spark, [("http://h/", "")]) == [""]
    table = spark.createDataFrame([], "page_id long, url string, html string, host string, text string")
    assert html_text.extract_text(table).count() == 0


def texts_of(spark, pages):
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in html_text.extract_text(table).orderBy("page_id").collect()]


def test_copies_and_quotations_are_no_boilerplate(spark):
    story, quotation = (" ".join(f"{x}{i}" for i in range(12)) for x in "sq")
    pages = [(f"http://h/s?utm_source={i}", f"<p>{story}</p>") for i in range(4)]
    pages += [(f"http://h/{i}", f"<p>page {i} says {quotation}</p>") for i in range(2)]
    assert texts_of(spark, pages) == [story] * 4 + [f"page {i} says {quotation}" for i in range(2)]


def test_a_notice_inside_articles_is_removed(spark):
    notice, story = (" ".join(f"{x}{i}" for i in range(n)) for x, n in (("n", 9), ("s", 30)))
    pages = [(f"http://h/{i}", f"<article><p>{story.replace('s', 'abcd'[i])}</p><p>{notice}</p></article>") for i in range(4)]
    pages += [(f"http://other/{i}", f"<article>{story} {i}</article>") for i in range(4)]
    assert texts_of(spark, pages) == [story.replace("s", x) for x in "abcd"] + [f"{story} {i}" for i in range(4)]


def test_parts_of_a_host_do_not_change_its_texts(spark, monkeypatch):
    notice, rare = (" ".join(f"{x}{i}" for i in range(10)) for x in "nr")
    # 12 of 120 pages have the notice, 11 the other passage: just enough, and just too few.
    pages = [(f"http://h/{i}", f"<p>{notice if i < 12 else rare if i < 23 else ''} {i} own</p>") for i in range(120)]
    expected = [f"{rare} {i} own" if 12 <= i < 23 else f"{i} own" for i in range(120)]
    assert texts_of(spark, pages) == expected
    monkeypatch.setattr(html_text, "SORTED_CHARS", 300)
    monkeypatch.setattr(html_text, "PART_PAGES", 15, raising=False)
    assert texts_of(spark, pages) == expected
