"""Page texts on made-up templates, and near vectors against all pairs."""

import numpy as np
import pytest

pytest.importorskip("starbuild.llm")

from starbuild.llm.cover_tree import find_near_vectors
from starbuild.llm.html_text import extract_text

PAGES = {
    # made-up pages: an article among menus, adverts, forms and comments
    "article": (
        "<!DOCTYPE html><html><head><title>No</title><script>var a='<p>no</p>'</script></head><body>"
        "<header>No</header><nav><ul><li>No<li>No</ul></nav><div class='ad top'>No</div>"
        "<article><h1>A &amp; B</h1><p>One  <b>two</b>\n three<br>four<p>Five&nbsp;six<!-- no --></p>"
        "<aside>No</aside><form>No</form><ul><li>x<li>y</ul><div id=comments><p>No</p></div></article>"
        "<footer>&copy; No</footer></body></html>",
        "A & B\nOne two three four\nFive six\nx\ny",
    ),
    "cut off": ("<body><article><p>Text that <i>stops", "Text that stops"),
    "bare": ("just text &lt;here&gt;", "just text <here>"),
    "empty": ("", ""),
    "null": (None, ""),
}


def test_pages_keep_their_article(spark):
    rows = [(i, f"http://{name[:4]}.example/{i}", page) for i, (name, (page, _)) in enumerate(PAGES.items())]
    rows += [(90, None, PAGES["article"][0])]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = [text for _, text in PAGES.values()]
    assert len(found) == len(rows)
    for row in found:
        text = expected[row["page_id"] % 90]
        assert (row["text"], row["n_chars"]) == (text, len(text))


def test_text_that_all_pages_of_a_host_share_is_template(spark):
    # made-up pages without any telling names
    page = "<body><div>Our motto</div><div><p>Story {0}</p><p>More {0}</p></div><div>All rights</div></body>"
    rows = [(i, "http://plain.example/", page.format(i)) for i in range(12)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Story {i}\nMore {i}" for i in range(12)}


def texts_of(spark, pages):
    rows = [(i, "http://plain.example/", page, "x", i) for i, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string, part int")
    return [r["text"] for r in extract_text(table.repartition(3)).orderBy("page_id").collect()]


def test_names_that_tell_a_state_keep_the_article(spark):
    # made-up pages whose class names mention things around an article without being one
    pages = [
        "<div class='site has-sidebar'><p>One</p></div>",
        "<article class='post comments-open'><p>Two</p></article>",
        "<main id='search-results'><p>Three</p></main>",
        "<article><p>Four</p><div class='comment-list'><p>No</p></div><div id=ad-slot-3>No</div></article>",
    ]
    assert texts_of(spark, pages) == ["One", "Two", "Three", "Four"]


def test_menus_without_telling_names_are_template(spark):
    # made-up pages with a plain menu, inside and outside of articles; some pages are empty or errors
    menu = "<div><ul><li>Home<li>News</ul></div>"
    inside = [f"<article>{menu}<h1>Title {i}</h1><p>Story {i} of some length</p></article>" for i in range(6)]
    assert texts_of(spark, [*inside, None, ""]) == [*(f"Title {i}\nStory {i} of some length" for i in range(6)), "", ""]
    outside = [f"<body>{menu}<h1>Title {i}</h1><p>Story {i} of some length</p></body>" for i in range(6)]
    assert texts_of(spark, [*outside, "", menu]) == [*(f"Title {i}\nStory {i} of some length" for i in range(6)), "", ""]


def test_versions_of_one_article_keep_its_text(spark):
    # made-up print and mobile versions of the same article
    text = "<h1>The title</h1><p>A first paragraph that is long enough.</p><p>A second one, which is about as long.</p>"
    pages = [f"<body>{text}<p>Version {i}</p></body>" for i in range(5)]
    whole = "The title\nA first paragraph that is long enough.\nA second one, which is about as long.\nVersion {}"
    assert texts_of(spark, pages) == [whole.format(i) for i in range(5)]


def test_very_long_and_repeated_pages(spark):
    long = "<article>" + "<p>word " * 50_000 + "</article>"
    assert texts_of(spark, [long, long, "<p>x"]) == ["\n".join(["word"] * 50_000)] * 2 + ["x"]


def test_near_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 16))
    near = np.repeat(centres, 9, axis=0) + 0.12 * draw.normal(size=(108, 16))
    vectors = np.concatenate([near, draw.normal(size=(150, 16)), near[:7], 5 * near[7:9]])
    rows = [(i * 5 % 1_009, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf"), *[1.0] * 15], [1.0, 2.0]]
    rows += [(2_000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    group = np.array([i * 5 % 1_009 for i in range(len(vectors))])
    ids = group.copy()
    while not (smallest := np.where(linked, group, 10_000).min(axis=1)).tolist() == group.tolist():
        group = smallest
    expected = {int(i): (int(n) - 1, int(g)) for i, n, g in zip(ids, linked.sum(axis=1), group)}
    expected |= {2_000 + i: (0, 2_000 + i) for i in range(len(odd))}
    for block_rows in (4_096, 40):
        found = find_near_vectors(table, block_rows=block_rows).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected
        assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_tight_pairs_just_inside_the_threshold_are_linked(spark):
    draw = np.random.default_rng(11)
    rows, expected = [], {}
    for trial in range(60):
        # two pairs of nearly the same vectors, a hair inside a cosine of 0.95
        one, across = np.linalg.qr(draw.normal(size=(24, 2)))[0].T
        cosine = 0.95 + 1e-7
        two = cosine * one + np.sqrt(1 - cosine**2) * across
        four = [one, one + 1e-9 * draw.normal(size=24), two, two + 1e-9 * draw.normal(size=24)]
        rows += [(4 * trial + i, v.tolist(), "x", 1) for i, v in enumerate(four)]
        expected |= {4 * trial + i: (3, 4 * trial) for i in range(4)}
    rows += [(None, rows[0][1], "x", 1), (None, None, None, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, block string, key int").repartition(3)
    for block_rows in (4_096, 16):
        found = find_near_vectors(table, block_rows=block_rows).collect()
        linked = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found if r["vec_id"] is not None}
        assert all(linked[i][0] >= n and linked[i][1] <= first for i, (n, first) in expected.items())
        assert [(r["n_links"], r["component_id"], r["kept"]) for r in found if r["vec_id"] is None] == [(0, None, True)] * 2


def test_sheets_of_centres_give_the_same_links(spark, monkeypatch):
    draw = np.random.default_rng(5)
    vectors = np.repeat(draw.normal(size=(30, 8)), 5, axis=0) + 0.1 * draw.normal(size=(150, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = find_near_vectors(table).collect()
    monkeypatch.setattr("starbuild.llm.cover_tree.SHEET_ROWS", 4)
    parts = find_near_vectors(table, block_rows=12).collect()
    assert sorted(parts) == sorted(whole) and any(r["n_links"] for r in whole)


def test_empty_tables_give_empty_results(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert find_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
