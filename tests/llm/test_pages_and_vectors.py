"""Web pages, their archives and vector search over small made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from hostlens.llm import pages
from hostlens.llm.pages import main_text, text_lines
from hostlens.llm.vectors import nearest_vectors
from hostlens.llm.warc import archived, read_archives


def test_archives_give_back_every_page(spark):
    large = "<p>é" + "x" * 1000
    rows = [(1, "http://a/1", large), (2, None, large), (3, "http://a/ü", "small"), (4, "http://a/4", "small"), (5, "", None), (6, "http://b", large)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = archived(table)
    found = {r.page_id: r for r in read_archives(archives).collect()}
    for page_id, _, html in rows:
        raw = (html or "").encode()
        r = found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        repeats = html == large and page_id != 6
        assert (r.record_type, r.refers_to) == (("revisit", 6) if repeats else ("response", None))
        assert r.payload is None if repeats else bytes(r.payload) == raw
    assert len(found) == len(rows)
    assert read_archives(archived(table.where("page_id < 0"))).count() == 0


def test_main_text_leaves_the_site_out(spark):
    menu = "<div>Home of the daily paper</div><div>All rights belong to us</div>"
    rows = [(k, f"http://site/news/{k}", f"{menu}<div>Story number {k} &amp; its\n  end</div><div>More of {k}</div>") for k in range(4)]
    marked = "<nav>Menu</nav><article><h1>Title</h1><p>One<br>two</p><script>x()</script><div class='comments'>No</div></article><footer>F</footer>"
    rows += [(10, "http://other/1", marked), (11, None, None), (12, "http://alone/", "<p>Only &lt;this&gt;"), (13, "", "")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {
        **{k: f"Story number {k} & its end\n\nMore of {k}" for k in range(4)},
        10: "Title\n\nOne two",
        11: "",
        12: "Only <this>",
        13: "",
    }


def test_marked_pages_are_compared_too(spark):
    site = "<p>Read by all of the town</p>"
    stories = {k: f"Story {k} is told at some length" for k in range(4)}
    rows = [(k, f"http://site/{k}", f"<main>{site}<p>{story}</p></main>") for k, story in stories.items()]
    rows.append((10, "http://plain/", "<div>A long story in plain blocks</div><div>with its end</div><article>Teaser</article>"))
    version = "<article><p>The same long text</p><p>Version {}</p></article>"
    rows += [(k, f"http://versions/{k}", version.format(k)) for k in range(20, 24)]
    quoted = "<article><p>{0} begins here, and so on</p><p>A quoted line</p><p>{0} ends here, after all</p></article>"
    rows += [(k, f"http://quotes/{k}", quoted.format(k)) for k in range(30, 34)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {
        **stories,
        10: "A long story in plain blocks\n\nwith its end\n\nTeaser",
        **{k: f"The same long text\n\nVersion {k}" for k in range(20, 24)},
        **{k: f"{k} begins here, and so on\n\nA quoted line\n\n{k} ends here, after all" for k in range(30, 34)},
    }


def test_ordinary_words_in_names_keep_article_text():
    kept = ['section id="related-work"', 'h2 id="search-methods"', 'div id="share-of-votes"', 'p class="notice-period"', 'section id="comments"']
    gone = ['div class="wide related"', 'div id="comments"', 'div role="navigation"', "aside"]
    for tag in [*kept, *gone]:
        lines = text_lines(f"<article><p>First</p><{tag}>Held</{tag.split()[0]}><p>Last</p></article>")
        assert [line for line, _ in lines] == (["First", "Held", "Last"] if tag in kept else ["First", "Last"]), tag


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<form><div>Menu</div><article><p>Text</p></article></form>", ["Menu", "Text"]),
        ("<body><form id=all><div>One</div><div>Two</div></form></body>", ["One", "Two"]),
        ("<p>Text</p><form><label>Mail</label></form><p>More</p>", ["Text", "More"]),
        ("<div><nav><ul><li>Menu</ul></div><div>Text</div>", ["Text"]),
        ("<nav><a>Menu</a><h1>Title</h1><div>Text</div>", ["Title", "Text"]),
        ("<article><p>One<button>Share</p><p>Two</p></article>", ["One", "Two"]),
        ("<div class=ad><section><div>Buy</section></div><p>Text", ["Text"]),
        ("<aside><article>Teaser</article></aside><article>Text</article>", ["Text"]),
        ("<div><span class=ad>Buy</div><div>Text</div>", ["Text"]),
    ],
)
def test_asides_end_where_they_should(html, expected):
    assert [line for line, _ in text_lines(html)] == expected


@pytest.mark.parametrize("limit", [pages.ALIGNED_BITS, 4])
def test_common_lines_are_a_longest_common_subsequence(monkeypatch, limit):
    monkeypatch.setattr(pages, "ALIGNED_BITS", limit)
    draw = np.random.default_rng(2)
    for _ in range(300):
        own, other = (draw.integers(0, 5, draw.integers(0, 14)) for _ in range(2))
        longest = np.zeros((len(own) + 1, len(other) + 1), int)
        for i, a in enumerate(own):
            for j, b in enumerate(other):
                longest[i + 1, j + 1] = longest[i, j] + 1 if a == b else max(longest[i, j + 1], longest[i + 1, j])
        places = pages.common_lines(own, other)
        rest = iter(other.tolist())
        assert len(places) == longest[-1, -1]
        assert all(np.diff(places) > 0) and all(own[i] in rest for i in places)


def test_nearest_vectors(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    vectors = centres[draw.integers(0, 12, 1500)] + 0.4 * draw.normal(size=(1500, 16))
    vectors[7] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    queries = table.where("id % 20 = 0")

    def best(query: int) -> list[int]:
        scores = np.einsum("d,vd->v", vectors[query], vectors)
        return [int(i) for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]

    exact = nearest_vectors(table, queries, share=1.0).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in exact] == [i for q in range(0, 1500, 20) for i in best(q)]
    found = nearest_vectors(table, queries).collect()
    hits = sum(r.vec_id in best(r.query_id) for r in found)
    assert hits >= 0.9 * len(exact)
    assert nearest_vectors(table.where("id < 0"), queries).count() == 0
    assert nearest_vectors(table.where("id < 5"), queries.where("id = 0")).count() == 4
