"""Tests for main-text extraction from synthetic web pages."""

import re
from collections import Counter
from functools import cache
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careloop.llm.pages import extract_main_text
from careloop.llm.pages.alignment import longest_common_subsequence
from careloop.llm.pages.differencing import select_content_lines
from careloop.llm.pages.lines import extract_visible_lines
from careloop.llm.queries import page_texts, read_table
from tests.llm.corpus import make_text, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"


@settings(deadline=None)
@given(st.text("abc", max_size=14), st.text("abcd", max_size=14))
def test_alignment_is_longest_common_subsequence(first, second):
    @cache
    def lcs_length(i, j):
        if i == len(first) or j == len(second):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if first[i] == second[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    indices = longest_common_subsequence(first, second)
    second_iter = iter(second)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(first[n] in second_iter for n in indices)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <![ <!-- &# &amp x p h1 <p> </p> <li> <header> <main> </div> <div> <script> <svg/>".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line.text == line.text.strip() != ""
        for line in extract_visible_lines("".join(fragments))
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>t</title><script>a='</p>'</script><p> a&amp;b &#233;\n c<b>d</b><br>e<p>f",
            ["a&b é cd", "e", "f"],
        ),
        (
            "<nav>n</nav><div class='top-ad'>x</div><div>kept</div><form>f</form><p hidden>h</p><footer>f</footer>",
            ["kept"],
        ),
        (
            "<ul><li><a href=x>Home</a> | <a href=y>More</a></ul><p>See <a href=z>this</a></p>",
            ["See this"],
        ),
        (
            "<div>out</div><article><header><h1>T</h1>by me</header><p>a<section id=comments><p>c</section></article>",
            ["T", "a"],
        ),
        (
            "<form><div class=with-sidebar><h1>T</h1><p>the text</p><aside>s</aside></div></form>",
            ["T", "the text"],
        ),
        (
            "<main><h1>T</h1><article><p>the text</p></article><div>more</div></main>",
            ["T", "the text"],
        ),
        (
            "<article><pre>x <span class=comment>a remark</span></pre><h2 id=related-work>R</h2></article>",
            ["x a remark", "R"],
        ),
        (
            "<article class='post has-comments'><h1>T</h1><p>the text</p></article>",
            ["T", "the text"],
        ),
        ("<div>" * 5_000 + "deep &#" + "9" * 5_000, ["deep �"]),
    ],
    ids=range(9),
)
def test_selects_content_from_markup_alone(html, expected):
    assert select_content_lines(extract_visible_lines(html), set()) == expected


def test_removes_unmarked_boilerplate_by_diffing_against_nearest_url(spark):
    def make_page(n, host, section):
        return (
            n,
            f"https://{host}/{section}/{n}",
            f"<p>Welcome to {section}</p><p>{make_text(n, 8)}</p><div>All about {host}</div>",
        )

    sites = [
        ("big.example", "news"),
        ("BIG.example", "sport"),
        ("small.example", "news"),
    ]
    rows = extract_main_text(
        spark.createDataFrame(
            [make_page(n, *sites[n % 3]) for n in range(90)], PAGE_SCHEMA
        )
    ).collect()
    assert {row.page_id: row.text for row in rows} == {
        n: make_text(n, 8) for n in range(90)
    }
    assert len(rows) == 90 and all(
        row.paired_page_id % 3 == row.page_id % 3 and row.n_shared_lines == 2
        for row in rows
    )


def test_preserves_article_text_for_duplicate_pages_and_shared_quotes(spark):
    def make_article(title):
        return f"<article><h1>{title}</h1><p>A quotation.</p><p class=x>Print this page</p></article>"

    bodies = [
        make_article("One"),
        make_article("One"),
        make_article("Two"),
        "<p>plain copy</p>",
        "<p>plain copy</p>",
    ]
    pages = [
        (n, f"http://{'ab'[n > 2]}.example/{n}", html) for n, html in enumerate(bodies)
    ]
    texts = [
        row.text
        for row in sorted(
            extract_main_text(spark.createDataFrame(pages, PAGE_SCHEMA)).collect()
        )
    ]
    assert texts[0].startswith("One\nA quotation.")
    assert texts[1:] == [
        "One\nA quotation.",
        "Two\nA quotation.",
        "plain copy",
        "plain copy",
    ]


def test_extracts_articles_from_sample_pages(spark, data_dir):
    source, expected = str(data_dir / "sf0.1"), []
    for page in read_table(spark, source, "pages").collect():
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        lines = (
            " ".join(unescape(block.replace("<b>", "")).split()) for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(row[:4] for row in page_texts(spark, source).collect()) == sorted(
        expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "\n".join(make_text(n, 5) for n in range(5_000))
    rows = [
        (1, None, "a"),
        (2, None, "a\nb"),
        (None, "::", "c"),
        (3, "http://x/", None),
        (4, "http://x/", ""),
        *[(5, "y/1", long_text)] * 2,
    ]
    pages = spark.createDataFrame(
        [(n, url, text and text.replace("\n", "<p>")) for n, url, text in rows],
        PAGE_SCHEMA,
    )
    pages = with_clashing_columns(pages, "text", "range", "side", "address")
    assert Counter(row[:3] for row in extract_main_text(pages).collect()) == Counter(
        (n, url, text or "") for n, url, text in rows
    )
    assert extract_main_text(pages.limit(0)).collect() == []
