"""Test main-text extraction. All pages, hosts and comments are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ladlehouse.llm import queries
from ladlehouse.llm.html_lines import parse_page
from ladlehouse.llm.page_differencing import (
    extract_main_text,
    extract_main_lines,
    find_lcs_positions,
)
from tests.llm.samples import PAGES_SCHEMA
from tests.support import make_dataframe, values


def pages(spark, rows):
    df = make_dataframe(spark, PAGES_SCHEMA, rows)
    return df.selectExpr("*", "1 AS key", "2 AS host", "3 AS text").repartition(3)


def make_non_semantic_page(section, content):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return f"<div>Welcome to {section}</div><p>We use biscuits.<p>{content}<div>Page top</div><p>{content}, again<p>Imprint"


@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_lcs_positions_form_longest_common_subsequence(left, right):
    @cache
    def lcs_length(a, b):
        if not (a and b):
            return 0
        return (
            lcs_length(a[1:], b[1:]) + 1
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    subsequence = "".join(left[i] for i in sorted(find_lcs_positions(left, right)))
    assert len(subsequence) == lcs_length(subsequence, right) == lcs_length(left, right)


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("plain  text", "plain text"),
        (
            "<p>a &amp;lt; b &#x1F600;&nbsp;c < d\n\t<b>bo</b>ld<P>next<br>line",
            "a &lt; b 😀 c < d bold\nnext\nline",
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><!-- <p>no --><p title='a>b'>yes<style>p{}",
            "yes",
        ),
        (
            "<p>in<span class='ad'>buy <span>now</span>!</span> line<button>Send</button>",
            "in line",
        ),
        ("<p>a<!-->b<!--->c<!-- no --!>d</ no></>e", "abcde"),
        (
            "<p>a<script>no</scripts>no</script type=x><p>b<style>no</style/><p>c",
            "a\nb\nc",
        ),
        (
            "<p>a<svg><title/></svg><script src='x.js' /><p>b<iframe src=/embed/>no</iframe>",
            "a\nb",
        ),
        ("<noframes>no</noframes><datalist><option>no</datalist>a</br>b", "a\nb"),
        (
            "<p style='DISPLAY:NONE'>no<p style='visibility: hidden'>no<p style='backface-visibility:hidden'>yes",
            "yes",
        ),
        ("<p hidden>no<p style='display: none'>no<p>yes", "yes"),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>x<footer>y</footer></article>z",
            "T\nx",
        ),
        (
            "<form><div class='sidebar-left'><main><h1>T</h1><p>x</main><aside>y</aside></div></form>",
            "T\nx",
        ),
        (
            "<article><h2>T</h2><p>x</article><div id=comments><article><p>a long reader comment</article></div>",
            "T\nx",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><p>see <a href=/b>it</a>",
            "see it",
        ),
        ("<div><h1>T</h1><p>a long story</div><div>buy</div>", "T\na long story"),
        (
            "<ul><li class=menuItem>a<li>b</ul><table><tr><td class=nav>c<td>d</table><div class=cookie>e",
            "b\nd",
        ),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, "deep"),
        ("&#" + "9" * 5000 + "; <p", "�"),
    ],
    ids=lambda text: text[:12],
)
def test_extracts_single_page_text_using_markup_only(markup, expected):
    assert (
        b"\n".join(extract_main_lines(parse_page(markup), set())).decode() == expected
    )


def test_removes_boilerplate_shared_with_nearest_url_across_ranges(spark):
    sections = ("news", "shop", "sport") * 20
    rows = [
        (
            n,
            f"https://Big.example:8/{section}/{n}",
            make_non_semantic_page(section, f"Story {n}"),
        )
        for n, section in enumerate(sections)
    ]
    rows += [
        (
            100 + n,
            f"http://host{n // 2}.example/{n}#top",
            make_non_semantic_page("home", f"Story {100 + n}"),
        )
        for n in range(40)
    ]
    actual = extract_main_text(pages(spark, rows)).collect()
    assert sorted((row.page_id, row.url) for row in actual) == [row[:2] for row in rows]
    for row in actual:
        assert row.text == f"Story {row.page_id}\nStory {row.page_id}, again"
        assert (row.n_chars, row.n_shared_lines) == (len(row.text), 4)
        assert (
            row.partner_id % 3 == row.page_id % 3
            if row.page_id < 100
            else row.partner_id == row.page_id ^ 1
        )


def test_preserves_text_for_duplicates_shared_quotes_and_edge_cases(spark):
    def make_article(title):
        return f"<article><h1>{title}</h1><p>A saying that both quote.<div>Tell a friend</div></article>"

    long_page_lines = [f"Line {number}" for number in range(30_000)]
    cases = [
        (
            1,
            "http://a.example/1",
            make_article("One"),
            "One\nA saying that both quote.",
        ),
        (
            2,
            "http://a.example/2",
            make_article("Two"),
            "Two\nA saying that both quote.",
        ),
        *[(3, "http://b.example/x", "<p>Fetched twice", "Fetched twice")] * 2,
        (4, None, "<p>Same<p>Four", "Same\nFour"),
        (5, None, "<p>Same<p>Five", "Same\nFive"),
        (None, "http://c.example/1", None, ""),
        (7, "::not a url", "", ""),
        (
            8,
            "http://c.example/2",
            "<p>".join(long_page_lines),
            "\n".join(long_page_lines),
        ),
    ]
    expected_df = make_dataframe(
        spark, "page_id long, text string", [(case[0], case[3]) for case in cases]
    )
    assert values(
        extract_main_text(pages(spark, [case[:3] for case in cases])), "page_id", "text"
    ) == values(expected_df)


def test_extracts_exact_article_text_from_sample_pages(spark, large_folder):
    expected = []
    for page_id, markup in values(
        spark.read.parquet(f"{large_folder}/pages.parquet"), "page_id", "html"
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        expected.append(
            (
                page_id,
                "\n".join(
                    filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
                ),
            )
        )
    assert (
        values(queries.page_texts(spark, large_folder), "page_id", "text") == expected
    )
