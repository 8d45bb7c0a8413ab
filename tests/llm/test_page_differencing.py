import html
import re
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from poolstay.llm import queries
from poolstay.llm.html_lines import extract_lines
from poolstay.llm.page_differencing import longest_common_subsequence, extract_main_text
from tests.llm.support import (
    make_near_duplicate,
    generate_prose,
    assert_rows_equal,
    make_df_with_conflicting_columns,
)

SEQUENCES = st.lists(st.integers(0, 4), max_size=14)


def run_extraction(spark, rows):
    ids, urls, pages = zip(*rows) if rows else ((), (), ())
    columns = {"page_id": pa.array(ids, pa.int64()), "url": pa.array(urls, pa.string())}
    return extract_main_text(
        make_df_with_conflicting_columns(
            spark, **columns, html=pa.array(pages, pa.string())
        )
    )


def make_unlabelled_page(paragraphs):
    """Build a synthetic page with no semantic markup to identify its boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div class=x1>Example Daily</div><div>We use biscuits</div><div>{body}</div><p>All rights reserved</p>"


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_is_longest_common_subsequence(first, second):
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        return max(
            lcs_length(a - 1, b),
            lcs_length(a, b - 1),
            lcs_length(a - 1, b - 1) + (first[a - 1] == second[b - 1]),
        )

    pairs = longest_common_subsequence(first, second)
    assert len(pairs) == lcs_length(len(first), len(second))
    assert all(first[a] == second[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<P>a <b>b</b>c\n d<br>e<p>&lt;i&gt; &amp;amp; &#233; 1 < 2",
            ["a bc d e", "<i> &amp; é 1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><!-- <p>no --><p title="a>b">yes<style>p{}',
            ["yes"],
        ),
        (
            "<nav><ul><li>a<li>b</nav><form>f</form><p class='cookie-notice'>c<p>kept<p hidden>h",
            ["kept"],
        ),
        (
            "<div class='has-sidebar'><p>kept</p><div id=comments><article>reply</article></div></div>",
            ["kept"],
        ),
        (
            "<header><h1>site</h1></header>out<article><header><h1>head</h1>by me</header>in</article>",
            ["head", "in"],
        ),
        (
            "<h1>head</h1><div>out</div><main><p>in <svg/>it<svg><text>no</text></svg></main>",
            ["head", "in it"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>Back</a></div><p>See <a href=/c>this</a> page",
            ["See this page"],
        ),
        (
            "<div>tip</div><div><h1>head</h1><p>a longer story</div><div><p>nice!</div>",
            ["head", "a longer story"],
        ),
        (
            "<div><h1>head</h1><p>lead</div><div><p>a longer story</div>",
            ["head", "lead", "a longer story"],
        ),
        ("<div>" * 20_000 + f"deep&#{'9' * 5000};" + "<a b='" * 20_000, ["deep\ufffd"]),
    ],
    ids=[
        "blocks",
        "unshown",
        "furniture",
        "comments",
        "headers",
        "main",
        "links",
        "region",
        "no region",
        "malformed",
    ],
)
def test_extract_lines(page, lines):
    assert [line.text for line in extract_lines(page)] == lines


@pytest.mark.parametrize(
    "page",
    [
        "<form id=page><p>Search<article><h1>head</h1><p>story<form><p>Vote</form></article><p>Log in</form>",
        "<article><h1>head</h1><p>story</p><form><article>Preview</article></form></article>",
        "<article><h1>head</h1><p>story</article><form class=reply><article>Preview</article></form>",
        "<article class='post category-social tag-ads'><h1>head</h1><p>story<p class=tag-menu>More</article>",
    ],
    ids=["page in a form", "form in the article", "reply form", "topics"],
)
def test_article_is_not_misclassified_as_boilerplate(page):
    assert [line.text for line in extract_lines(page)] == ["head", "story"]


def test_removes_unlabelled_boilerplate_by_diffing_neighbouring_pages(spark):
    articles = [
        [generate_prose(10 * page + line, 30) for line in range(5)]
        for page in range(40)
    ]
    articles[11] = articles[12] = articles[10]
    articles[21] = [make_near_duplicate(articles[20][0], 0, 1), *articles[20][1:]]
    articles[31][2] = articles[30][2]
    articles[35] = ["Brief."]
    rows = [
        (i, f"https://News.example.com/{i:03}", make_unlabelled_page(article))
        for i, article in enumerate(articles)
    ]
    rows.append((99, "https://other.example.com/001", make_unlabelled_page(["alone"])))
    expected = [(i, "\n".join(article)) for i, article in enumerate(articles)]
    expected.append((99, "Example Daily\nWe use biscuits\nalone\nAll rights reserved"))
    assert_rows_equal(run_extraction(spark, rows).select("page_id", "text"), expected)


def test_handles_edge_case_rows(spark):
    url = "http://example.org/a"
    many_lines = [f"line {number}" for number in range(20_000)]
    make_page = "<article><p>a shared quote<p>story number {}</p><div>Print this</div></article>".format
    cases = [
        (1, url, None, ""),
        (2, url, "", ""),
        (3, None, "<p>no address 😀", "no address 😀"),
        (None, "::", "plain", "plain"),
        (4, url, make_page(1), "a shared quote\nstory number 1"),
        (4, url, make_page(1), "a shared quote\nstory number 1"),
        (4, url, make_page(2), "a shared quote\nstory number 2"),
        (5, f"{url}/long", "<p>".join(many_lines), "\n".join(many_lines)),
    ]
    assert_rows_equal(
        run_extraction(spark, [case[:3] for case in cases]),
        [(i, url, text, len(text)) for i, url, _, text in cases],
    )
    assert run_extraction(spark, []).count() == 0


def test_query_extracts_articles_from_sample_pages(spark, sample):
    expected = []
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.main_texts(spark, sample), expected)
