"""Tests for main text extraction using per-host template detection and markup heuristics.

All pages and hosts are synthetic.
"""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm.markup import Page
from panelcast.llm.page_roles import PageRoles
from panelcast.llm.templates import SiteTemplates
from panelcast.sources.tables import create_small_dataframe
from tests.llm import corpus
from tests.llm.corpus import count_value_combinations, prose


def extract_main_text(html):
    return "\n".join(block.text for block in PageRoles(Page(html)).main_blocks())


def pages(spark, rows):
    return create_small_dataframe(spark, rows, "page_id long, url string, html string")


def extract_page_texts(spark, rows):
    return dict(
        SiteTemplates().extract(pages(spark, rows)).select("page_id", "text").collect()
    )


def make_non_semantic_page(seed):
    return (
        f"<div class=c{seed}><p>Welcome to the shop</p><p>Open daily</p></div>"
        f"<div><p>{prose(seed)}</p></div><table><tr><td>Call us<td>Visit us</table>"
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p> a\n b&nbsp;&amp;&#99;&lt;p&gt; </p><P>d<b>e</b> <i>f<br>g",
            "a b &c<p>\nde f\ng",
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a < b",
            "a < b",
        ),
        (
            "<p title='a>b' lang=\"c>d\">a</div></span><ul><li>b<li>c</ul>d",
            "a\nb\nc\nd",
        ),
        (
            "<header>h</header><nav>n</nav>text<aside>s</aside><footer>f</footer>",
            "text",
        ),
        (
            "<div class='top cookieBanner'>c</div><p class=lead>text<div id=ad-1>a</div>",
            "text",
        ),
        (
            "<form><p>Search<button>Go</form>text <select><option>o</select>goes on",
            "text goes on",
        ),
        (
            "<div><a href=/>Home</a> | <a href=x>News</a></div><p>See <a href=y>it</a>",
            "See it",
        ),
        (
            "<div id=a>Buy!</div><div id=b><h1>T</h1><p>Most of it</div>Nice!",
            "T\nMost of it",
        ),
        ("<div id=b><h1>T</h1><p>Half</div>half", "T\nHalf\nhalf"),
        (
            "<div id=a><h1>A long title</h1></div><div id=b>Short</div>",
            "A long title\nShort",
        ),
        (
            "<section><h1>T</h1>Part one is long</section><section>Two",
            "T\nPart one is long\nTwo",
        ),
        ("<p hidden>a<p style='display: none'>b<p title='not hidden'>c<svg/> d", "c d"),
        (
            "out<article><header><h1>T</h1></header>in<div class=comments>c</div></article>",
            "T\nin",
        ),
        (
            "<main>text<section id=comments><article>c</article></section></main>out",
            "text",
        ),
        (
            "<form><div class=has-sidebar><article><h1>T</h1>text</article>x</div></form>",
            "T\ntext",
        ),
        ("<form><div class=menu>m</div><div><h1>T</h1>text</div></form>", "T\ntext"),
        (
            "<div class=sidebar-wrap><h1>T</h1>text<div class=sidebar>s</div></div>",
            "T\ntext",
        ),
        ("<div class=widget><article><h2>T</h2>text</article></div>", "T\ntext"),
        (
            "<div class='page no-ads'><article class='tag-social'>text</article></div>",
            "text",
        ),
        (
            "<h1>T</h1>text<div class=sidebar><article>a much longer teaser</article>",
            "T\ntext",
        ),
        ("<div class=header><h1>Site</h1>its motto</div>", ""),
        ("<div id=comments><article>only a comment</article></div>", ""),
        ("<div role='main'>text</div><div>other</div>", "text"),
        ("<p>cut off <a href='x", "cut off"),
    ],
)
def test_extracts_main_text_from_markup(source, text):
    assert extract_main_text(source) == text


@given(
    st.lists(st.sampled_from([*"<>/='&", "p", "div", "h1", "a ", "<!--", "svg", " x"]))
)
def test_blocks_are_nonempty_and_trimmed_for_any_input(parts):
    blocks = extract_main_text("".join(parts)).splitlines()
    assert all(block and block == " ".join(block.split()) for block in blocks)


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a b='", "<script ", "<!--", "</p>", "<", "<a =  "]
)
def test_parses_long_malformed_pages_in_one_pass(unit):
    assert extract_main_text("start" + unit * 100_000).startswith("start")


def test_removes_repeated_subtrees_per_host_regardless_of_class(
    spark, without_broadcasts
):
    url_prefixes = [
        "http://shop.example/",
        "HTTPS://user@Shop.example:8080?q=",
        "shop.example/",
    ]
    rows = [
        (n, f"{url_prefixes[n % 3]}{n}", make_non_semantic_page(n)) for n in range(4)
    ]
    rows += [
        (n, f"http://other{n}.example/", make_non_semantic_page(n))
        for n in range(4, 10)
    ]
    texts = extract_page_texts(spark, rows)
    assert [texts[n] for n in range(4)] == [prose(n) for n in range(4)]
    assert texts[9] == f"Welcome to the shop\nOpen daily\n{prose(9)}\nCall us\nVisit us"


def test_removes_article_blocks_only_if_shared_by_nearly_all_articles(spark):
    def make_article(n):
        return f"<article><p>{prose(n)}{'<p>A famous quote' * (n < 5)}<p>Tell a friend</article>"

    texts = extract_page_texts(
        spark, [(n, f"//news.example/{n}", make_article(n)) for n in range(10)]
    )
    assert texts == {n: prose(n) + "\nA famous quote" * (n < 5) for n in range(10)}


def test_removes_rotating_ads_but_keeps_repeated_article(spark):
    def make_page(n):
        return f"<div>Offer {n % 10}</div><div><p>{prose(min(n, 50))}</p></div>"

    texts = extract_page_texts(
        spark, [(n, f"//news.example/{n}", make_page(n)) for n in range(60)]
    )
    assert [texts[n] for n in range(50)] == [prose(n) for n in range(50)]
    assert all(texts[n].endswith(prose(50)) for n in range(50, 60))


def test_duplicate_pages_are_not_treated_as_template(spark):
    rows = [
        (n, f"http://shop.example/{n}", make_non_semantic_page(min(n, 4)))
        for n in range(60)
    ]
    assert extract_page_texts(spark, rows) == {n: prose(min(n, 4)) for n in range(60)}


def test_handles_edge_case_rows(spark, without_broadcasts):
    rows = [(1, "http://a.example", None), (2, "", ""), *[(None, None, "<p>text")] * 5]
    result_df = SiteTemplates().extract(
        corpus.with_clashing_columns(pages(spark, rows))
    )
    corpus.assert_columns_passed_through(result_df)
    assert count_value_combinations(result_df, "page_id", "text") == {
        (1, ""): 1,
        (2, ""): 1,
        (None, "text"): 5,
    }
    assert extract_page_texts(spark, []) == {}
