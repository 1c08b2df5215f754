"""Tests for HTML main-text extraction. All pages, including malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.llm.html_extraction import extract_main_text, vote_on_paths
from fitwright.llm.html_pages import Page
from fitwright.sources.small_tables import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted_rows

BODY_HTML = "<h1>Tides</h1><p>The sea <a href=/x>rises</a>\n twice a <b>day</b>.</p><p>Fish &amp; crabs"
EXPECTED_TEXT = "Tides\nThe sea rises twice a day.\nFish & crabs"
LINKS_HTML = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5))
COMMENTS_HTML = "<p>" + "What a read. " * 30 + "</p>"
SEMANTIC_PAGE = f"""<!DOCTYPE html><head><title>Site</title><style>p {{}}</style>
    <script>write("</p><p>no")</script></head><header><h1>Site</h1></header><nav>{LINKS_HTML}</nav>
    <main><article>{BODY_HTML}<div class="ad-slot">Buy</div><aside>Also</aside><form>Mail</form>
    <footer>Tags</footer></article><section id="comments"><article>{COMMENTS_HTML}</article></section>
    </main><footer>Imprint</footer>"""
DIV_LAYOUT_PAGE = f"""<div class="page has-sidebar"><div class="cookieNotice">We use cookies</div>
    <div class="x1"><ul>{LINKS_HTML}</ul>{BODY_HTML}<!-- <p>no</p> --><span hidden>no</span></div>
    <div class="sidebar">{COMMENTS_HTML}</div></div>"""
OBFUSCATED_PAGE = f"""<div class=q1><div class=q2>{BODY_HTML}<div class=q3><a href=/ad>Buy now</a></div>
    <p>{"More. " * 40}</div><div class=q4><div>{COMMENTS_HTML}</div><div>{COMMENTS_HTML}</div></div></div>"""
FORM_WRAPPED_PAGE = f"<form><table><tr><td><ul>{LINKS_HTML}</ul><td class=content-sidebar-wrap>{BODY_HTML}</form>"


def extract_first_container_text(html: str) -> str:
    page = Page(html)
    return page.text_at(page.containers()[0].path) if page.containers() else ""


def pages(spark, rows):
    schema = "page_id bigint, url string, html string"
    return with_conflicting_columns(create_local_df(spark, rows, schema))


@pytest.mark.parametrize(
    "html", [BODY_HTML, SEMANTIC_PAGE, DIV_LAYOUT_PAGE, FORM_WRAPPED_PAGE]
)
def test_extracts_article_without_boilerplate(html):
    assert extract_first_container_text(html) == EXPECTED_TEXT


def test_excludes_ads_and_long_comments_with_obfuscated_classes():
    assert (
        extract_first_container_text(OBFUSCATED_PAGE)
        == f"{EXPECTED_TEXT}\n{'More. ' * 40}".strip()
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<P TITLE='a>b'>1 < 2 &lt;p&gt; &#233;&#x1F600; &amp;amp;",
            "1 < 2 <p> é😀 &amp;",
        ),
        ("<p><b>one<br><p>t</b>wo</i></div><ul><li>a<li>b</ul>", "one\ntwo\na\nb"),
        (
            "<article><header><h1>A</h1></header><section>b</section><section>c",
            "A\nb\nc",
        ),
        ("<p><a href=x>only a link</a><svg/><script>never closed", "only a link"),
        ("<nav>menu</nav><div class=ad>Buy</div><article></article>", ""),
        (
            "<h2 id=related-work>Related</h2><pre>x <i class=comment># y</i>",
            "Related\nx # y",
        ),
        (f"<article><div><h1>A</h1>{'b' * 300}</div><p>c", f"A\n{'b' * 300}\nc"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_preserves_text_in_malformed_html(html, text):
    assert extract_first_container_text(html) == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("< > </ / = \" ' <!-- --> & p a li td div nav script".split())
    )
)
def test_parses_arbitrary_markup(fragments):
    assert (
        extract_first_container_text("".join(fragments))
        == extract_first_container_text("".join(fragments)).strip()
    )


def test_host_consensus_overrides_outlier_page_and_supports_multiple_templates(spark):
    def make_article_html(n: int, n_words: int) -> str:
        return f"<div class='t n-{n}'>{'word ' * n_words}</div><div class=u>{'teaser ' * 9}</div>"

    rows = [
        (n, f"https://Example.org:8/{n}", make_article_html(n, 50 if n else 2))
        for n in range(6)
    ]
    rows += [
        (n, "http://example.org/blog", f"<section>post {n}</section>") for n in (6, 7)
    ]
    rows += [
        (8, "http://example.org/", "<p>unique</p>"),
        (9, "http://example.net/", make_article_html(9, 2)),
    ]
    pages_df = pages(spark, rows)
    consensus_paths = ["body/div.n-#.t", "body/section"]
    assert collect_sorted_rows(vote_on_paths(pages_df)) == [
        ("example.org", consensus_paths, [])
    ]
    actual = collect_sorted_rows(
        extract_main_text(pages_df), "page_id", "text", "by_consensus"
    )
    assert actual[0] == (0, "word word", True) and actual[7] == (7, "post 7", True)
    assert actual[8] == (8, "unique", False) and actual[9][1].startswith("teaser")


def test_removes_repeated_boilerplate_unless_pages_are_duplicates(spark):
    def make_article_html(text: str) -> str:
        return f"<article><p class=a>{text}</p><div class=b>Join us</div><h2 class=c>End</h2>"

    rows = [
        (n, "http://example.org/", make_article_html("news " * n)) for n in (1, 2, 3)
    ]
    rows += [(n, "http://example.net/", make_article_html("same")) for n in (4, 5, 6)]
    texts = dict(
        collect_sorted_rows(extract_main_text(pages(spark, rows)), "page_id", "text")
    )
    assert (texts[1], texts[4]) == ("news\nEnd", "same\nJoin us\nEnd")


def test_handles_edge_case_rows_and_does_not_truncate_long_pages(spark):
    long_html = "<article>" + "<p>line</p>" * 50_000
    rows = [
        (1, None, None),
        (2, "no url", ""),
        *[(3, None, "x")] * 2,
        (4, "", long_html),
    ]
    rows.append((None, "", "y"))
    texts = collect_sorted_rows(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    )
    assert texts[:5] == [(None, "y"), (1, ""), (2, ""), (3, "x"), (3, "x")]
    assert texts[5] == (4, "\n".join(["line"] * 50_000))
