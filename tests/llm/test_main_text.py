"""Tests that extraction keeps the full article and removes boilerplate. All pages are synthetic."""

import html
import re

import pytest

from demandlens.llm import queries
from demandlens.llm.main_text import BlockRules, extract_main_text
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

NEAR_GOOD_TEXT = (
    "It was the kind of day on which all of the boats stay in the harbour and wait."
)
GOOD_TEXT = " ".join([NEAR_GOOD_TEXT] * 3)
KEYWORDS = " ".join(["boats harbour weather cheap deals"] * 4)
RUSSIAN = " ".join(
    ["В такой день все лодки остаются в гавани и ждут хорошей погоды."] * 4
)
MENU = '<div><a href="/">Home</a> | <a href="/about">About us</a></div>'

PAGES = {
    "short between good": (
        f"{MENU}<p>{GOOD_TEXT}<p>Yes.<p>{GOOD_TEXT}{MENU}",
        [GOOD_TEXT, "Yes.", GOOD_TEXT],
    ),
    "short between bad": (f"{MENU}<p>Log in{MENU}<p>{GOOD_TEXT}", [GOOD_TEXT]),
    "short at the end": (
        f"<p>{GOOD_TEXT}<p>So.<p>{NEAR_GOOD_TEXT}<p>Print{MENU}",
        [GOOD_TEXT, "So.", NEAR_GOOD_TEXT],
    ),
    "headings lead in": (
        f"<p>Hi<h2>Title</h2><p>{GOOD_TEXT}<h2>More</h2>{MENU}",
        ["Title", GOOD_TEXT],
    ),
    "short in the same box": (
        f"{MENU}<div>Hi</div><div><p>First.<p>{GOOD_TEXT}<p>Last.</div><div>Print</div>",
        ["First.", GOOD_TEXT, "Last."],
    ),
    "nearly good alone": (
        f"<p>{GOOD_TEXT}{MENU}<p>{NEAR_GOOD_TEXT}{MENU}",
        [GOOD_TEXT],
    ),
    "no stop words": (
        f"<p>{GOOD_TEXT}<p>{KEYWORDS}<p>{GOOD_TEXT}",
        [GOOD_TEXT, GOOD_TEXT],
    ),
    "a brief page": (
        f"{MENU}<h1>Title</h1><p>{NEAR_GOOD_TEXT}{MENU}",
        ["Title", NEAR_GOOD_TEXT],
    ),
    "furniture": (
        f'<body class="sidebar-left"><header><h1>Site</h1></header><div>{GOOD_TEXT}</div><article>'
        f'<header><h1>Title</h1></header><p>{KEYWORDS}<div class="ad-slot">{GOOD_TEXT}</div><p>Short.'
        f'<form><p>{GOOD_TEXT}</form><p>A <a href="x">link</a> <span class="ad">Buy</span>stays.'
        f'<section id="comments"><p>{GOOD_TEXT}</section></article><aside>{GOOD_TEXT}</aside><footer>{GOOD_TEXT}',
        ["Title", KEYWORDS, "Short.", "A link stays."],
    ),
    "markup": (
        '<title>No</title><form><article><script>x = "</p><p>no"</script><!-- <p>no --><STYLE>p{}'
        "</STYLE><p title='a > b'>caf&eacute; &amp;lt; &#x1F600;\n\t 1 < 2<b>x</B><br>y<br> <br>z"
        "<p hidden>no<p style='display: none'>no<ul><li>one<li>two</ul></div>end <i",
        ["café &lt; 😀 1 < 2x y", "z", "one", "two", "end"],
    ),
    "a wrapper's name": (
        '<div class="sidebar-layout"><main>Kept.</main>No.</div>',
        ["Kept."],
    ),
    "a teaser is no article": (
        f"<p>{GOOD_TEXT}{MENU}<article>Next: fish</article>",
        [GOOD_TEXT],
    ),
    "names that only mention furniture": (
        f'<div class="content-sidebar-wrap"><article class="post comments-open"><p>{GOOD_TEXT}'
        f'<section id="related-work"><h2>Others</h2><p>{NEAR_GOOD_TEXT}<p>{KEYWORDS}</section></article>',
        [GOOD_TEXT, "Others", NEAR_GOOD_TEXT],
    ),
    "short between links in an article": (
        f"<article><p>{GOOD_TEXT}{MENU}<p>Log in{MENU}<p>{NEAR_GOOD_TEXT}{MENU}<p>The end.</article>",
        [GOOD_TEXT, NEAR_GOOD_TEXT, "The end."],
    ),
    "nothing leads into a title": (
        f"<div>{NEAR_GOOD_TEXT}</div><h1>Title</h1><p>{GOOD_TEXT}",
        ["Title", GOOD_TEXT],
    ),
    "another script": (f"{MENU}<p>{RUSSIAN}{MENU}<p>Войти", [RUSSIAN]),
    "long and deep": ("<article>" + "<div>a<p>b" * 10_000, ["a", "b"] * 10_000),
    "only a menu": (MENU, []),
    "empty": ("", []),
    "null": (None, []),
    "null again": (None, []),
}


def run_extraction(spark, pages: list, rules: BlockRules = BlockRules()) -> list:
    pages_df = spark.createDataFrame(
        [(page, "old") for page in pages], "html string, text string"
    )
    return extract_main_text(with_conflicting_columns(pages_df), rules).collect()


@pytest.fixture(scope="module")
def extracted(spark) -> dict:
    return dict(
        zip(
            PAGES,
            run_extraction(spark, [page for page, _ in PAGES.values()]),
            strict=True,
        )
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_text(extracted, name):
    expected = "\n\n".join(PAGES[name][1])
    assert (extracted[name].text, extracted[name].n_chars) == (expected, len(expected))
    assert_conflicting_columns_preserved([extracted[name]])


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []


def test_page_texts_query_extracts_sample_articles(spark, sample_tables):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, texts))

    pages = queries.read_table(spark, sample_tables, "pages").collect()
    text_by_id = dict(
        queries.page_texts(spark, sample_tables)["page_id", "text"].collect()
    )
    assert text_by_id == {
        page.page_id: extract_article_text(page.html) for page in pages
    }

    classless_pages = (re.sub(' class="[^"]*"', "", page.html) for page in pages)
    non_semantic_pages = [
        re.sub("(</?)(?:article|nav|footer)>", r"\1div>", page)
        for page in classless_pages
    ]
    matches = [
        row.text == text_by_id[page.page_id]
        for row, page in zip(run_extraction(spark, non_semantic_pages), pages)
    ]
    assert sum(matches) >= 0.9 * len(pages)


@pytest.mark.parametrize(
    ("block", "without_the_measure"),
    [
        (f'<a href="/">{GOOD_TEXT}</a>', BlockRules(max_link_density=2)),
        (KEYWORDS, BlockRules(low_stop_density=0, high_stop_density=0)),
        ("Go to the top", BlockRules(short_length=0, long_length=0)),
    ],
    ids=["links", "stop words", "length"],
)
def test_each_rule_independently_rejects_a_block(spark, block, without_the_measure):
    page = f"<p>{GOOD_TEXT}<p>{block}{MENU}"
    assert run_extraction(spark, [page])[0].text == GOOD_TEXT
    assert run_extraction(spark, [page], without_the_measure)[0].n_chars > len(
        GOOD_TEXT
    )
