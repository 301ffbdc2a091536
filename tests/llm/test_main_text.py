"""Tests for main-text extraction. The HTML pages are synthetic, and some are intentionally malformed."""

import html
import re

import pytest

from buyerscope.llm.main_text import extract_main_text
from buyerscope.llm.queries import page_texts
from tests.llm.corpus import make_df_with_extra_columns, random_text, read_rows

SCHEMA = "page_id long, url string, html string"
ONE = random_text(1, 80)
TWO = random_text(2, 70)
NOISE = random_text(3, 25)
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(6))
BOILERPLATE = (
    f'<header><h1>Site</h1></header><nav>{LINKS}</nav><div class="top cookieBanner">{NOISE}</div><aside>{ONE}</aside>'
    f'<form><p>{NOISE}</p><input></form><section id="comments"><article><p>{ONE}{TWO}</article></section>'
)

CASES = {
    "null": (None, []),
    "empty": ("", []),
    "plain text": ("1 < 2 and\n 3 > 2", ["1 < 2 and 3 > 2"]),
    "only furniture": (f"{BOILERPLATE}<ul>{LINKS}</ul><footer>{NOISE}", []),
    "short article": (
        f"{BOILERPLATE}<article><h1>Hi</h1><p>Of.</p></article><div>{ONE}</div>",
        ["Hi", "Of."],
    ),
    "references": (
        "<p>a&amp;lt; &eacute;&#x1F600;&nbsp; &#" + "9" * 5_000,
        ["a&lt; é😀 \ufffd"],
    ),
    "inline markup": ("<p><b>b</b>c<br>d<br> <br>e", ["bc d", "e"]),
    "scripts": (
        '<title>t</title><script>"</p>"</script><p title="a>b">x<!-- <p>c -->y<style>z',
        ["xy"],
    ),
    "boxes without names": (
        f"<div><ul>{LINKS}</ul></div><div><p>{NOISE}</div>"
        f"<div><h2>Head</h2><p>{ONE}<p>{TWO}<p>End.</div><div><p>{NOISE}</div>",
        ["Head", ONE, TWO, "End."],
    ),
    "links part the bodies": (
        f"<p>{NOISE}<ul>{LINKS}</ul><p>{ONE}<p>{TWO}<ul>{LINKS}</ul><p>Legal",
        [ONE, TWO],
    ),
    "two bodies": (
        f"<div><p>{ONE}</div><div><p>Buy now</div><div><p>{TWO}</div>",
        [ONE, TWO],
    ),
    "titled sections": (
        f"<div><section><h1>Head</h1><p>{ONE}</section>{f'<section><p>{TWO}</section>' * 3}"
        f"<section><p>End.</section></div><div><p>{NOISE[:99]}</div>",
        ["Head", ONE, TWO, TWO, TWO, "End."],
    ),
    "short sections": (
        f"<section><p>Lead.</section><section><p>{ONE}</section><section><p>End.</section><div><p>Legal</div>",
        ["Lead.", ONE, "End."],
    ),
    "boxes up to a list of links": (
        f"<div><div><p>{ONE}</div><div><div><p>End.</div></div><ul>{LINKS}</ul><div><p>Legal</div></div>",
        [ONE, "End."],
    ),
    "outermost boxes after the title": (
        f"<div><h1>Head</h1><p>{ONE}</div><div><p>Short.</div><div><p>{TWO}</div><div><p>End.</div>",
        ["Head", ONE, "Short.", TWO, "End."],
    ),
    "outermost boxes with headings": (
        f"<div><h2>First</h2><p>{ONE}</div><div><h2>Second</h2><p>End.</div><div><p>Legal</div>",
        ["First", ONE, "Second", "End."],
    ),
    "sections beyond a table of contents": (
        f"<section><h1>Head</h1><p>{ONE}</section><ul>{LINKS}</ul><section><p>{TWO}</section><section><p>End.",
        ["Head", ONE, TWO, "End."],
    ),
    "boxes as paragraphs": (
        f"<div><div>{ONE}</div><div>Short.</div></div>",
        [ONE, "Short."],
    ),
    "title in a box": (f"<div><h1>Head</h1></div><div><p>{ONE}</div>", ["Head", ONE]),
    "tables": (
        f"<table><tr><td><p>{NOISE}<td><p>{ONE} {TWO}<table><tr><td>1<td>2",
        [f"{ONE} {TWO}", "1", "2"],
    ),
    "tie": ("<div><p>first</div><div><p>other</div>", ["first"]),
    "furniture within": (
        '<article><header><h1><a href="/">Head</a></h1></header>'
        f'<section><p>{ONE}<p><a href="/">Source</a><p>{TWO}</section>'
        f'<div class="ad">{NOISE}</div><section><p>End.</section><article>{NOISE}</article><p hidden>x</article>',
        ["Head", ONE, "Source", TWO, "End."],
    ),
    "wrappers": (
        f'<form><div class="sidebar-left"><h1>Head</h1><p class="has-ads">{ONE}</div></form>',
        ["Head", ONE],
    ),
    "long and deep": (
        "<article>"
        + "<p><b>word" * 30_000
        + "<div>" * 20_000
        + "end<a "
        + '<a x="' * 20_001,
        ["word"] * 30_000 + ["end"],
    ),
}


@pytest.fixture(scope="module")
def extracted(cluster):
    rows = [(None, name, page) for name, (page, _) in CASES.items()]
    return extract_main_text(
        make_df_with_extra_columns(
            cluster, [*rows, (1, None, "twice"), (1, None, "twice")], SCHEMA
        )
    ).collect()


@pytest.mark.parametrize("name", CASES)
def test_main_text(extracted, name):
    assert [row.text for row in extracted if row.url == name] == [
        "\n\n".join(CASES[name][1])
    ]


def test_preserves_duplicate_rows_and_handles_empty_input(spark, extracted):
    assert [tuple(row) for row in extracted if row.page_id] == [(1, None, "twice")] * 2
    assert (
        extract_main_text(make_df_with_extra_columns(spark, [], SCHEMA)).collect() == []
    )


def test_extracts_article_text_from_stored_pages(spark, retail_dir):
    texts = {row.page_id: row[2:] for row in page_texts(spark, retail_dir).collect()}
    for page in read_rows(retail_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        paragraphs = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        expected = "\n\n".join(filter(None, paragraphs))
        assert texts[page["page_id"]] == (expected, len(expected))
