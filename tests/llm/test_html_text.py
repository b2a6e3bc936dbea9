"""Tests that main-text extraction returns the full article, without boilerplate, across synthetic page layouts."""

from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import random_sentence, table, with_conflicting_columns
from tests.support import rows
from tierline.llm.html_text import (
    ExtractionConfig,
    extract_main_text,
    extract_page_text,
)

TITLE = "A short title"
ONE, TWO, OTHER = (
    ", ".join(random_sentence((seed, part), 12) for part in range(4))
    for seed in range(3)
)
BODY = f"<p>{ONE}<h2>Part two</h2><ul><li>first<li>second</ul><blockquote><p>Quoted</blockquote><p>{TWO}</p><p>End"
ARTICLE = "\n".join([TITLE, ONE, "Part two", "first", "second", "Quoted", TWO, "End"])
LINKS = "".join(
    f'<li><a href="/{n}">{random_sentence(n, 6)}</a> |</li>' for n in range(12)
)
NOTE = random_sentence("note", 9)
COMMENTS_HTML = f"<div><b>Kim</b><p>{OTHER}</p></div>" * 6
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article><header><h1>{TITLE}</h1>
        <p>By Kim</p></header><div>{BODY}</div><footer>{NOTE}</footer><section id="comments">{COMMENTS_HTML}</section>
        </article><aside><p>{OTHER}</aside></main><form><p>{OTHER}<button>Send</button></form>""",
    "named": f"""<div class="cookieNotice">{OTHER}</div><div class="page has-sidebar"><div class="post">
        <h1><a href="/self">{TITLE}</a></h1><div class="ad-slot"><p>{OTHER}</div>{BODY}</div>
        <div id=sidebar><p>{OTHER}</div></div><div class='site_footer'>{NOTE}</div>""",
    "unnamed": f"""<div><ul>{LINKS}</ul></div><div class="a1">{NOTE}</div><div class="b"><h1>{TITLE}</h1>{BODY}</div>
        <div class="c">{COMMENTS_HTML}</div><div class="d"><p>{NOTE}</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td class="x"><h2>{TITLE}</h2>{BODY}<tr><td>{NOTE}</table>""",
    "title apart": f"""<div class="t"><h1>{TITLE}</h1></div><div class="u">{BODY}</div><div class="v">{NOTE}</div>""",
    "inside a form": f"""<form><div class="menu">{NOTE}</div><div><h1>{TITLE}</h1>{BODY}</div></form>""",
    "sections": f"""<article><h1>{TITLE}</h1><section>{BODY}</section><ul class="more">{LINKS}</ul></article>
        <article class="teaser comment"><p>{OTHER}</article><div hidden>{OTHER}</div><p>{NOTE}""",
    "bare": f"""<div><p>{NOTE}</div><div><h1>{TITLE}</h1>{BODY}</div><div>{COMMENTS_HTML}</div><div><p>{NOTE}</div>""",
    "comments as articles": f"""<article><h1>{TITLE}</h1>{BODY}<section><h2>Comments</h2>
        {COMMENTS_HTML.replace("div", "article")}</section></article>""",
    "body as an article": f"""<article><h1>{TITLE}</h1><article>{BODY}</article></article><div>{NOTE}</div>""",
    "topic classes": f"""<header><h1>Site</h1></header>
        <article class="post tag-social category-menu"><h2>{TITLE}</h2>{BODY}</article>""",
    "untitled wrapper": f"""<div class="page has-sidebar"><div class="post"><h2>{TITLE}</h2>{BODY}</div>
        <div class="sidebar"><p>{OTHER}</div></div>""",
    "main inside a form": f"""<form><div class="menu">{NOTE}</div><main><h2>{TITLE}</h2>{BODY}</main></form>""",
    "state classes": f"""<p>{NOTE}</p><div class="post comments-open"><h2>{TITLE}</h2>{BODY}</div>
        <div id="comments"><h3>Comments</h3>{COMMENTS_HTML.replace("div", "article")}</div>""",
    "layout classes": f"""<div class="layout-sidebar-right"><article><h2>{TITLE}</h2>{BODY}</article></div>""",
    "a name around the best path": f"""<div class="sidebar-right"><div><h2>{TITLE}</h2>{BODY}</div>
        <div class="sidebar"><h3>About</h3><p>{OTHER}</div></div>""",
    "own header": f"""<article><header><h2>{TITLE}</h2><p>By Kim</p></header>{BODY}</article>""",
    "section header": f"""<section><header><h2>{TITLE}</h2></header>{BODY}</section>""",
    "comments by other names": f"""<article><h1>{TITLE}</h1>{BODY}<div class="discussion"><p>{OTHER}</div>
        <div id="respond"><h3>Leave a reply</h3><p>{OTHER}</div><section id="discussion">{COMMENTS_HTML}</section>
        <div class="ad-leaderboard">{NOTE}</div></article>""",
    "main by role": f"""<div role="main"><h2>{TITLE}</h2>{BODY}</div><div><p>{OTHER}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>a = "<p>b</p>"</script></head>'
    assert (
        extract_page_text(
            f'{head}<body class="with-nav"><!-- <p>{OTHER} -->{LAYOUTS[layout]}'
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "part, text",
    [
        (
            f'<section id="side-effects"><h2>Side effects</h2><p>{NOTE}</section>',
            f"Side effects\n{NOTE}",
        ),
        (f'<section id="social-impact"><p>{OTHER}</section>', OTHER),
        (
            f'<div id="discussion"><h2>Discussion</h2><p>{OTHER}</div>',
            f"Discussion\n{OTHER}",
        ),
        (
            f"<section><header><h2>Later</h2></header><p>{NOTE}</section>",
            f"Later\n{NOTE}",
        ),
        (
            '<table><tr class="header"><th>Year<th>Sum<tr><td>2020<td>5</table>',
            "Year\nSum\n2020\n5",
        ),
        (
            '<h2>Sources</h2><ul><li><a href="/a">Study</a><li><a href="/b">Book</a></ul>',
            "Sources\nStudy\nBook",
        ),
        (f"{'<div>' * 7}<p>Deep{'</div>' * 7}", "Deep"),
    ],
    ids=lambda value: value[:24],
)
@pytest.mark.parametrize("container", ["article", 'div class="post"'])
def test_preserves_all_article_sections(container, part, text):
    page = f"<ul>{LINKS}</ul><{container}><h1>{TITLE}</h1>{BODY}</p>{part}"
    assert extract_page_text(page) == f"{ARTICLE}\n{text}"


def test_selects_tag_paths_by_fused_ratio_without_markup_hints():
    rng = Random(1)
    for _ in range(200):
        blocks = [
            [
                random_sentence(rng.random(), rng.randint(1, 60))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in "abcde"
        ]
        page = "".join(
            f"<div class={name}><p>{'<p>'.join(block)}</div>"
            for name, block in zip("abcde", blocks)
        )
        ratios = [
            (sum(map(len, block)) / len(block) * (len(block) + 1)) ** 0.5
            for block in blocks
        ]
        expected_lines = [
            text
            for block, ratio in zip(blocks, ratios)
            if ratio >= 0.55 * max(ratios)
            for text in block
        ]
        assert extract_page_text(page, ExtractionConfig(threshold=0.55)) == "\n".join(
            expected_lines
        )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#x41; &lt;i&gt;\n\t c</p>",
            "a &amp; b éA <i> c",
        ),
        (
            '<P title="a > b">un<B>brok</b>en, 1 < 2<BR/>next</i></div>',
            "unbroken, 1 < 2\nnext",
        ),
        (
            '<p>Read <a href="/x">this page</a> today.<svg><text>icon</text></svg>',
            "Read this page today.",
        ),
        ('<p>Before<svg/>, after.<span class="ad">Buy now</span>', "Before, after."),
        (
            f'<div class="ad">{OTHER}</div><article><h1>Hi</h1><p><b>Hi<br></article>',
            "Hi\nHi",
        ),
        (f"<nav>{LINKS}</nav><footer>{NOTE}</footer>", ""),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        (f'<div class="cookie-notice">{NOTE}</div>', ""),
        ("No markup at all", "No markup at all"),
        ("<p>Cut off <a href='", "Cut off"),
        ("<p>Kept<script>never closed", "Kept"),
        ('<script src="a.js"/><p>Kept', "Kept"),
        (
            '<p>A <i title="the hidden cost, class=ad">fee</i><b style="display: none">x</b><b HIDDEN>y</b>',
            "A fee",
        ),
        (
            '<p>One.<h2 id="side-effects">Side effects</h2><p>Two.',
            "One.\nSide effects\nTwo.",
        ),
        ('<p>One.<h2><a href="#next">Next</a></h2><p>Two.', "One.\nNext\nTwo."),
    ],
)
def test_decodes_entities_and_tolerates_malformed_html(html, text):
    assert extract_page_text(html) == text


def test_handles_edge_case_rows(spark):
    paragraphs = [random_sentence(seed, 10) for seed in range(5000)]
    cases = [
        (1, "u", None, ""),
        (1, "u", "", ""),
        (None, None, "<p>x", "x"),
        (None, None, "<p>x", "x"),
    ]
    cases += [
        (2, "u", "<p>".join(["", *paragraphs]), "\n".join(paragraphs)),
        (3, "u", "<div><b>" * 20_000 + "deep", "deep"),
    ]
    schema = "page_id long, url string, html string"
    pages_df = with_conflicting_columns(
        table(spark, f"{schema}, text string", [(*case[:3], "stale") for case in cases])
    )
    assert rows(extract_main_text(pages_df)) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(table(spark, schema, [])).collect() == []
