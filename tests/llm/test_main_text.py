import html
import re
from collections import defaultdict
from statistics import geometric_mean
from xml.etree import ElementTree

import pytest

from crashlens.llm import main_text, queries
from crashlens.llm.main_text import extract_main_text, extract_main_blocks
from crashlens.llm.page_blocks import parse_blocks
from tests.llm.corpus import read_stored_rows
from tests.rows import table, values

FIRST_PARAGRAPH = "The river rose overnight, and by morning the old mill, long closed, stood in a foot of brown water."
SECOND = "Engineers, who arrived at noon, said that the dam would hold; residents, however, were not so sure."
BOILERPLATE_TEXT = "I was there, too, and I must say, frankly, that it was worse than this report makes it sound. Much worse!"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{n}">Section number {n}, and more.</a></li>' for n in range(30)
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>Later</h2><ul><li>Sandbags<li>Boats</ul><p>{SECOND}</p><p>End</p>"
ARTICLE_BLOCKS = ["Flood", FIRST_PARAGRAPH, "Later", "Sandbags", "Boats", SECOND, "End"]

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>{BOILERPLATE_TEXT}</p></header><nav><ul>{NAV_LINKS_HTML}</ul></nav>
        <main><article>{ARTICLE_HTML}<aside><p>{BOILERPLATE_TEXT}</p></aside><form><p>{BOILERPLATE_TEXT}</p></form></article>
        <section id="comments">{f"<article><p>{BOILERPLATE_TEXT}</p></article>" * 9}</section></main>
        <footer>{BOILERPLATE_TEXT}</footer>""",
    "named divs": f"""<div class="cookieNotice">{BOILERPLATE_TEXT}</div><div class="sidebar-layout">
        <div class="post tag-cookies">{ARTICLE_HTML}<div class="share-bar">Share this, please.</div></div>
        <div class="sidebar"><p>{BOILERPLATE_TEXT}</p></div></div>""",
    "article among more text": f"""<div><article class="has-comments">{ARTICLE_HTML}</article>
        <div class="x1">{f"<p>{BOILERPLATE_TEXT}</p>" * 9}</div></div>""",
    "no hints": f"""<div class="x1"><ul>{NAV_LINKS_HTML}</ul></div><div class="x2">Buy boots now!</div>
        <div class="x3">{ARTICLE_HTML}</div><div class="x4"><div><p>Nice one.</p></div><div><p>First!</p></div></div>
        <div class="x5">Imprint, 2024.</div>""",
    "table layout": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "page-wide form": f"<form><ul>{NAV_LINKS_HTML}</ul><div>{ARTICLE_HTML}</div></form>",
    "bare body": f"<title>Flood</title><div>Log in</div>{ARTICLE_HTML}<div>Imprint</div>",
    "article open to comments": f"""<article class="post comments-open">{ARTICLE_HTML}</article>
        <div>{f"<div class='comment'><p>{BOILERPLATE_TEXT}</p></div>" * 4}</div>""",
    "wrapper named after its sidebar": f"<div class='content-sidebar-wrap'>{ARTICLE_HTML.replace('h1', 'h2')}</div>",
    "title above such a wrapper": ARTICLE_HTML.replace(
        "</h1>", "</h1><div class='layout sidebar-right'>"
    )
    + "</div>Imprint",
    "sections with misleading ids": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>
        <section id="side-effects"><h2>Later</h2><ul><li>Sandbags<li>Boats</ul></section>
        <section id="social-impact"><p>{SECOND}</p></section><p>End</p></article>""",
    "list item that is a link": f"<ul>{NAV_LINKS_HTML}</ul><div>{ARTICLE_HTML.replace('Boats', '<a href=/b>Boats</a>')}</div>",
    "unnamed long comments": f"<div class='x1'>{ARTICLE_HTML}</div><div class='x2'>{f'<p>{BOILERPLATE_TEXT * 4}</p>' * 3}</div>",
    "long comments after an article": f"<article>{ARTICLE_HTML}</article><div>{f'<div><p>{BOILERPLATE_TEXT * 4}</div>' * 3}</div>",
    "headed article": f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1><div>By Staff</div></header>')}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_blocks(LAYOUTS[layout]) == ARTICLE_BLOCKS


def test_path_ratios_match_reference_tree_traversal():
    page = f"<div><p>{FIRST_PARAGRAPH}</p><p>{SECOND}</p><ul><li>Boats, now</li></ul><div><p>{BOILERPLATE_TEXT}</p></div></div>"
    texts_by_path = defaultdict(list)
    queue = [((), ElementTree.fromstring(page))]
    for path, node in queue:
        queue += [((*path, node.tag), child) for child in node]
        texts_by_path[*path, node.tag] += [node.text] if node.text else []

    def compute_combined_ratio(texts):
        length = sum(map(len, texts))
        punctuation_count = sum(char in ".,;!" for char in "".join(texts))
        return geometric_mean(
            [
                length,
                length / len(texts),
                1 + punctuation_count,
                1 + punctuation_count / len(texts),
            ]
        )

    expected = sorted(
        compute_combined_ratio(texts) for texts in texts_by_path.values() if texts
    )
    assert sorted(
        main_text.path_ratios(parse_blocks(page)[0]).values()
    ) == pytest.approx(expected)


def test_path_ratios_override_class_name_hints(monkeypatch):
    page = f"<div class='x1'><p>Buy boots</p></div><div class='sidebar-left'><p>{FIRST_PARAGRAPH}</p><p>{SECOND}</p></div>"
    assert extract_main_blocks(page) == [FIRST_PARAGRAPH, SECOND]
    monkeypatch.setattr(
        main_text, "path_ratios", lambda blocks: defaultdict(lambda: 10)
    )
    assert extract_main_blocks(page) == ["Buy boots"]


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a &amp;amp; b&nbsp;&#233;&#x41;\n\t c<br>d</p>", ["a &amp; b éA c d"]),
        (
            "<p>in<b>line</b> <a href='/x'>link</a>, and<!-- <p>no --> more<p><b>open<p>next",
            ["inline link, and more", "open", "next"],
        ),
        (
            "<p>a <script>s='</p>'</script><style>p{}</style>b <span hidden>x<span>y</span>z</span>c",
            ["a b c"],
        ),
        (
            "<article><p>Hi</p></article><div class='ad'>A long, long advert. Buy it, now!</div>",
            ["Hi"],
        ),
        (
            "</div></p>1 < 2 <![odd]>&#" + "9" * 5000 + ";",
            ["1 < 2 \N{REPLACEMENT CHARACTER}"],
        ),
        ("<nav>Menu</nav><ul><li><a href='/'>Home</a></ul>", []),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<p>cut short <a href='/" + "<a " * 100_000, ["cut short"]),
    ],
    ids=[
        "references",
        "inline",
        "invisible",
        "short article",
        "broken",
        "only furniture",
        "nesting",
        "cut short",
    ],
)
def test_html_parsing_matches_browser_behaviour(source, blocks):
    assert extract_main_blocks(source) == blocks


def test_query_returns_exact_text_of_article_elements(spark, medium_dir):
    def extract_article_text(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = sorted(read_stored_rows(medium_dir, "pages", "page_id", "url", "html"))
    expected = [
        (page_id, url, extract_article_text(source), len(extract_article_text(source)))
        for page_id, url, source in pages
    ]
    assert values(queries.page_articles(spark, medium_dir)) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    schema = "page_id bigint, url string, html string, text string"
    rows = [
        (1, None, None, "x"),
        (2, "u", "", "x"),
        (2, "u", "", "x"),
        (None, "u", f"<p>{FIRST_PARAGRAPH}</p>" * 20_000, "x"),
    ]
    assert values(extract_main_text(table(spark, schema, rows))) == [
        (1, None, ""),
        (2, "u", ""),
        (2, "u", ""),
        (None, "u", " ".join([FIRST_PARAGRAPH] * 20_000)),
    ]
    assert extract_main_text(table(spark, schema, [])).isEmpty()
