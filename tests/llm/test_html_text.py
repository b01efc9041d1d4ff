"""Main text of small pages made up for the test, and of whole tables against their markup."""

import html
import re
import time

import pytest

from dualsite.llm import html_text

ARTICLE = "<h1>Head &amp; line</h1><p>First\n  part, with <b>bold</b> and <a href='/x'>a link</a>.<p>Second&nbsp;part."
TEXT = "Head & line\nFirst part, with bold and a link.\nSecond part."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("   ", ""), ("plain  words", "plain words"), ("a < b", "a < b"),
    (f"<nav><a>Menu</a></nav><article>{ARTICLE}</article><footer>Foot, long. Very, very long.</footer>", TEXT),
    (f"<body><header>Site, name.</header><div class='cookie-notice'>We, use. Cookies, here.</div>"
     f"<div id=content>{ARTICLE}</div><div class='sidebar'>Side, bar. Text.</div></body>", TEXT),
    (f"<main>{ARTICLE}<form>Mail, me.</form><section id='comments'><p>Nice, one. Thanks!</p></section></main>", TEXT),
    (f"<article>{ARTICLE}<p>{'Long, long. ' * 40}</p><ul><li>Tea<li>Milk</ul><table><tbody><tr><td>Four</td></tr>"
     "</tbody></table><ul><li><a>Menu</a></ul></article>",
     f"{TEXT}\n{('Long, long. ' * 40).strip()}\nTea\nMilk\nFour\nMenu"),
    ("<title>t</title><style>p{}</style><script>x='</p>, <p>long. text.'</script><p>Only, this.", "Only, this."),
    ("<ul><li><a>One</a><li><a>Two</a></ul><p>Body text, of a page.</p>", "Body text, of a page."),
    ("<p>open <b title='a>b'>quote", "open quote"), ("<!-- never closed <p>x", ""), ("<script>x", ""),
])
def test_pages(spark, page, text):
    docs = spark.createDataFrame([(1, page, 5)], "page_id long, html string, text int")
    assert html_text.extract_pages(docs).first().text == text


LONG = "A sentence of the text, with a comma, that goes on for a while. " * 5
ITEM = "A list item of about eighty characters, which is far shorter than the paragraphs"


@pytest.mark.parametrize("name", ["has-sidebar", "overflow-hidden", "no-share", "modal", "sidebar"])
@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_text_inside_an_element_with_a_furniture_name(name, element):
    page = (f"<body><div class='{name}'><{element}>{ARTICLE}</{element}><div class='cookie-notice'>We, use.</div>"
            "</div><div id=site-footer>Foot, er.</div></body>")
    assert html_text.main_text(page) == TEXT


def test_long_comments_stay_out():
    comments = f"<div id='comments'><article class='comment-body'><p>{LONG * 9}</p></article></div>"
    assert html_text.main_text(f"<div><div>{ARTICLE}</div>{comments}</div>") == TEXT


@pytest.mark.parametrize("part, text", [
    (f"<ul><li>{ITEM}<li>Tea</ul>", f"{ITEM}\nTea"),
    ("<table><tbody><tr><td>Four<td>Five</table>", "Four\nFive"),
    ("<div><ul><li>Tea</ul></div>", "Tea"),
])
@pytest.mark.parametrize("around", ["{}", "<section>{}</section>"])
def test_short_items_in_a_page_of_div_elements(part, text, around):
    long = around.format(f"<p>{LONG}</p>") * 3
    page = (f"<body><div><ul><li><a>Home</a><li>Log in</ul></div><div><div>{long}{part}{long}</div></div>"
            "<div><ul><li>Imprint</ul></div></body>")
    assert html_text.main_text(page).split("\n") == [LONG.strip()] * 3 + text.split("\n") + [LONG.strip()] * 3


@pytest.mark.parametrize("page, text", [
    (f"<div><p>{LONG}</p><p>{LONG}</p></div><article><h2>Also new</h2><p>A teaser.</p></article>", [LONG, LONG]),
    (f"<article><p>Before <svg width='9'/>after.</p><p>{LONG}</p></article>", ["Before after.", LONG]),
    (f"<article><p>Before <button>after.</p><p>{LONG}</p><button>Go</button></article>", ["Before after.", LONG]),
    (f"<article><p title=don't>{LONG}</p>{'<div>' * 9}<table><tr><td>Four</table></article>", [LONG, "Four"]),
    (f"<article><p>{LONG}</p><ol><li><a>Source one</a><li><a>Source two</a></ol></article>",
     [LONG, "Source one", "Source two"]),
    (f"<div><p>{LONG}</p><ol><li><a>Source</a></ol><p>{LONG}</p></div>", [LONG, "Source", LONG]),
    (f"<main><article><p>{LONG * 3}</p></article><article><p>A teaser.</p></article></main>", [LONG * 3]),
    (f"<article><p>{LONG}</p></article><article><p>{LONG}</p></article><p>Rest.</p>", [LONG, LONG]),
    (f"<article><p>{LONG}</p></article><article><p>{LONG}</p></article>", [LONG, LONG]),
])
def test_text_on_other_pages(page, text):
    assert html_text.main_text(page) == "\n".join(t.strip() for t in text)


@pytest.mark.parametrize("tag", ["<div>", "<center>", "<div class=ad>", "<li>", "<button>", "<a title='>", "<td></p>"])
def test_very_deep_pages(tag):
    start = time.process_time()
    assert LONG.strip() in html_text.main_text(f"<main><p>{LONG}</p>{tag * 100_000}x")
    assert time.process_time() - start < 10


def test_whole_table(spark, sf001):
    """These pages hold their text in an article of headings and paragraphs."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = html_text.page_texts(spark, sf001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        parts = (" ".join(html.unescape(re.sub(r"</?b>|<br>", "", x)).split())
                 for x in re.split(r"</?(?:p|h1)>", article))
        assert r.text == "\n".join(p for p in parts if p)
        assert r.n_chars == len(r.text)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert html_text.extract_pages(pages).collect() == []
