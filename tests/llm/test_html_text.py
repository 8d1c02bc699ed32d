import pytest

from ledgerflow.llm.html_text import content_tree, extract_main_text, main_text

LONG = "Plain words of a paragraph that goes on for a while, as paragraphs in articles do, and then it ends."
# Made-up pages for the test.
ARTICLE = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a><li><a href="/a">News</a></ul></nav><article><header><h1>Short head</h1></header>
<p>{LONG} 3 &lt; 4 &amp;amp; caf&eacute;&nbsp;<b>bold</b>ly<br>next<p>Yes.</p><script>var t="</p>";</script>
<div class="ad">Buy this great thing now and save</div><form><label>Your mail address please</label></form>
<section id="comments"><p>{LONG} says a reader</p></section></article><aside><p>{LONG} beside</p></aside>
<div class="cookie-notice">We use cookies, please accept them all</div><footer>&copy; Somebody</footer>"""
PLAIN = f"""<div id=top-menu><a href=x>Home</a> <a href=y>More</a></div><div><h2>Head line</h2><div>{LONG}</div><div>
{LONG} Again.</div></div><ul><li><a href=1>One</a></li><li><a href=2>Two</a></li></ul>"""


def test_article_without_its_surroundings():
    assert main_text(ARTICLE, content_tree()) == f"Short head\n\n{LONG} 3 < 4 &amp; caf\u00e9 boldly next\n\nYes."


def test_page_without_article_element():
    assert main_text(PLAIN, content_tree()) == f"Head line\n\n{LONG}\n\n{LONG} Again."


@pytest.mark.parametrize("page", [
    '<main class="has-sidebar"><p>{}</p></main>',
    '<article class="post comments-open"><p>{}</p></article>',
    '<div class="content sidebar-right"><article><p>{}</p></article></div>',
    '<main><div id="search-page"><article class="share"><p>{}</p></article></div></main>',
    '<div class="content no-sidebar"><p>{}</p></div>',
])
def test_names_of_wrappers_do_not_hide_the_article(page):
    side = f'<div class="sidebar"><p>{LONG}</p></div><section id="comments"><article><p>{LONG}</p></article></section>'
    assert main_text(page.format(LONG), content_tree()) == LONG
    if "<article" in page:
        assert main_text(page.format(LONG) + side, content_tree()) == LONG


def test_long_text_outweighs_a_name():
    text = " ".join([LONG] * 5)
    assert main_text(f'<div class="page widget"><p>{text}</p><p>{text}</p></div>', content_tree()) == f"{text}\n\n{text}"
    comments = f'<article><p>{text}</p><div id="comments"><p>{text}</p><p>{text}</p></div></article>'
    assert main_text(comments, content_tree()) == text
    linked = f'<div class="page widget"><p><a href="x">{text}</a></p></div>'
    assert main_text(linked, content_tree()) == main_text(f"<aside><p>{text}</p></aside>", content_tree()) == ""


@pytest.mark.parametrize("page, text", [
    (f'<div class="social-sciences"><p>{LONG}</p></div>', LONG),
    ("<h1>Bread</h1><p>Mix flour and water, wait, then bake it.</p>", "Bread\n\nMix flour and water, wait, then bake it."),
    (f"<article><p>{LONG} <math><mi>x</mi><mo>=</mo><mn>2</mn></math> so</p></article>", f"{LONG} x=2 so"),
    (f'<article><p>{LONG}</p><ul><li><a href="x">One source</a><li><a href="y">More</a></ul></article>',
     f"{LONG}\n\nOne source\n\nMore"),
    (f'<div class="related-posts"><p>{LONG}</p></div><div id="top-menu"><p>{LONG}</p></div>', ""),
])
def test_only_side_parts_are_left_out(page, text):
    assert main_text(page, content_tree()) == text


def test_odd_pages(table):
    rows = [(1, "u", None), (2, None, ""), (None, "u", "<p>unclosed <b"), (4, "u", "<script>never closed"),
            (5, "u", "<!-- open " + LONG), (6, "u", "<article>" + "<p>word " * 50_000), (6, "u", "</div></p>&#0;&bogus;")]
    found = extract_main_text(table([(*r, 1) for r in rows], "page_id long, url string, html string, text int")).collect()
    assert [(r.page_id, r.url) for r in found] == [r[:2] for r in rows]
    assert all(r.n_chars == len(r.text) for r in found)
    assert found[0].text == found[1].text == found[3].text == "" and found[5].n_chars == 50_000 * 6 - 2
    assert extract_main_text(table([], "page_id long, url string, html string")).count() == 0
