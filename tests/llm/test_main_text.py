import pytest

from careerscope.llm.main_text import main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<header>Site</header><nav><ul><li>Menu<li>More</ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Head &amp; tail</h1><p>One <b>bold</b>
 line<br>and more<p>Number {0}&nbsp;here<div class="box">Read our weekly letter</div><aside>Side</aside>
<form>Name <input></form><ul><li>first<li>second</ul><section id="comments"><p>Nice!</p></section></article>
<footer>&copy; All</footer></body></html>"""


def _texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return {r.page_id: r.text for r in main_text(pages).collect()}


def test_article_without_templates(spark):
    rows = [(i, f"https://site.test/{i}", PAGE.format(i)) for i in range(20)]
    rows += [(100 + i, f"https://other.test/{i}", PAGE.format(i)) for i in range(3)]
    got = _texts(spark, rows)
    letter = "Read our weekly letter\n"
    want = "Head & tail\nOne bold line and more\nNumber {0} here\n{1}first\nsecond"
    assert got[101] == want.format(1, letter)  # three pages do not show what a site repeats
    assert letter not in got[7] and "Number 7 here" in got[7] and "Menu" not in got[7]


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "x", ""), (3, "x", "plain &lt;text"), (4, "x", "<p>a<p>b<script>no"), (5, "x", "<" * 50_000),
            (6, "x", "<div>" * 5_000 + "deep"), (7, "x", "<main><p>m</p></main><p>outside")]
    rows += [(20 + i, "https://copy.test/", "<p>the same on all pages</p>") for i in range(12)]
    got = _texts(spark, rows)
    assert [got[i] for i in (1, 2, 3, 4, 6, 7)] == ["", "", "plain <text", "a\nb", "deep", "m"]
    assert {got[20 + i] for i in range(12)} == {"the same on all pages"}
    assert main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_templates_are_counted_on_whole_pages(spark):
    menu, offer = "<ul><li>News<li>Sport</ul>", "<div>Try our offer</div>"
    story = lambda i: f"<nav>{menu}</nav>{offer}<article><p>Story {i}{'<ul><li>News</ul>' if i == 3 else ''}</article>"
    rows = [(i, "https://site.test/", story(i)) for i in range(14)]
    rows += [(i, "https://site.test/", f"<div>{menu}</div>{offer}<p>Page {i}") for i in range(14, 20)]
    got = _texts(spark, rows)
    assert got[3] == "Story 3\nNews" and got[15] == "Page 15"


@pytest.mark.parametrize(("html", "text"), [
    ('<div class="layout with-sidebar"><article><p>Story</article></div>', "Story"),
    ('<div class="no-comments"><p>Story</div>', "Story"),
    ('<article class="commentary"><p>Story</article>', "Story"),
    ('<main><p>The long text of the page</main><article>Teaser</article>', "The long text of the page"),
    ('<main><p>The long text<article>Teaser</article></main>', "The long text\nTeaser"),
    ('<div class="sidebar-left"><p>Menu</p><article><p>The whole story</article></div><p>Top', "The whole story"),
    ('<p>The whole story</p><div class="related-posts"><article>Teaser</article></div>', "The whole story"),
    ('<article>Story</article><section id="comments"><article class="comment">A long answer to it</article></section>', "Story"),
    ('<div class="Cookie_Notice top-2">We use cookies</div><p>Story', "Story"),
])
def test_parts_are_told_by_whole_names_and_by_their_text(spark, html, text):
    assert _texts(spark, [(1, "https://site.test/", html)]) == {1: text}


def test_a_repeated_part_without_a_name_is_removed(spark):
    offer = "<div><p>Our weekly offer</p><p>Call today</p></div>"
    rows = [(i, "https://site.test/", f"<p>Page {i}</p>{offer}<p>End {i}") for i in range(12)]
    assert _texts(spark, rows) == {i: f"Page {i}\nEnd {i}" for i in range(12)}


def test_repeated_ids_and_other_columns(spark):
    rows = [(1, "u", "<p>a", "x"), (1, "u", "<p>a", "y"), (None, "u", "<p>b", "z")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, template string")
    assert sorted(r.text for r in main_text(pages).collect()) == ["a", "a", "b"]
