"""Main text of made-up pages: blocks, references, broken markup, site templates, odd rows."""

from collections import Counter

import pytest
import xxhash

from wattframe.llm.pages import LEAST_PAGES, Page, _with_keys, main_text, site_templates

SHELL = ("<html><head><title>T</title><style>p{}</style><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a>"
         "</li></ul></nav><!-- x --><div class=\"ad\">Buy</div>%s<footer>&copy; us</footer></body></html>")


@pytest.mark.parametrize("html,text", [
    (SHELL % "<article><h1>A &amp;&amp; B</h1><p><b>one<br><p>two  <i>three</i>\n four</p></article>", "A && B\none\ntwo three four"),
    (SHELL % "<article><header><h1>Top</h1></header><p>a<b>b</b>c</p><section id='comments'><p>Nice!</p></section></article>", "Top\nabc"),
    (SHELL % "<div><p>No article</p> mark 1 < 2 &lt;b&gt;</div>", "No article\nmark 1 < 2 <b>"),
    ("<body class='single sidebar'><article class='post comments'><div class='has-sidebar'>Story</div></article>", "Story"),
    ("<div>The story is told here at length.</div><article><a href='/2'>Next</a></article>", "The story is told here at length.\nNext"),
    ("<body class='no-ads'><div class='content-sidebar-wrap'><h1>Top</h1><p>Story</p></div><div class='left-sidebar'>x</div>",
     "Top\nStory"),
    ("<article><p>open end", "open end"),
    ("<p title='a>b'>x<p>y<script>never", "x\ny"),
    ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\nb\nc\nd"),
    ("", ""), ("plain", "plain"), ("<", "<"), ("<!-- open", "")])
def test_text(html, text):
    assert Page(html).text(frozenset()) == text


@pytest.mark.parametrize("name", ["comment-list", "comments-area", "cookie-banner", "site-footer", "ad-slot", "main_menu"])
def test_names_of_what_is_beside_the_article(name):
    beside = f"<div class='x {name}'><p>Not this</p></div>"
    assert Page(f"<div><p>Story</p></div>{beside}").text(frozenset()) == "Story"
    assert Page(f"{beside}after").text(frozenset()) == "after"


def test_site_template_goes_and_shared_paragraphs_stay(spark):
    box = "<div><div>Our site</div> is great</div>"
    links = "<div><a href='/1'>More stories here</a></div>"
    rows = [(i, f"https://User@A.example:80/{i}", f"{box}<div><p>story {i}</p><p>same note</p></div>", 1) for i in range(20)]
    rows += [(50 + i, "http://b.example/x", f"<article><p>part {i}</p><ul><li>same note</li></ul>{links}</article>", 1) for i in range(20)]
    rows += [(90, "http://c.example", box, 1), (91, None, None, 1), (92, "odd", "", 1), (0, rows[0][1], rows[0][2], 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = main_text(pages).collect()
    assert len(got) == len(rows)
    got = {r.page_id: r.text for r in got}
    assert got[3] == "story 3\nsame note" and got[55] == "part 5\nsame note"
    assert got[90] == "Our site\nis great" and got[91] == got[92] == ""
    assert main_text(pages.limit(0)).count() == 0


def test_template_of_a_few_pages_on_a_large_host(spark):
    rows = [(i, "http://a.example/x", f"{'<div>Section menu</div>' * (i < 6)}<p>story {i}</p>") for i in range(300)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"story {i}" for i in range(300)}


def test_copies_of_a_page_are_one_page(spark):
    rows = [(i, "http://a.example/x", "<div><p>The story</p></div>") for i in range(8)]
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["The story"] * 8


def test_story_at_several_addresses_stays(spark):
    menu = "<div><a href='/'>Start</a> <a href='/all'>All stories</a></div>"
    story = "<div><p>The same story, told under each heading.</p><div>Its second part.</div></div>"
    rows = [(i, f"http://a.example/{i}", f"{menu}<h1>Heading {i}</h1>{story}after") for i in range(8)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Heading {i}\nThe same story, told under each heading.\nIts second part.\nafter" for i in range(8)}


def test_templates_are_the_elements_of_many_pages(spark):
    """Menus, adverts and boxes of a made-up site against a count in plain Python."""
    boxes = [f"<{tag}>box {k}</{tag.split()[0]}>" for k in range(12) for tag in ("nav", "div class='ad'", "div", "aside")]
    rows = [(i, f"http://h{i % 3}.example/{i}", "".join(b for k, b in enumerate(boxes) if i % (k % 11 + 1) == 0) + f"<p>{'story ' * 99}{i}")
            for i in range(60)]
    rows += [(100, "http://h0.example/0", rows[0][2]), (101, None, None)]
    counts = Counter((url[:9], b) for url, html in {r[1:] for r in rows if r[2]} for b in boxes if b in html)
    often = {(host, xxhash.xxh64_intdigest(b) - (1 << 63)) for (host, b), n in counts.items() if n >= LEAST_PAGES}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    keys = {r.page: r.url for r in _with_keys(pages).collect()}
    found = {((keys[r.page] or "")[:9], h) for r in site_templates(pages).collect() for h in r.template}
    assert found == often and len(often) > 40


def test_very_long_page():
    story = "<div><p>long story</p></div>" * 50_000
    assert Page(f"<nav>menu</nav>{story}").text(frozenset()) == "\n".join(["long story"] * 50_000)
