"""Page text and URL rules on small pages made up for the tests."""

import pytest

from touchline.llm.html_text import blocks, main_text
from touchline.llm.url_rules import Rule, judge_urls

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head>
<body class="search"><header>Site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Caf&eacute; &amp; bar</h1><p>One <b>bold</b>
 line<br>more<p>Two &lt;tags&gt;<div class="ad">Buy</div><form><p>Mail?</p></form><ul><li>x<li>y</ul>
<section id="comments"><p>Nice!</p></section></article><aside>Side</aside><footer>&copy; us</footer></body></html>"""
PLAIN = "<body><div id=menu><a>Home</a></div><div><a href=x>All of this is linked</a></div><div class=text><p>Plain story, <a>one link</a> in it.</p></div><div class='footer'>end</div>"


def test_article_text_without_its_surroundings(spark):
    rows = [(1, "http://a.example/1", PAGE), (2, "http://a.example/2", PAGE.replace("<p>Two", "<p>Three")), (3, "http://b.example/", PLAIN), (4, None, None), (5, "x", ""), (6, "http://a.example/3", "<p"), (7, "http://a.example/4", "<article><p>cut &am")]
    found = {r.page_id: r for r in main_text(spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, host string")).collect()}
    assert found[1].text == "Café & bar\nOne bold line more\nTwo <tags>\nx\ny"
    assert found[2].text == found[1].text.replace("Two", "Three")
    assert found[3].text == "Plain story, one link in it."
    assert [found[i].text for i in (4, 5, 6)] == ["", "", ""]
    assert found[7].text == "cut &am" and found[1].n_chars == len(found[1].text)


def test_each_page_decides_whether_it_marks_its_article(spark):
    rows = [(1, "http://a.example/1", "<article><p>Marked</article><div><p>Beside"), (2, "http://a.example/2", "<div><p>Not marked</div>"), (3, None, "<main>No host</main>"), (4, None, "<div>Neither</div>")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {1: "Marked", 2: "Not marked", 3: "No host", 4: "Neither"}


@pytest.mark.parametrize("around", ['div class="content has-sidebar"', 'div class="no-sidebar"', 'main class="with-comments"', 'div id="search-page"', 'div class="widget-area x"'])
def test_names_about_the_page_reject_no_article(spark, around):
    marked = f"<{around}><article><p>Story</p><div class='cookie-notice'>Crumbs</div></article><div class='site-footer'>End</div></{around.split()[0]}>"
    plain = f"<{around}><p>Story</p></{around.split()[0]}>"
    rows = [(1, "http://a.example/", marked)] + ([] if "widget" in around else [(2, "http://b.example/", plain)])
    found = main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.text for r in found} == {"Story"} and len(found) == len(rows)


def test_texts_that_a_host_repeats_are_no_article(spark):
    top, end = "<div><a href=/>Start</a> page</div><div>We keep crumbs</div>", "<div>Write to us</div>"
    bodies = ["<div>First story</div><div>It goes on</div>", "<div>Second story</div>", "<div>Third</div><div>We keep crumbs</div><div>was the title</div>", "<p>Fourth</p>"]
    rows = [(i, "http://c.example/", f"<body>{top if i != 1 else top[:35]}{b}{end}") for i, b in enumerate(bodies)]
    rows += [(10, "http://d.example/1", "<div>A copy</div>"), (11, "http://d.example/2", "<div>A copy</div>"), (12, "http://e.example/", f"{top}<div>Alone</div>")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [found[i] for i in range(4)] == ["First story\nIt goes on", "Second story", "Third\nWe keep crumbs\nwas the title", "Fourth"]
    assert (found[10], found[11], found[12]) == ("A copy", "A copy", "Start page\nWe keep crumbs\nAlone")


def test_marked_articles_that_a_host_repeats_are_template(spark):
    card = "<article><h2>Our letter</h2><p>Every week</p></article>"
    rows = [(i, "http://f.example/", f"<main><article><h1>Story {i}</h1><p>Free to copy</p></article>{card}</main>") for i in range(3)]
    rows += [(3, "http://f.example/", card), (4, "http://g.example/", f"<article>Alone</article>{card}")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {**{i: f"Story {i}\nFree to copy" for i in range(3)}, 3: "Our letter\nEvery week", 4: "Alone\nOur letter\nEvery week"}


def test_scripts_end_at_their_own_end_tag():
    page = "<p>one</p><script>for(i=0;i<n;i++){f(i)}</script><p>two</p><script>if(i<n){s='it\\'s'}</SCRIPT ><p>three</p><style>a<b'</style>four<script>i<n"
    assert [b.text for b in blocks(page)] == ["one", "two", "three", "four"]


@pytest.mark.parametrize("per_pass", [1, 100])
def test_longest_rule_decides(spark, monkeypatch, per_pass):
    monkeypatch.setattr("touchline.llm.url_rules.RULES_PER_PASS", per_pass)
    rules = [Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"), Rule("net", "/es/", "block")]
    urls = {
        "http://Blog.Example.com/en/1?a=b": ("blog.example.com", "/en/1", "example.com/en/", "block"),
        "http://a.www.example.com/en/#x": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "https://x.net/es/u://v": ("x.net", "/es/u://v", "net/es/", "block"),
        "net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert [found[i] for i in range(len(urls))] == list(urls.values())
    assert judge_urls(pages.limit(0), rules).count() == 0 and judge_urls(pages, []).where("verdict = 'allow'").count() == len(urls)
