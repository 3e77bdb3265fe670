"""Main text of made-up pages."""

import pytest

from patchwork.llm.html_text import extract, fit, marked_main, tag_costs

ARTICLE = "<article><h1>Title &amp; more</h1><p>First  <b>para</b>graph.<br>Goes\non.<p>Caf&eacute;&nbsp;time</p><ul><li>one</li></ul></article>"
TEXT = "Title & more\nFirst paragraph. Goes on.\nCafé time\none"
AROUND = (
    "<html><head><title>Site</title><style>p{{}}</style><script>var t='</p>words words';</script></head><body class='ad-free nav'>"
    "<header><h2>The Site</h2></header><nav><ul><li><a href='/a'>Home page</a></li></ul></nav><!-- <p>not shown</p> -->"
    "<div class=ad>Buy this thing now</div><div id='cookie-notice'><div>We use cookies</div> to track</div>{}"
    "<form><label>Mail</label><input name=m></form><aside>Read more here</aside>"
    "<section class='comments'><article><p>First! I liked this very much</p></article></section><footer>&copy; Site</footer></body></html>"
)


@pytest.fixture(scope="module")
def cost():
    pages = [AROUND.format(ARTICLE.replace("one", "word " * k)) for k in range(5)]
    return tag_costs([(p, p.index("<h1>"), p.index("</article>")) for p in pages])


@pytest.mark.parametrize(("page", "text"), [
    (AROUND.format(ARTICLE), TEXT),
    (AROUND.format(ARTICLE.replace("article", "div")), TEXT),
    (None, ""), ("", ""), ("<div></div>", ""), ("just words", "just words"), ("<p>a &lt;b&gt; c", "a <b> c"),
    ("<p>x<script>never closed", "x"), ("a < b and <p title='1 > 0'>c</p>", "a < b and\nc"),
    ("<nav>menu<nav>inner</nav>rest</nav><p>body text", "body text"),
])
def test_extract(page, text, cost):
    assert extract(page, cost) == text


@pytest.mark.parametrize("wrapper", [
    "<div class='layout no-sidebar'>{}</div>", "<div id='page' class='has-sidebar'>{}</div>", "<div class='sidebar-left'>{}</div>",
    "<article class='post comments-open'>{}</article>", "<form id=page method=post><div class='with-menu'>{}</div></form>",
])
def test_names_and_forms_around_the_article_keep_it(wrapper, cost):
    article = ARTICLE.replace("article", "div")
    comments = "<div id=comments>" + "<p>I liked this very much</p>" * 5 + "</div>"
    assert extract(AROUND.format(wrapper.format(article + comments)), cost) == TEXT


@pytest.mark.parametrize("around", [
    "<div id='comments'>{}</div>", "<section class='replies'>{}</section>", "<div class='sidebar'>{}</div>", "<form>{}</form>",
])
@pytest.mark.parametrize("block", ["<p>I liked this very much and say so</p>", "<div class=comment><p>I liked this very much</p></div>"])
@pytest.mark.parametrize("count", [30, 100, 1000])
def test_a_short_article_outlasts_long_comments_and_sidebars(around, block, count, cost):
    for article in (ARTICLE, ARTICLE.replace("article", "div").replace("h1", "h2")):
        assert extract(AROUND.format(article + around.format(block * count)), cost) == TEXT
        assert extract(AROUND.format(around.format(block * count) + article), cost) == TEXT


def test_costly_tags_part_the_text_from_link_lists(cost):
    links = "<table>" + "<tr><td><a href=x>go</a></td></tr>" * 30 + "</table>"
    costs = cost | {"td": 3.0, "tr": 3.0, "a": 2.0}
    assert extract(links + "<p>This is the long text of the page.</p>" + links, costs) == "This is the long text of the page."


@pytest.mark.parametrize("block", ["<li>five words in this item</li>", "<li><a href=x>a link of five words</a></li>", "<div>a short block of text</div>"])
def test_tags_that_no_labelled_article_had(block):
    page = "<body><div><ul>" + "<li><a href=x>Go</a></li>" * 10 + "</ul></div><article><p>{}</p></article><div><a href=y>Up</a></div></body>"
    pages = [page.format("plain words " * (20 + k % 7)) for k in range(400)]
    costs = tag_costs([(p, *marked_main(p)) for p in pages])
    before, after = "The text starts here. " * 10, "Then it goes on. " * 10
    text = extract(page.replace("article", "div").format(f"{before}</p><ul>{block * 10}</ul><p>{after}"), costs)
    assert text.startswith(before.strip()) and text.endswith(after.strip()) and text.count("\n") == 11


def test_long_pages():
    assert extract("<p>word</p>" * 100_000, {}).count("\n") == 99_999
    assert extract("<" * 50_000 + "x", {}) == "<" * 50_000 + "x"


def test_labels_from_markup(spark):
    page = AROUND.format(ARTICLE).replace("<section class='comments'><article>", "<section><div>").replace("</article></section>", "</div></section>")
    assert page[slice(*marked_main(page))].startswith("<h1>")
    assert marked_main("<p>none</p>") is None
    costs = fit(spark.createDataFrame([(1, page), (2, None), (3, "<p>plain")], "page_id long, html string"))
    assert costs["form"] > costs["h1"]
    assert fit(spark.createDataFrame([], "page_id long, html string")) == {}


def test_few_marked_pages_among_many(spark):
    pages = spark.range(5000).selectExpr("concat('<p>', id) AS html").union(spark.createDataFrame([(f"{ARTICLE}<hr>",)], "html string"))
    assert "hr" in fit(pages, rows=2)
