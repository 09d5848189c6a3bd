"""Article text, on pages made up for the tests."""

from __future__ import annotations

import time

import pytest

from mise.llm import pages as pages_module
from mise.llm.pages import Wrapper, article_text, extract_articles, merge_wrappers, read_pages, site_wrappers

PAGE = """<html><head><title>T</title></head><body><header>Site</header><nav><li>a</nav><div class="cookie-notice">We</div>
<article><header><h1>Big &amp; small</h1></header><p>One <b>two</b>
 three<p>{0}<div class=ad>buy</div><script>var a="<p>no</p>"</script></article><div class="x1">Made by us</div>
<section id="comments"><article><p>Nice</p></article></section><footer>f</footer></body></html>"""


def test_articles_are_extracted(spark):
    assert article_text(PAGE.format("4 < 5")) == "Big & small\nOne two three\n4 < 5"
    streams = [["h", "p", "p", "f"], ["h", "n", "p", "f"]]
    assert merge_wrappers([Wrapper(s, set(), set()) for s in streams]).expression() == "h n? (p)+ f"
    # Without a marked article, text that all pages of a host share is template text.
    bare = "<html><body><div>Same for all</div><p>Text {0}</p></body></html>"
    pages = [(i, f"https://h.example/{i}", bare.format(i)) for i in range(12)] + [(90, None, None), (91, "", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_articles(table).collect()}
    assert got[3] == "Text 3" and got[90] == "" and got[91] == ""
    site = {r.host: r for r in site_wrappers(read_pages(table)).collect()}
    assert site["h.example"].wrapper.endswith(" /html/body/p") and len(site["h.example"].site_strings) == 1


def test_text_that_repeats_in_articles_stays(spark):
    recipe = "<article><h2>Ingredients</h2><p>Salt {0}</p><h2>Method</h2><p>Stir {0}</p></article>"
    copied = "<div class=ad>Buy {0}</div>{1}<h1>One text</h1><p>At many addresses</p>{2}"
    pages = [(i, f"https://a.example/{i}", recipe.format(i)) for i in range(24)]
    for k, (start, end) in enumerate([("<article>", "</article>"), ("<div>", "</div>")]):
        pages += [(100 * (k + 1) + i, f"https://{k}.example/{i}", copied.format(i, start, end)) for i in range(24)]
    rows = extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(rows) == 72
    for row in rows:
        i = row.page_id
        assert row.text == (f"Ingredients\nSalt {i}\nMethod\nStir {i}" if i < 100 else "One text\nAt many addresses")


def test_left_out_end_tags_lose_no_text():
    page = "<html><head><title>A <b> c</title><meta charset=utf-8>{}<body><p>One</p>{}<p>Two</p></body></html>"
    for head in ("", "</head>", "<style>p{}</style>"):
        for image in ("", '<svg class="i" />', "<svg/><svg><text>no</text></svg>", "<svg><path d=''>"):
            assert article_text(page.format(head, image)) == "One\nTwo"
    assert article_text("<head><title>T<body><p>One") == "One"


FRAMES = ['<div class="site has-sidebar">{}</div>', '<div class="comments-open">{}</div>', '<div class="ad-free">{}</div>',
          '<form id="aspnetForm" action="/">{}</form>', '<div class="widget"><div id="search-page">{}</div></div>', "{}"]


@pytest.mark.parametrize("frame_", FRAMES)
def test_frames_around_the_page_lose_no_text(frame_):
    menu = f"<div class=menu>{'<a href=x>A long menu entry</a> ' * 20}</div>"
    talk = f"<div class=comments><article><p>{'I agree. ' * 40}</p></article></div>"
    for article in ("<article><h1>Big</h1><p>The text of it.</p></article>", "<h1>Big</h1><div><p>The text of it.</p></div>"):
        for rest in ("", menu, "<div class=ad>buy</div>"):
            page = f"<body><a href=#c>Skip</a>{frame_.format(rest + article)}<footer>f</footer></body>"
            assert article_text(page).removeprefix("Skip\n") == "Big\nThe text of it."
    page = f"<body>{frame_.format('<article><p>The text of it.</p></article>' + talk)}</body>"
    assert article_text(page) == "The text of it."


TITLES = ['<h2 id="search-algorithms">', '<h2 id="form-validation">', '<h2 id="related-work">', '<section class="notice-of-appeal">',
          '<div class="menu-of-the-day">', '<p title="a hidden gem">', '<p class="mt-2 hidden md:block">', "<p title=don't>", '<h2 class="menu">']


@pytest.mark.parametrize("n", [1, 2, 9, 12])
def test_names_alone_remove_no_text(spark, n):
    rows = []
    for k, tag in enumerate(TITLES):
        end = f"</{tag[1:].split()[0]}>"
        for marked in (0, 1):
            inner = f"<h1>Page {{0}}</h1><p>First {{0}}</p>{tag}Shared text{end}<p>Last {{0}}</p>"
            page = f"<body><nav>Menu</nav>{'<article>' * marked}{inner}{'</article>' * marked}<div class=site-footer>f {{0}}</div></body>"
            rows += [(len(rows) + i, f"https://{marked}.{k}.example/{i}", page.format(i), i) for i in range(n)]
    for row in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, i int")).collect():
        i = int(row.url.rpartition("/")[2])
        assert row.text == f"Page {i}\nFirst {i}\nShared text\nLast {i}", row
        assert row.n_chars == len(row.text)


@pytest.mark.parametrize("n", [2, 9, 12])
@pytest.mark.parametrize("slice_layouts", [pages_module.SLICE_LAYOUTS, 2])
def test_wrapper_separates_site_from_article(spark, monkeypatch, n, slice_layouts):
    # No marks and no telling names: only other pages of the site show what belongs to it.
    monkeypatch.setattr(pages_module, "SLICE_LAYOUTS", slice_layouts)
    page = "<body><div>Our site</div><h2>Ingredients</h2>{1}<h2>Method</h2><p>Stir {0}</p><div>Made with care</div></body>"
    rows = [(i, "https://a.example/x", page.format(i, f"<ul><li>Salt {i}</li></ul>" * (i % 5 + 1))) for i in range(n)]
    for row in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        salt = "\n".join([f"Salt {row.page_id}"] * (row.page_id % 5 + 1))
        assert row.text == f"Ingredients\n{salt}\nMethod\nStir {row.page_id}"
    alone = article_text(rows[0][2])
    assert alone.startswith("Our site") and alone.endswith("Made with care")


@pytest.mark.parametrize("piece", ['<p title="a', "<p title='a\" b=\"", "<svg>", "<template>x", "<title>", "<!--", "<script>", "<p a=", "<", "</", "<b>x", '<p title="a>'])
def test_broken_pages_take_linear_time(piece):
    start = time.perf_counter()
    text = article_text("<body><p>One</p>" + piece * (1_000_000 // len(piece)))
    assert text.startswith("One") and time.perf_counter() - start < 20


def test_pages_of_odd_rows(spark):
    table = spark.createDataFrame([(1, None, None, "x"), (1, None, None, "x"), (2, "https://a.example", "<p>" + "word " * 200_000, "y")],
                                  "page_id long, url string, html string, text string")
    rows = extract_articles(table).orderBy("page_id").collect()
    assert [(r.page_id, r.n_chars) for r in rows] == [(1, 0), (1, 0), (2, 999_999)]
    assert extract_articles(table.limit(0)).count() == 0
