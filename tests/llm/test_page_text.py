"""Articles taken from pages whose layout the test makes up."""

from time import perf_counter

import pytest

from bokslut.llm.page_text import main_text, text_of


def page(body, extra=""):
    return (f'<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><p>x";</script></head><body>'
            f'<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy</div>{extra}<article>{body}</article>'
            f'<section id="comments"><p>First! A long comment that says nothing at all.</p></section><footer>&copy; x</footer>')


def test_articles(spark):
    rows = [(1, "http://a.example/1", page("<h1>One &amp; two</h1><p>Some <b>bold</b>\n text.<br>More<p>Last &lt;p&gt;</p>")),
            (2, "http://a.example/2", page("<p>Short</p>", "<aside>Side</aside><!-- <p>no</p> -->")),
            (2, "http://a.example/2", page("<p>Short</p>")), (3, None, None), (4, "x", ""), (None, "http://b.example", "just text"),
            (5, "http://c.example/", '<div class="site"><div class="post"><p>A</p><form>f</form><p>B</p></div></div>')]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, text int")
    got = sorted(((r.page_id, r.text) for r in main_text(pages).collect()), key=str)
    assert got == sorted([(1, "One & two\nSome bold text. More\nLast <p>"), (2, "Short"), (2, "Short"), (3, ""), (4, ""),
                          (None, "just text"), (5, "A\nB")], key=str)
    assert main_text(pages.limit(0)).count() == 0


def test_articles_in_several_parts(spark):
    """Made-up pages: title, lead and text stand in elements of their own, beside a slogan that never changes."""
    def parts(i):
        return f"Title {i}", f"Lead {i} of some length", f"The text of page {i}, by far the longest part. " * 3

    def html(i):
        title, lead, text = parts(i)
        return (f'<body class="has-sidebar"><div class="top"><ul><li>All<li>News</ul></div><article><header class="entry-header"><h1>{title}'
                f'</h1></header><div class="lead">{lead}</div><div class="text"><p>{text}</p></div></article><div class="x">We care</div>')

    copies = '<div class="a"><p>{}</p></div><div class="b"><p>One article, many times, and nothing else here.</p></div>'
    rows = [(i, "http://a.example/", html(i)) for i in range(8)] + [(100 + i, "http://b.example/", copies.format(i)) for i in range(8)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert got[i] == "\n".join(p.strip() for p in parts(i))
        assert got[100 + i] == f"{i}\nOne article, many times, and nothing else here."


def texts(spark, pages):
    rows = [(i, "http://a.example/", html) for i, html in enumerate(pages)]
    return [r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_body_names_differ_by_page(spark):
    """Made-up pages of a host that writes the number or the topic of a page into the names of its body; three are enough."""
    pages = [f'<body class="postid-{i} topic-{t}"><div id="post-{i}"><p>Text {i}</p><p>More of {t}, and a bit more.</p></div><div class="x">We care</div>'
             for i, t in enumerate(("tea", "rain", "wool"))]
    assert texts(spark, pages) == [f"Text {i}\nMore of {t}, and a bit more." for i, t in enumerate(("tea", "rain", "wool"))]


def test_boxes_in_articles(spark):
    """Made-up articles: a box of one author stays, whatever its class; one that stands on all pages goes. An equal byline stays."""
    own = ('<div class="notice">Mind the step</div>', '<p class="share price">Up by 3</p>', "", "", "")
    pages = [f'<article><h1>Title {i}</h1><div class="byline">By Ann</div>{box}<p>Text {i}</p><div class="ad"><p>Buy {i}</p></div></article>'
             for i, box in enumerate(own)]
    said = ("Mind the step\n", "Up by 3\n", "", "", "")
    assert texts(spark, pages) == [f"Title {i}\nBy Ann\n{s}Text {i}" for i, s in enumerate(said)]


@pytest.mark.parametrize("piece", ["<a ", "<a", "a", "<div>", "<!", '<a "', "<a '\"", "</p>", "<p>x", "<div class=x", "<!--", "&"])
def test_long_broken_pages(piece):
    """A page of a million characters, made up of one piece of markup, takes time in proportion to its length."""
    start = perf_counter()
    text_of(piece * (1_000_000 // len(piece)), None)
    assert perf_counter() - start < 20
