"""Extraction of the main text from pages made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.llm.html_text import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T &amp; x</title><style>p{}</style><script>var t="</p><p>no";</script></head>
<body class="with-sidebar"><header><p>Site name</p></header><nav><ul><li><a href="/a>b">Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies on this site, please read the long text about them right here.</p></div>
%s
<div id="comments"><p>Great article, thank you so much for writing all of this down for us readers!</p></div>
<form><p>Your mail</p></form><footer>&copy; somebody &middot; all about us and our long, long, long legal notes</footer></body>"""
BODY = """<h1>Short  title</h1><p><b>Fish &amp; chips&nbsp;cost &lt; 5</b>
  euros.<br><p>One.</p><!-- hidden --><p>A <a href="x" title="a > b">link</a> in a sentence of the text.</p>
<div class="ad">Buy now</div><ul><li>first</li><li>second</li></ul><p>The end of it all.</p>"""
TEXT = "Short title\nFish & chips cost < 5 euros.\nOne.\nA link in a sentence of the text.\nfirst\nsecond\nThe end of it all."


def test_article_and_plain_body():
    assert main_text(PAGE % f"<article>{BODY}</article><p>Teaser elsewhere</p>") == TEXT
    assert main_text(PAGE % f'<div class="content">{BODY}</div>') == TEXT


def test_class_names_that_tell_what_a_page_has():
    assert main_text(PAGE % f'<article class="post comments-open">{BODY}</article>') == TEXT
    assert main_text(PAGE % f'<div class="content has-sidebar"><article>{BODY}</article><div class="left-sidebar">Else</div></div>') == TEXT


def test_adverts_and_comments_within_the_article():
    extra = '<p class="ad">Buy<br>now</p><ol class="commentlist"><li>So true</li></ol><p class="lead">Go on.</p>'
    assert main_text(PAGE % f"<article>{BODY}{extra}</article>") == TEXT + "\nGo on."


def test_surge_and_dive_leave_out_scattered_links_and_scraps():
    links = "".join(f"<p><a href='{i}'>Section {i}</a></p>" for i in range(9))
    prose = "<p>" + "word " * 40 + "</p>"
    got = main_text(f"<body>{links}{prose}<p>mid</p>{prose}{links}</body>")
    assert got.count("word") == 80 and "mid" in got
    assert "Section" not in got


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p> &nbsp; </p>") == ""
    assert main_text("no markup at all") == "no markup at all"
    assert main_text("<p>a < b and c") == "a < b and c"
    assert main_text("<article><p>x</p>") == "x"
    assert main_text("<p>cut <b") in ("cut", "cut <b")
    long = "<article>" + "<p>one two</p>" * 50_000 + "</article>"
    assert main_text(long) == "\n".join(["one two"] * 50_000)


def test_table(spark):
    rows = [(1, "u", PAGE % f"<article>{BODY}</article>"), (1, "u", "<p>a</p>"), (2, None, None), (None, "v", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    assert sorted(tuple(r)[2] for r in extract_text(pages).collect()) == ["", "", TEXT, "a"]
    assert extract_text(pages.limit(0)).count() == 0
