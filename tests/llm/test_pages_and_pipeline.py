"""Page text on markup made up for the tests, and the whole pipeline."""

import os
from logtally.llm import page_text
from logtally.session import work_path

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header>Site name</header><nav><ul><li>Home<li>News</ul></nav><div class="ad">Buy &amp; sell</div>{body}
<div class="comments"><p>First!</p></div><footer>&copy; 2020</footer></body></html>"""


def _texts(spark, pages):
    rows = [(i, url, html, "old") for i, (url, html) in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    return [r["text"] for r in page_text.extract_main_text(frame, work_path(spark, "test-pages")).orderBy("page_id").collect()]


def test_article_text_without_page_furniture(spark):
    article = PAGE.format(body="<article><h1>A  title</h1><p>One<br>two &lt;3<p><b>Open <i>tags</b> here</article>")
    same = "http://a.example/x/1"
    found = _texts(spark, [(same, article), (same, article), ("http://a.example/x/2", article), (None, article), (same, None), (same, "")])
    assert found == ["A title\nOne two <3\nOpen tags here"] * 4 + ["", ""]


def test_lines_shared_with_the_nearest_page_go_where_nothing_marks_them(spark):
    pages = [
        (f"http://b.example/news/{i}", PAGE.format(body=f"<div>Welcome to our site</div><div>Story {i}</div><div>Write to us</div>"))
        for i in range(5)
    ]
    assert _texts(spark, pages) == [f"Story {i}" for i in range(5)]


def test_copies_of_a_page_keep_their_text(spark):
    story = "<div class='ad'>{}</div><div>Welcome to our site</div><div>Story {}</div>"
    pages = [("http://c.example/a", story.format("Buy", 1)), ("http://c.example/a?ref=x", story.format("Sell", 1))]
    assert _texts(spark, pages) == ["Welcome to our site\nStory 1"] * 2
    assert _texts(spark, [*pages, ("http://c.example/b", story.format("Buy", 2))]) == ["Story 1", "Story 1", "Story 2"]


def _kept(body):
    return [text for text, kind in page_text.page_blocks(f"<html><body>{body}</body></html>") if kind != page_text.DROPPED]


def test_wrappers_around_the_page_keep_its_text():
    article = "<article><h2 id='related-work'>Related work</h2><p class='notice-period'>Three months</p></article>"
    want = ["Related work", "Three months"]
    for start, end in [
        ("<div class='layout has-sidebar'>", "</div>"),
        ("<div class='layout sidebar'>", "</div>"),
        ("<form id='page'><nav>Home</nav>", "</form>"),
        ("<form><div class='sidebar'>Links</div><div class='nav'>", "</div></form>"),
    ]:
        assert _kept(start + article + end) == want
    assert _kept("<form><nav>Home</nav><div>All the text</div></form>") == ["All the text"]


def test_furniture_beside_the_text_still_goes():
    other = "<div class='comments'><article>First!</article></div><div class='site-footer'>Imprint</div><div id='ad-slot-2'>Buy</div>"
    assert _kept(f"<article>Text</article><form>Your name</form><div class='sidebar'><article>More</article></div>{other}") == ["Text"]
    assert _kept(f"<div>Text</div><form>Your name</form>{other}") == ["Text"]


def test_common_lines_are_a_longest_common_subsequence():
    assert page_text.common_lines([1, 2, 3, 4, 5], [1, 9, 3, 5, 5]) == [0, 2, 4]
    assert page_text.common_lines([7, 1, 2, 7, 3], [1, 7, 2, 3, 8]) in ([1, 2, 4], [0, 2, 4], [1, 3, 4])
    assert page_text.common_lines([], [1]) == []
