"""Main text of pages whose article is known. All page text is made up."""

import time

import pytest

from fiberlens.llm import pages

PARAGRAPHS = ["The river rose, slowly at first; then all at once.", "Nobody had seen it that high, not since the old bridge stood.", "Short one."]
STORY = (
    "<p>The river rose, slowly at first; then all at once, and the lower town was under water by noon.</p>"
    "<p>Nobody had seen it that high, not since the old bridge stood, and few had thought to move their things.</p>"
    "<p>By evening, the rain had stopped; the clean-up, people said, would take weeks, if not months.</p>"
)
STORY_TEXT = STORY[3:-4].replace("</p><p>", "\n")
TEASERS = "<article><h3><a href='/b'>Another story</a></h3><p>A short teaser, no more.</p></article>" * 4


@pytest.mark.parametrize("template", [
    "<body><nav><ul><li><a href='/a'>Home</a></ul></nav><article><h1>{0}</h1><p>{1}</p><p>{2}</p></article><footer>&copy; us, all rights, reserved.</footer>",
    "<body><header><h2>Site name</h2></header><div id=content><h1>{0}</h1><p>{1}<p>{2}</div><div class='side sidebar'>{1}</div>",
    "<html><head><title>x</title></head><body><main><div class=ad>{1} {1} {1}</div><h1>{0}</h1><p><b>{1}<br><p>{2}</p><section id='comments'>{2} {2}</section></main></body>",
    "<article><h1>{0}</h1><p>{1}</p><form><p>{2}</p></form><script>var t='</p><p>no';</script><!-- <p>no --><p>{2}</p></article><div role='dialog' class='cookie-notice'>{1}</div>",
])
def test_templates(template):
    title = "A title"
    for first, second in ((PARAGRAPHS[0], PARAGRAPHS[1]), (PARAGRAPHS[1], PARAGRAPHS[2])):
        assert pages.main_text(template.format(title, first, second)) == f"{title}\n{first}\n{second}"


def test_characters_and_spaces():
    assert pages.main_text("<article><p> a &amp;\n <b>b</b>c&nbsp;&#233; &lt;p&gt; </p>\t<p>&nbsp;</p><P>d 1 < 2</P></article>") == "a & bc é <p>\nd 1 < 2"


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<"), (4, "plain"), (5, "<p>" * 3000 + "deep"), (6, "<nav>only</nav>"), (7, "</p></div>x"), (8, "<script>" + "a" * 100_000)]
    frame = spark.createDataFrame([(i, h, "u") for i, h in rows], "page_id long, html string, text string")
    got = dict(frame.select("page_id", pages.page_text(pages.F.col("html"))).collect())
    assert got == {1: "", 2: "", 3: "<", 4: "plain", 5: "deep", 6: "", 7: "x", 8: ""}


@pytest.mark.parametrize("template", [
    "<body><div><h1>A title</h1>{0}</div><div>{1}</div></body>",
    "<body><main>{1}<div><h1>A title</h1>{0}</div></main></body>",
    "<main><ul class=x1><li><a href=a>Home</a><li><a href=b>News, all</a></ul><h1>A title</h1>{0}<div class=x2><a href=c>One</a> <a href=d>Two</a></div></main>",
    "<main><div class=x3><p>This site uses cookies.</p><p>Fine</p></div><h1>A title</h1>{0}<div>All rights reserved.</div></main>",
    "<article><h1>A title</h1>{2}</article><div>{3}</div>",
])
def test_content_is_found_by_its_text_not_by_article_tags(template):
    paragraphs = STORY.partition("</p>")
    page = template.format(STORY, TEASERS, paragraphs[0] + paragraphs[1], paragraphs[2])
    assert pages.main_text(page) == f"A title\n{STORY_TEXT}"


@pytest.mark.parametrize("template", [
    "<body class='no-sidebar'><div><h1>A title</h1>{0}</div></body>",
    "<html class=widget><body class=sidebar><main id=menu><article class='post comments'><h1>A title</h1>{0}</article></main>",
    "<div class='content with-sidebar'><h1>A title</h1>{0}</div><div class=sidebar><p>Beside, as ever.</p></div>",
    "<div class=sidebar-layout><h1>A title</h1>{0}<div class=sidebar><p>Beside, as ever.</p></div></div>",
    "<article class='post has-comments'><h1>A title</h1>{0}<section class=comments>{0}{0}{0}</section></article>",
    "<form action=x><div><h1>A title</h1>{0}</div></form>",
])
def test_names_do_not_hide_the_content(template):
    assert pages.main_text(template.format(STORY)) == f"A title\n{STORY_TEXT}"


@pytest.mark.parametrize("body", ["<body>", ""])
def test_head_without_end_tag(body):
    assert pages.main_text(f"<html><head><meta charset=utf-8><title>No</title><style>p</style>{body}<h1>A title</h1>{STORY}") == f"A title\n{STORY_TEXT}"


@pytest.mark.parametrize("template", [
    "<body><div><h1>A title</h1></div><div>{0}</div><ul><li>One<li>Two</ul><section><h2>End</h2><p>Bye.</p></section></body>",
    "<body><div><div><h1>A title</h1></div></div><div><div>{0}</div><div><p>One</p><p>Two</p></div><div><h2>End</h2></div><div>Bye.</div></div></body>",
    "<body><div><h1>A title</h1></div><article>{0}<ul><li>One<li>Two</ul><div><h2>End</h2><p>Bye.</p></div></article></body>",
])
def test_short_blocks_in_wrappers_of_their_own(template):
    assert pages.main_text(template.format(STORY)) == f"A title\n{STORY_TEXT}\nOne\nTwo\nEnd\nBye."


@pytest.mark.parametrize("piece,text", [
    ("<section class='social-history'><p>The river, once, fed the mills; they are gone.</p></section>", "The river, once, fed the mills; they are gone."),
    ("<table class=share-prices><tr><td>Mill stock</td></tr></table>", "Mill stock"),
    ("<div>The old contract, with all rights reserved to the town, was void.</div>", "The old contract, with all rights reserved to the town, was void."),
    ("<p title=it's>Quoted.</p>", "Quoted."),
    ("<p data-x='a>b' data-y=\"c'>d\">Marked.</p>", "Marked."),
])
def test_article_keeps_its_own_parts(piece, text):
    page = f"<body><nav>Home</nav><article><h1>A title</h1>{STORY}{piece}</article><footer>Us</footer></body>"
    assert pages.main_text(page) == f"A title\n{STORY_TEXT}\n{text}"


@pytest.mark.parametrize("template", [
    "<main><h1>A title</h1>{0}<div id=discussion>{0}</div></main>",
    "<main><h1>A title</h1>{0}<div id=x9><h3>3 Comments</h3>{0}{0}</div></main>",
    "<body><a href=#main>Skip to content</a><main><h1>A title</h1>{0}<div>Contact us. Imprint.</div></main></body>",
    "<body><div><a href=#c>Skip to content</a></div><div id=c><h1>A title</h1>{0}</div><div>Contact us. Imprint.</div></body>",
    "<main><h1>A title</h1>{0}<div>We care about your privacy and keep no data.</div></main>",
])
def test_unnamed_boilerplate(template):
    assert pages.main_text(template.format(STORY)) == f"A title\n{STORY_TEXT}"


@pytest.mark.parametrize("page", [
    "<b>x" * 250_000, "<div>x" * 150_000, "<a x=\">\"" * 100_000, "<p '" * 200_000, "<div class=ad>x" * 60_000, "<b><div>" + "<i>x" * 100_000 + "</b>" * 100_000, "<a " * 300_000,
])
def test_time_grows_with_length_only(page):
    begin = time.process_time()
    pages.main_text(page)
    assert time.process_time() - begin < 30
