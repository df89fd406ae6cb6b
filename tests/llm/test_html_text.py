"""Main text of pages made up for the test."""

import time

import pytest

from cairn.llm.html_text import extract_main_text, main_text

BODY = "The river rose, the mill stopped, and the village waited for three long days."
FURNITURE = ('<header><h1>Daily</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy, now, this, and that.</div>'
             '<div id="cookie-notice">We use cookies, as you know, on this site.</div>')
AFTER = ('<aside>Other stories, many of them.</aside><section class="comments"><p>Great read, thanks, really.</p></section>'
         '<form><p>Your mail, please, here.</p></form><footer>&copy; Daily</footer>')


def test_the_article_is_kept_alone():
    page = (f"<!DOCTYPE html><html><head><title>x</title><style>p{{}}</style><script>var t='</p>';</script></head><body>{FURNITURE}<article>"
            f"<h1>Flood &amp; mill</h1><p><b>{BODY}<br><p>Second&nbsp;part,\n of  it.</p><!-- <p>no</p> --><ul><li>one<li>two</ul></article>{AFTER}</body></html>")
    assert main_text(page) == f"Flood & mill\n\n{BODY}\n\nSecond part, of it.\n\none\n\ntwo"


def test_containers_without_meaningful_tags():
    page = f'<body><div class="top">{FURNITURE}</div><div><div class="x"><h2>Title</h2><p>{BODY}</p><p>Short.</p></div></div><div>{AFTER}</div>'
    assert main_text(page) == f"Title\n\n{BODY}\n\nShort."
    assert main_text("plain text, no tags") == "plain text, no tags"
    assert main_text("<div>" * 3000 + BODY) == BODY
    assert main_text("</p></div><p>a") == "a"


def test_long_articles_are_kept_whole():
    many, parts = f"<p>{BODY}</p>" * 40, "\n\n".join([BODY] * 40)
    for tag in ("article", "div"):
        page = f"<body>{FURNITURE}<{tag}><h1>Title</h1><p>Intro.</p><div>{many}</div><section><p>End.</p></section></{tag}>{AFTER}</body>"
        assert main_text(page) == f"Title\n\nIntro.\n\n{parts}\n\nEnd."


def test_layout_names_are_not_furniture():
    for name in ("content has-sidebar", "no-sidebar", "post with-comments", "page-sidebar-left"):
        for tag in ("article", "div"):
            page = f'<body>{FURNITURE}<div class="{name}"><{tag}><h1>Title</h1><p>{BODY}</p></{tag}>{AFTER}</div></body>'
            assert main_text(page) == f"Title\n\n{BODY}"
    comments = f'<div id="comments"><article class="comment"><p>{BODY * 9}</p></article></div>'
    assert main_text(f"<body><article><p>{BODY}</p></article>{comments}</body>") == BODY


def test_odd_rows(spark):
    pages = spark.createDataFrame([(None, 1), ("", 2), ("<p>", 3), ("<p>a</p>", 4), ("<p>a</p>", 4)], "html string, text int")
    assert [r.main_text for r in extract_main_text(pages).collect()] == ["", "", "", "a", "a"]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_an_article_keeps_its_links_and_odd_names():
    body = "".join(f"<p>Sentence {n} of the text, with a comma, and more words to read.</p>" for n in range(6))
    inside = ('<h1><a href="/">My Title</a></h1><h2 id="cookies">On cookies</h2><section id="related-work"><p>Earlier work, briefly.</p></section>'
              '<p title="the hidden city">A city nobody knows.</p><p>See <a href="x">\n' + " " * 400 + 'this</a> too.</p>'
              '<ol><li><a href="1">First reference</a></li><li><a href="2">Second reference</a></li></ol>')
    outside = ('<div class="related-posts"><p>More, and more, and more of it here.</p></div><div style="display : none"><p>Not shown, ever.</p></div>'
               '<div class="cookie-banner"><p>We use cookies, many of them.</p></div>')
    text = main_text(f"<body>{outside}<article>{inside}{body}</article></body>")
    for part in ("My Title", "On cookies", "Earlier work, briefly.", "A city nobody knows.", "See this too.", "First reference", "Second reference", "Sentence 5"):
        assert part in text
    for part in ("More, and", "Not shown", "We use"):
        assert part not in text


def test_blocks_beside_a_text_without_article_element_stay_out():
    body = "".join(f"<p>Sentence {n} of the text, with a comma, and more words to read.</p>" for n in range(9))
    page = f"<body><div><h1>Title</h1><div>{body}</div></div><div>Weather: sunny, 20 degrees. Open from 9 to 5, Monday to Friday.</div></body>"
    text = main_text(page)
    assert text.startswith("Title\n\nSentence 0") and "Weather" not in text


@pytest.mark.parametrize("broken", ["<a ", "<div>", "<!x ", "<a '", "<p class=x ", "<b><p>"])
def test_long_broken_pages_take_seconds(broken):
    start = time.process_time()
    main_text(broken * 100_000 + "<p>The end.</p>")
    assert time.process_time() - start < 20
