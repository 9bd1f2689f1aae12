"""What counts as the text of an article. All pages are made up."""

import time

import pytest

from linenkit.llm.pages import blocks, main_text


@pytest.mark.parametrize("page, text", [
    ("<p class='ad'>Ad<p>Body text here</p>", ["Body text here"]),
    ("<ul><li class=ad>no<li>yes<ul><li>in</ul><li>last</ul>", ["yes", "in", "last"]),
    ("<table><tr><td class=ad>no<td>a<tr><td>b</table>after", ["a", "b", "after"]),
    ("A<div class='user-comments'>no</div><div id=reader_comments>no</div><p class='site-footer'>no</p>B", ["A", "B"]),
    ("<p class=notice-period>Four weeks<p class='share-price'>12 a share", ["Four weeks", "12 a share"]),
    ("so <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds", ["so a=2 holds"]),
])
def test_article_text(page, text):
    assert blocks(f"<nav>Menu</nav><article>{page}</article><footer>Imprint</footer>") == (text, True)


def test_open_paragraphs_take_linear_time():
    began = time.process_time()
    assert len(blocks("<article>" + "<p>word</b></q>" * 16_000)[0]) == 16_000
    assert time.process_time() - began < 5


def test_notices_of_a_host_are_no_article_text(spark):
    notice = "Sign up today and get all our stories by mail every single week"
    quote = "we will rebuild the old bridge before the next winter comes"

    def article(page, count, text):
        own = [" ".join(f"{name}{page}x{i}" for i in range(count)) for name in ("word", "more")]
        return f"<article><p>{own[0]}</p><p>{text}</p><p>{own[1]}</p></article>", "\n".join(filter(None, (own[0], text, own[1])))

    rows, expected = [], {}
    for page in range(12):
        # All pages of the first host carry the notice, five of twelve articles of the second the quotation.
        html, text = article(page, 40, notice)
        rows.append((page, f"https://news.example/{page}", html))
        expected[page] = text.replace(notice + "\n", "")
        html, expected[100 + page] = article(page, 40, quote if page < 5 else "")
        rows.append((100 + page, f"https://Paper.example/{page}", html))
        # The third has one article at twelve addresses, each with its own date.
        html, text = article(0, 40, notice)
        rows.append((200 + page, f"https://copies.example/{page}", html.replace("</article>", f"<p>Day {page}</p></article>")))
        expected[200 + page] = f"{text}\nDay {page}"
        # Pages without a host have nothing to be compared with.
        html, expected[300 + page] = article(page, 40, notice)
        rows.append((300 + page, None, html))
    found = main_text(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")).collect()
    assert len(found) == len(rows) and {r.page_id: r.text for r in found} == expected
