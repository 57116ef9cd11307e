import random

import pytest

from booklake.llm import html_text

PAGES = {
    "<p>One<p>two <b>bold</b>\n  text<br>next": "One\n\ntwo bold text\nnext",
    "<title>T</title><script>var a = '<p>no</p>';</script><style>p{}</style><div>a</div><div>b</div>": "a\nb",
    "<ul><li>one<li>two<ol start=3><li>x<li hidden>no<li>y</ol></ul>after": "- one\n- two\n  3. x\n  4. y\n\nafter",
    "<table><tr><th>Name<th>Price<tr><td>Tea<td>3<tr><td>Coffee<td>12</table>": "Name    Price\nTea     3\nCoffee  12",
    "<table><caption>C</caption><tr><td colspan=2>wide<td>z<tr><td>a<td>b<td>c</table>": "C\nwide     z\na     b  c",
    "a<div style='color:red; DISPLAY : none'>no<p>no</div><span hidden>no</span>b &amp; c &lt;d&gt;": "ab & c <d>",
    "<pre>x  y\n   z</pre>": "x  y\n   z",
    "<!-- <p>no</p> -->yes<!doctype html><img alt='a picture'>": "yesa picture",
    "<div>un<i>closed": "unclosed",
    "1 < 2 and <a title='>'>link</a></p></div>": "1 < 2 and link",
    "Note<textarea rows=2>\nfirst &amp;\n <b>second</b></textarea>end": "Note first &\n <b>second</b> end",
    "Size<select><option>S<option selected>M<option>L</select>only": "Size M only",
    "<select><optgroup label=g><option disabled>Pick<option>One<optgroup><option>Two</select>": "One",
    "<select multiple><option>S<option label=Medium>M</select>": "S Medium",
    "a<svg><title>no</title><defs><text>no</text></defs><path d='M0'/><text>Sales <tspan>2020</tspan><tspan dy=9>up</tspan></text><g/><text>Costs</text></svg>b": "a Sales 2020 up Costs b",
    "<button><svg><path/></svg>Go</button>": "Go",
    "": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_layout(html):
    assert html_text.page_text(html) == PAGES[html]


def test_random_and_giant_pages_do_not_fail():
    rng = random.Random(9)
    bits = ["<table>", "<tr>", "<td>", "</td>", "</table>", "<li>", "<ul>", "</ul>", "<p>", "</p>", "<", ">", "&amp;", "&#x0;", "text", " ", "<br>", "<pre>", "</pre>", "\"", "'", "<a href='", "<!--", "</", "<td colspan=x>"]
    for _ in range(3000):
        html_text.page_text("".join(rng.choice(bits) for _ in range(rng.randint(1, 60))))
    for tag in ("div", "ul><li", "table><tr><td", "b"):
        assert html_text.page_text(f"<{tag}>" * 20_000 + "end").endswith("end")
    assert len(html_text.page_text("<p>word</p>" * 100_000).split()) == 100_000


def test_words_of_visible_text_all_stay(spark):
    html = "<body>" + "".join(f"<div><p>w{i} <i>x{i}</i></p></div>" for i in range(50))
    rows = [(1, html, "u"), (2, None, "u"), (2, None, "u"), (None, "<p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = pages.select("page_id", html_text.visible_text().alias("t")).collect()
    assert got[0].t.split() == [x for i in range(50) for x in (f"w{i}", f"x{i}")] and [r.t for r in got[1:]] == ["", "", ""]
    assert pages.limit(0).select(html_text.visible_text()).count() == 0
