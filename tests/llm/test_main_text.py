"""Main text of pages. All pages here are made up for the tests."""

import pytest

from gridspark.llm import main_text
from gridspark.llm.main_text import Page

PAGES = "page_id long, url string, html string, text int"


def text(html: str) -> str:
    return Page(html).text(frozenset())


@pytest.mark.parametrize("html, expected", [
    ("", ""),
    ("just words &amp; a &lt;tag&gt;", "just words & a <tag>"),
    ("<body><nav>Menu</nav><article><h1>Title</h1><p><b>One<br>two<p>three</article><footer>end</footer>", "Title One two three"),
    ("<article><p>a</p><script>var t='</p><p>no</p>';</script><style>p{}</style><!-- <p>no</p> --><p>b</p></article>", "a b"),
    ("<article><header><h1>Title</h1></header><p>Text</p><div class='comments'><p>Nice!</p></div></article>", "Title Text"),
    ("<header>Top</header><main><p>Body</p><aside>Side</aside><form>Search<input></form></main>", "Body"),
    ("<div id=cookie-notice>Cookies</div><div class='ad-box'>Buy</div><p>Text of a <i>bold</i>ness</p>", "Text of a boldness"),
    ("<article><p hidden>no</p><p title='a > b'>yes\n\n yes</p><p>cut off", "yes yes cut off"),
    ("<table><tr><td>1<td>2<tr><td>3</table><ul><li>x<li>y</ul>", "1 2 3 x y"),
])
def test_markup(html, expected):
    assert text(html) == expected


def test_templates_of_a_site_are_cut(spark):
    rows = []
    for i in range(60):
        unnamed = f"<div><div>Home News Contact</div><div>Story number {i}<p>with words {i * 7}</p></div><div>Imprint</div></div>"
        named = f"<div>Home News</div><article><div>Get our letter</div><p>Same opening.</p><p>Story {i}, and more of it.</p></article>"
        rows += [(i, f"http://A.example/{i}", unnamed, 1), (100 + i, f"https://b.example?{i}", named, 1)]
    rows += [(300 + i, f"http://c.example/{i}", "<div><p>All pages alike</p></div>", None) for i in range(5)]
    rows += [(400, None, "<div>No host</div>", None), (401, "http://a.example/x", None, None), (402, "", "", None),
             (403, "http://a.example/long", "<p>" + "word " * 200_000, None)]
    found = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert len(found) == len(rows)
    assert all(found[i] == f"Story number {i} with words {i * 7}" for i in range(60))
    assert all(found[100 + i] == f"Same opening. Story {i}, and more of it." for i in range(60))
    assert {found[300 + i] for i in range(5)} == {"All pages alike"}
    assert (found[400], found[401], found[402]) == ("No host", "", "")
    assert len(found[403]) == 5 * 200_000 - 1


def test_empty_table(spark):
    assert main_text.main_texts(spark.createDataFrame([], PAGES)).collect() == []
