"""Main text of the table's pages against their article element, and of layouts the trees have not seen."""

from __future__ import annotations

import html
import re

from earnedflow.llm.main_text import main_texts, made_up_layouts, page_texts, trained


def test_pages_of_the_table(spark, medium_dir):
    source = {r.page_id: r.html for r in spark.read.parquet(f"{medium_dir}/pages.parquet").collect()}
    right = 0
    for r in page_texts(spark, medium_dir).collect():
        article = re.search("<article>(.*)</article>", source[r.page_id], re.DOTALL)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b.replace("<br>", " "))).split())
                  for b in re.split("</?(?:p|h1|div|li|ul)>", article)]
        right += r.text == "\n\n".join(b for b in blocks if b)
        assert r.n_chars == len(r.text)
    assert right / len(source) > 0.98


def test_other_layouts_and_odd_pages(spark):
    menu = "<div id=top-menu><a href=/a>Home</a> <a href=/b>News</a></div>"
    story = "<h1>A &amp; B</h1><p>First  part,<br>with <b>bo</b>ld text.<p>Second part, which is longer than the first, by far."
    page = (f"<body>{menu}<div class='post-content'>{story}<script>if (a < b) {{'</p>'}}</script></div>"
            "<div class=comments><div class=comment><p>I liked it, thanks.</p></div></div><aside>More</aside>"
            "<form><p>Sign up, it is free.</p></form><footer>Imprint</footer>")
    rows = [(1, "u", page, "t"), (2, None, None, "t"), (3, "u", "", "t"), (4, "u", "<p <<< &#x", "t"), (None, "u", "<!-- x", "t")]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string"),
                                                 trained(made_up_layouts())).collect()}
    assert got[1] == "A & B\n\nFirst part, with bold text.\n\nSecond part, which is longer than the first, by far."
    assert got[2] == got[3] == got[None] == "" and len(got) == 5


def test_page_without_names_keeps_headline_and_table(spark):
    menu = "<div><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li><li><a href=/c>Sport</a></li></ul></div>"
    parts = ["Harvest festival opens", "The town opened its festival on Friday, with music, food and a long parade.",
             "Visitors came from far away, and the mayor said that more were expected.", "Day", "Guests", "Friday", "1200"]
    table = "<table><tr><th>{3}</th><th>{4}</th></tr><tr><td>{5}</td><td>{6}</td></tr></table>"
    story = ("<div><h1>{0}</h1><p>{1}</p><p>{2}</p>" + table + "</div>").format(*parts)
    pages = spark.createDataFrame([(1, "u", f"<html><body>{menu}{story}<div>Imprint</div></body></html>")], "page_id long, url string, html string")
    assert main_texts(pages, trained(made_up_layouts())).first().text == "\n\n".join(parts)
    assert main_texts(pages.limit(0), trained(made_up_layouts())).count() == 0
