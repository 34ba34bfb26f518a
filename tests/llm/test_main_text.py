"""Main text of web pages, on pages made up for these tests."""

import pytest

from strata.llm import main_text

LONG = "Rain fell on the hills all night and the river rose slowly past the old mill while nobody watched it climb."
TAGGED = f"""<!DOCTYPE html><html><head><title>Not this</title><style>p {{ x: "</p>" }}</style></head><body class="has-sidebar">
<div class="cookie-notice"><p>{LONG}</p></div><header><h1>Site</h1></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div class="content sidebar-wrapper"><article><header><h2>The &amp; mill</h2></header><!-- <p>no</p> --><p>First&nbsp;line<br>goes
 on. <p>{LONG} <a href="/x">more</a></p><aside>Pull</aside><form><label>Mail</label></form><blockquote>Yes.</blockquote></article>
<div id="sidebar"><p>{LONG}</p></div></div><section id="comments"><article><p>{LONG}</p></article></section><footer>Bye</footer>"""
PLAIN = f"""<div>Site name</div><div><a href="/a">News</a></div><div><a href="/b">Local sport</a></div><h1>Under the bridge</h1>
<div>{LONG}</div><div>{LONG} {LONG}</div><div>It ended there.</div><div><a href=/c>Other story of the day</a></div>"""


@pytest.fixture(scope="module")
def model(spark):
    return main_text.fit(spark)


def test_main_text_of_whole_pages(spark, model):
    pages = [(1, TAGGED), (2, PLAIN), (3, None), (4, ""), (4, f"<p>{LONG}"), (5, "<script>var a;"), (6, f"{LONG}<!-- open")]
    df = spark.createDataFrame([(i, p, "a", "b") for i, p in pages], "id int, html string, blocks string, `row.x` string")
    found = main_text.with_main_text(df, model)
    assert found.columns == ["id", "html", "blocks", "row.x", "text"]
    rows = found.collect()
    assert all(r["blocks"] == "a" and r["row.x"] == "b" for r in rows)
    assert [r["text"] for r in rows] == [
        f"The & mill\nFirst line goes on.\n{LONG} more\nYes.", f"Under the bridge\n{LONG}\n{LONG} {LONG}\nIt ended there.",
        "", "", LONG, "", LONG]
    assert main_text.with_main_text(df.where("id > 9"), model).count() == 0


def test_expression_equals_the_model(spark, model):
    rows = main_text.labelled_blocks()
    assert len(rows) < 200
    table = spark.createDataFrame([(f,) for _, f in rows], "f array<double>")
    column = main_text.decision(model, [table["f"][i] for i in range(len(main_text.FEATURES))])
    assert [r[0] for r in table.select(column).collect()] == [model.predict(main_text.Vectors.dense(f)) for _, f in rows]


@pytest.mark.parametrize("page, blocks", [
    ("a<b>b</b> c", [("ab c", 2, 0, 0, 0)]),
    ("<p>x<p>y</p>z", [("x", 1, 0, 0, 0), ("y", 1, 0, 0, 0), ("z", 1, 0, 0, 0)]),
    ("1 < 2 &lt; 3", [("1 < 2 < 3", 5, 0, 0, 0)]),
    ("<a href='>'>in link</a> out", [("in link out", 3, 2, 0, 0)]),
    ("<p><a href=x>in</p><p>out</p>", [("in", 1, 1, 0, 0), ("out", 1, 0, 0, 0)]),
    ("<div class='ad'>x<article>y</article>", [("x", 1, 0, 0, 1), ("y", 1, 0, 1, 0)]),
    ("<p hidden>x</p></div></p>y", [("x", 1, 0, 0, 1), ("y", 1, 0, 0, 0)]),
    ("<SCRIPT>'<p>'</script >x<p ", [("x", 1, 0, 0, 0)]),
])
def test_blocks_of_odd_markup(page, blocks):
    assert main_text.page_blocks(page) == blocks


def test_time_grows_with_the_page_alone():
    assert len(main_text.page_blocks("<p>a <div></x>" * 200_000)) == 200_000
    assert main_text.page_blocks("<a '" * 100_000) == []
