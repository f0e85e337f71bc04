"""Element text and siblings, on markup made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import html


def read(spark, page, selector):
    """What a selector finds in a page."""
    df = spark.createDataFrame([(page,)], "h string").select(html.tag_list(html.markup_only(F.col("h"))).alias("tags"))
    return df.select(selector(F.col("tags"))).first()[0]


@pytest.mark.parametrize("inner, text", [
    ("Caf&eacute; <!-- x --> noir", "Cafénoir"),
    ("&#38;lt;b&#38;gt;", "&lt;b&gt;"),
    ("1990&#150;1995", "1990–1995"),
    ("a &amp; b &amp;amp; c", "a & b &amp; c"),
    ("&pound5 &nosuch; &#x4e2d;&#0;&#99999999999; &", "£5 &nosuch; 中�� &"),
    (" one <b> two </b> three", "onetwothree"),
    ("", ""),
])
def test_element_text(spark, inner, text):
    assert read(spark, f"<h1>{inner}</h1> after", html.title) == text


@pytest.mark.parametrize("after, inner", [
    ("<p>one <b>two</b><br>three</p><p>no</p>", "onetwothree"),
    ("<table><tr><td><p>nested</p></td></tr></table><hr> <p class='x'>sibling</p>", "sibling"),
    ("</article><p>outside</p>", None),
    ("<div><p>nested</p></div>", None),
])
def test_description_is_a_sibling(spark, after, inner):
    page = f"<article><div id='product_description'><div><h2>About</h2></div><p>inner</p></div>{after}"
    assert read(spark, page, html.description) == inner


@pytest.mark.parametrize("page, href", [
    ("<ul><li class='next'>last page</li><li><a href='other'>x</a></li></ul><a href='foot'>y</a>", None),
    ("<ul><li class='next'><b>more</b><li class='next'><a name=n></a><a href=p3>z</a></ul>", "p3"),
    ("<ul><li class='next'>no end tag</ul><a href='foot'>y</a>", None),
    ("<li data-class='next'><a href='no'></a></li><li class='big next'><a href=\"o'x\">y</a></li>", "o'x"),
    ("<li class='nextish'><a href='no'></a></li>", None),
])
def test_next_link_ends_with_its_list_item(spark, page, href):
    assert read(spark, page, html.next_page_href) == href


def test_rating_needs_a_class_of_its_own(spark):
    page = "<p data-class='star-rating One'></p><p class='small star-rating'></p><p class='star-rating Two'></p>"
    assert read(spark, page, html.rating_word) == "star-rating"
    assert read(spark, page.replace("small ", "no-"), html.rating_word) == "Two"
    assert read(spark, "<p>none</p>", html.rating_word) is None


def test_nested_tables_and_articles(spark):
    page = """<table class="table table-striped"><tr><th>UPC</th><td>a <table><tr><td>b</td></tr></table> c</td></tr></table>
      <article class="product_pod"><article>in</article><h3><a>no link</a><a href="x">X</a></h3></article>
      <h3><a href="outside">Y</a></h3><table class="table"><tr><th>UPC</th><td>no</td></tr></table>"""
    assert read(spark, page, lambda t: html.attribute_value(html.attribute_rows(t), "UPC")) == "abc"
    assert read(spark, page, html.product_hrefs) == ["x"]
