"""Extraction from stored pages, on small hand-written pages of the storefront template."""

import datetime

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.functions.html import next_page_href, tag_list
from shelfwise.plans import crawl
from shelfwise.schemas import CRAWL_PAGES
from shelfwise.streaming.page_streams import detail_records

SITE = "https://shop.example/"
HOME = """<html><head><script>var x = '<h1>not a title</h1>';</script></head><body>
<!-- <div class="side_categories"><ul><li><a href="x">Hidden</a></li></ul></div> -->
<div class="side_categories"><ul><li><a href="catalogue/category/all/index.html">All</a>
  <ul>
    <li><a href="catalogue/category/all/poetry/index.html">
        Poetry
    </a></li>
    <li><a href="catalogue/category/all/travel/index.html">Travel &amp; Maps</a></li>
  </ul>
</li></ul></div></body></html>"""
LISTING = """<html><body>
<article class="product_pod"><a href="cover.jpg">cover</a>
  <h3><a href="../../../amber-road/index.html">Amber ...</a></h3></article>
<ul><li class="next"><a href="page-2.html">next</a></li></ul></body></html>"""
LISTING_2 = """<html><body>
<article class="product_pod"><h3><a href="../../../blue-hour/index.html">Blue</a></h3></article>
<ul><li class="next"><a href="index.html">again</a></li></ul></body></html>"""
DETAIL = """<html><body><h1> Amber Road </h1>
<p class="star-rating Three"></p>
<div id="product_description"><h2>About</h2></div>
<p>Salt &amp; <b>sea</b> air</p>
<table class="table table-striped">
  <tr><th>UPC</th><td>u01</td></tr>
  <tr><th>Binding</th><td>Paper</td></tr>
  <tr><th>Price (excl. tax)</th><td>£10.00</td></tr>
  <tr><th>Tax</th><td>£9.99</td></tr>
  <tr><th>Tax</th><td>£1.00</td></tr>
  <tr><th>Availability</th><td>In stock (3 available)</td></tr>
  <tr><th>Number of reviews</th><td>0</td></tr>
</table>
<p class="star-rating One"></p></body></html>"""
BROKEN = """<html><body><p>No heading here</p>
<table class="table table-striped"><tr><td>orphan cell</td></tr></table></body></html>"""


@pytest.fixture(scope="module")
def stored(spark):
    t = datetime.datetime(2026, 3, 2, 12, 0, 0)
    poetry = SITE + "catalogue/category/all/poetry/"
    rows = [
        (1, SITE, t, 200, "text/html", HOME.encode()),
        (2, poetry + "index.html", t, 200, "text/html", LISTING.encode()),
        (3, poetry + "page-2.html", t, 200, "text/html", LISTING_2.encode()),
        (4, SITE + "catalogue/amber-road/index.html", t, 200, "text/html; charset=utf-8",
         DETAIL.encode("utf-8")),
        (5, SITE + "catalogue/amber-road/index.html", t + datetime.timedelta(days=2), 200,
         "text/html", BROKEN.encode()),
        (6, SITE + "catalogue/blue-hour/index.html", t, 200, "text/html; charset=utf-8",
         BROKEN.encode("latin-1")),
        (7, SITE + "catalogue/category/all/travel/index.html", t, 404, "text/html",
         b"<html><body><h1>Not found</h1></body></html>"),
    ]
    pages = spark.createDataFrame(rows, CRAWL_PAGES)
    return pages, crawl.Crawl(pages)


def test_category_links_skip_top_level_and_comments(stored):
    _, c = stored
    got = [(r.link_pos, r.name, r.url) for r in c.category_links().orderBy("link_pos").collect()]
    assert got == [(1, "Poetry", SITE + "catalogue/category/all/poetry/index.html"),
                   (2, "Travel & Maps", SITE + "catalogue/category/all/travel/index.html")]


def test_pagination_stops_at_repeat_and_failed_pages(stored):
    _, c = stored
    got = [(r.link_pos, r.page_no, r.url.rsplit("/", 1)[1], r.fetched, r.repeat_stop)
           for r in c.follow_pagination().orderBy("link_pos", "page_no").collect()]
    assert got == [(1, 1, "index.html", True, False), (1, 2, "page-2.html", True, True),
                   (2, 1, "index.html", True, False)]
    anomalies = c.pagination_anomalies().collect()
    assert [(a.kind, a.pages) for a in anomalies] == [("cycle", 2)]


def test_product_links_and_lookup(stored):
    _, c = stored
    links = [(r.category_name, r.page_no, r.item_pos, r.url)
             for r in c.product_links().orderBy("page_no").collect()]
    assert links == [("Poetry", 1, 1, SITE + "catalogue/amber-road/index.html"),
                     ("Poetry", 2, 1, SITE + "catalogue/blue-hour/index.html")]
    status = {r.url.split("/")[-2]: (r.page_id, r.status) for r in c.page_lookup().collect()}
    assert status == {"amber-road": (4, "ok"), "blue-hour": (6, "ok")}


def test_detail_fields_from_earliest_fetch(stored):
    _, c = stored
    fields = {r.url.split("/")[-2]: r for r in c.product_fields().collect()}
    amber = fields["amber-road"]
    assert (amber.title, amber.description, amber.rating_word) == (
        "Amber Road", "Salt &seaair", "Three")
    assert fields["blue-hour"].title is None and fields["blue-hour"].rating_word is None
    attrs = {r.url.split("/")[-2]: r for r in c.pivot_attributes().collect()}
    a = attrs["amber-road"]
    assert (a.upc, a.price_text, a.tax_text, a.availability, a.reviews_text, a.bad_row) == (
        "u01", "£10.00", "£1.00", "In stock (3 available)", "0", False)
    assert attrs["blue-hour"].bad_row is True


def test_page_titles_and_decoding(stored, spark):
    pages, _ = stored
    titles = {r.page_id: r.title for r in crawl.page_titles(pages).collect()}
    assert titles[1] is None and titles[4] == "Amber Road" and titles[7] == "Not found"
    latin = spark.createDataFrame([(1, "u", None, 200, "text/html", "café".encode("latin-1"))],
                                  CRAWL_PAGES)
    assert crawl.page_decode(latin).first().text == "caf�"


def test_depth_and_unreachable(stored):
    pages, c = stored
    depth = {r.url.replace(SITE, ""): r.depth for r in c.page_depth().collect()}
    assert depth == {"": 0, "catalogue/category/all/poetry/index.html": 1,
                     "catalogue/category/all/travel/index.html": 1,
                     "catalogue/category/all/poetry/page-2.html": 2,
                     "catalogue/amber-road/index.html": 2,
                     "catalogue/blue-hour/index.html": 3}
    assert c.unreachable_pages(pages).collect() == []


def test_pages_become_catalogue_books(spark, stored, tmp_path):
    stored[0].write.parquet(f"{tmp_path}/crawl_pages.parquet")
    books = jobs.ingest_catalog_from_pages(spark, str(tmp_path)).collect()
    assert [(r.book_id, r.upc, r.title, r.description, float(r.price_no_tax), float(r.tax), r.stock, r.rating)
            for r in books] == [(1, "u01", "Amber Road", "Salt &seaair", 10.0, 1.0, 3, 3)]


def test_fetch_without_status_is_fetched_but_failed(spark):
    t = datetime.datetime(2026, 3, 2, 12)
    listing = SITE + "catalogue/category/all/poetry/index.html"
    book = SITE + "catalogue/amber-road/index.html"
    rows = [(1, SITE, t, 200, "text/html", HOME.encode()),
            (2, listing, t, None, "text/html", LISTING.encode()),
            (3, book, t, None, "text/html", DETAIL.encode())]
    pages = spark.createDataFrame(rows, CRAWL_PAGES)
    c = crawl.Crawl(pages)
    assert [(r.url, r.fetched) for r in c.follow_pagination().where("link_pos = 1").collect()] == [
        (listing, True)]
    assert [r.url for r in c.product_links().collect()] == [book]
    assert [r.status for r in c.page_lookup().collect()] == ["failed"]
    assert [r.page_reason for r in c.product_records().collect()] == ["page_failed"]
    assert [r.reason for r in detail_records(pages).collect()] == ["failed"]


def test_attribute_ends_at_its_own_quote(spark):
    html = """<li class="next"><a href="o'brien/index.html">next</a></li>"""
    df = spark.createDataFrame([(html,)], "html string")
    assert df.select(next_page_href(tag_list(F.col("html")))).first()[0] == "o'brien/index.html"


def _chain_pages(spark, nexts: dict[int, int | None]):
    """A home page with one category, and listing pages that lead to the given numbers."""
    at = lambda n: "index.html" if n == 1 else f"page-{n}.html"
    folder = SITE + "catalogue/category/all/poetry/"
    page = lambda n: (f'<li class="next"><a href="{at(n)}">next</a></li>' if n else "<p>end</p>").encode()
    time = datetime.datetime(2026, 3, 2)
    rows = [(0, SITE, time, 200, "text/html", HOME.encode())]
    rows += [(n, folder + at(n), time, 200, "text/html", page(to)) for n, to in nexts.items()]
    return crawl.Crawl(spark.createDataFrame(rows, CRAWL_PAGES)), folder


@pytest.mark.parametrize("nexts, pages, fetched, repeats", [
    ({n: n + 1 if n < 21 else None for n in range(1, 22)}, 21, True, False),
    ({n: n + 1 if n < 7 else 3 for n in range(1, 8)}, 7, True, True),
    ({1: 1}, 1, True, True),
    ({n: n + 1 for n in range(1, 9)}, 9, False, False),
])
def test_long_cyclic_and_broken_chains(spark, nexts, pages, fetched, repeats):
    found, _ = _chain_pages(spark, nexts)
    rows = found.follow_pagination().where("link_pos = 1").orderBy("page_no").collect()
    assert [r.page_no for r in rows] == list(range(1, pages + 1))
    assert [r.fetched for r in rows] == [True] * (pages - 1) + [fetched]
    assert [r.repeat_stop for r in rows] == [False] * (pages - 1) + [repeats]


def test_frontier_lists_new_and_retried_urls(spark):
    found, folder = _chain_pages(spark, {1: 2, 2: 3})
    time = datetime.datetime(2026, 3, 3)
    travel = SITE + "catalogue/category/all/travel/index.html"
    fetches = [(50 + i, travel, time, s, None, None) for i, s in enumerate([None, 503])]
    facts = crawl.page_facts(spark.createDataFrame(fetches, CRAWL_PAGES))
    rows = {tuple(r) for r in crawl.Crawl.of_facts(found.facts.unionByName(facts)).frontier().collect()}
    assert rows == {(folder + "page-3.html", SITE, "new", 0), (travel, SITE, "retry", 2)}
    final = crawl.page_facts(spark.createDataFrame([(60, travel, time, 404, None, None)], CRAWL_PAGES))
    rows = crawl.Crawl.of_facts(found.facts.unionByName(facts).unionByName(final)).frontier()
    assert [r.url for r in rows.collect()] == [folder + "page-3.html"]
