"""Catalogue extraction from stored crawl fetches (crawl_pages).

Bodies are parsed exactly once, in a narrow pass, into a compact table of
small fields per fetch (links, next link, product fields, attribute values).
Everything after that - earliest-fetch selection, pagination, link lookup,
coverage - works on the compact table, so HTML bodies are never shuffled.

Listing chains are walked by jumps that double in length, so a chain of a
thousand pages takes ten rounds of joins.  Link depth is a frontier loop: each
step joins the newest level with the links, and there are as many steps as levels.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import html as H

HOME, LISTING, DETAIL, OTHER = "home", "listing", "detail", "other"

# Order in which a crawl visits product links: the first link of a key wins.
CRAWL_ORDER = ["site", "category_pos", "page_no", "item_pos"]


# A fetch that timed out or got one of these may go well the next time, up to so many fetches.
RETRIED_STATUS = [500, 502, 503, 504]
MOST_ATTEMPTS = 5


def page_kind(url: Column, site: Column) -> Column:
    catalogue = F.concat(site, F.lit("catalogue/"))
    return (F.when(url == site, F.lit(HOME))
            .when(url.startswith(F.concat(catalogue, F.lit("category/"))), F.lit(LISTING))
            .when(url.startswith(catalogue) & url.endswith("/index.html"), F.lit(DETAIL))
            .otherwise(F.lit(OTHER)))


def page_decode(crawl_pages: DataFrame) -> DataFrame:
    """Every fetched body as text, read as UTF-8 whatever charset was declared."""
    return (crawl_pages.where(F.col("body").isNotNull())
            .select("page_id", "url", H.decode_utf8(F.col("body")).alias("text")))


def page_titles(crawl_pages: DataFrame) -> DataFrame:
    """Visible text of the first h1 of every fetched body (NULL without an h1)."""
    pages = crawl_pages.where(F.col("body").isNotNull()).select("page_id", "url", _tags().alias("_tags"))
    return pages.select("page_id", "url", H.title(F.col("_tags")).alias("title"))


def _tags() -> Column:
    return H.tag_list(H.markup_only(H.decode_utf8(F.col("body"))))


# Fields read from markup, with their types and the pages that have them.
LINKS = {"home_links": "array<struct<href:string,name:string>>", "next_href": "string", "product_hrefs": "array<string>"}
ATTRIBUTES = {"upc": "UPC", "price_text": "Price (excl. tax)", "tax_text": "Tax", "availability": "Availability",
              "reviews_text": "Number of reviews"}
PRODUCT = {"title": "string", "description": "string", "has_rating": "boolean", "rating_word": "string"}
TABLE = {**dict.fromkeys(ATTRIBUTES, "string"), "bad_row": "boolean"}
PARSED = {**LINKS, **PRODUCT, **TABLE}


def page_facts(crawl_pages: DataFrame, fields: Iterable[str] = PARSED) -> DataFrame:
    """One compact row per fetch: status, kind, and the fields its kind needs.

    Only ``fields`` are read from the markup; others are NULL.
    """
    fields, site = set(fields), H.site_root(F.col("url"))
    tags, rows, kind = F.col("_tags"), F.col("_rows"), F.col("kind")
    # A chain may lead through any page, so every page's links count.
    kinds = [HOME] * ("home_links" in fields) + [DETAIL] * bool(fields - set(LINKS))
    read = F.lit(True) if fields & {"next_href", "product_hrefs"} else kind.isin(kinds)
    base = crawl_pages.select(
        "page_id", "url", "fetched_at", "http_status", "body",
        F.col("body").isNotNull().alias("has_body"),
        F.coalesce((F.col("http_status") == 200) & F.col("body").isNotNull(), F.lit(False)).alias("ok"),
        site.alias("site"), page_kind(F.col("url"), site).alias("kind"))
    base = base.withColumn("_tags", F.when(read, _tags())).drop("body").withColumn(
        "_rows", F.when(kind == DETAIL, H.attribute_rows(tags)) if fields & set(TABLE) else F.lit(None))
    found = {
        "home_links": F.when(kind == HOME, H.category_links(tags)),
        "next_href": H.next_page_href(tags), "product_hrefs": H.product_hrefs(tags),
        **{name: F.when(kind == DETAIL, value) for name, value in {
            "title": H.title(tags), "description": H.description(tags),
            "has_rating": H.rating_classes(tags).isNotNull(), "rating_word": H.rating_word(tags)}.items()},
    }
    if fields & set(TABLE):
        found |= {name: H.attribute_value(rows, header) for name, header in ATTRIBUTES.items()}
        found["bad_row"] = F.exists(rows, lambda r: ~r["complete"])
    return base.select(
        "page_id", "url", "fetched_at", "http_status", "has_body", "ok", "site", "kind",
        *[(found[name] if name in fields else F.lit(None).cast(kind_)).alias(name) for name, kind_ in PARSED.items()])


FACT_FIELDS = ["page_id", "http_status", "has_body", "ok", "site", "kind", *PARSED]


def earliest_fetches(facts: DataFrame) -> DataFrame:
    """The earliest fetch of each url (smallest fetched_at, then page_id).

    A map-side-combined ``min(struct(...))`` over the compact rows.
    """
    packed = F.min(F.struct("fetched_at", *FACT_FIELDS)).alias("_e")
    return facts.groupBy("url").agg(packed).select(
        "url", *[F.col(f"_e.{c}").alias(c) for c in ["fetched_at"] + FACT_FIELDS])


class Crawl:
    """The compact, checkpointed view of a crawl that all extraction jobs share."""

    def __init__(self, crawl_pages: DataFrame, fields: Iterable[str] = PARSED, materialize: bool = True):
        facts = page_facts(crawl_pages, fields)
        self.facts = facts.checkpoint(eager=True) if materialize else facts
        pages = earliest_fetches(self.facts)
        self.pages = pages.checkpoint(eager=True) if materialize else pages
        self._chains: DataFrame | None = None

    @classmethod
    def of_facts(cls, facts: DataFrame) -> Crawl:
        """A crawl of only some of the fetches that another has parsed."""
        crawl = cls.__new__(cls)
        crawl.facts, crawl.pages, crawl._chains = facts, earliest_fetches(facts).checkpoint(eager=True), None
        return crawl

    # -- home pages -------------------------------------------------------------
    def category_links(self) -> DataFrame:
        """site, link_pos, name, url of each home page's category links, in page order."""
        homes = self.pages.where((F.col("kind") == HOME) & F.col("has_body"))
        return (homes.select("site", F.posexplode("home_links").alias("_pos", "_link"))
                .select("site", (F.col("_pos") + 1).cast("int").alias("link_pos"),
                        F.col("_link.name").alias("name"),
                        F.concat("site", F.col("_link.href")).alias("url")))

    # -- pagination -------------------------------------------------------------
    def chains(self) -> DataFrame:
        """Every step of every category's listing chain, with the url it would go to next."""
        if self._chains is None:
            self._chains = self._walk_chains()
        return self._chains

    def _next_links(self, starts: DataFrame) -> DataFrame:
        """``_dir``, ``url`` and ``to``: where each page that a chain may pass leads in that chain.

        Every page of a chain begins with the folder of its category, so only such pairs
        are formed, by the lengths that a site's folders have.
        """
        folders = starts.select("site", "_dir").distinct()
        lengths = folders.groupBy("site").agg(F.collect_set(F.length("_dir")).alias("_lengths"))
        pages = self.pages.where(F.col("ok") & F.col("next_href").isNotNull())
        return (pages.select("site", "url", "next_href").join(lengths, "site")
                .withColumn("_length", F.explode("_lengths"))
                .where(F.col("_length") <= F.length("url"))
                .select(F.substring("url", F.lit(1), F.col("_length")).alias("_dir"), "url", "next_href")
                .join(folders.select("_dir").distinct(), "_dir", "left_semi")
                .select("_dir", "url", F.concat("_dir", "next_href").alias("to")))

    def _walk_chains(self) -> DataFrame:
        """Walk all chains by jumps that double in length, so rounds grow with the logarithm of a chain."""
        chain = ["site", "link_pos"]
        starts = self.category_links().select(
            *chain, F.regexp_replace("url", r"index\.html$", "").alias("_dir"),
            F.lit(1).alias("page_no"), "url").checkpoint(eager=True)
        links = self._next_links(starts).checkpoint(eager=True)
        jumps, growing, ended, reach = links, starts, [], 1
        while not growing.isEmpty():
            further = growing.join(jumps, ["_dir", "url"]).select(
                *chain, "_dir", (F.col("page_no") + reach).alias("page_no"), F.col("to").alias("url"))
            steps, reach = growing.unionByName(further).checkpoint(eager=True), 2 * reach
            # A chain grows on while it fills the whole reach and has met no page twice.
            open_ends = (steps.groupBy(*chain, "url").agg(F.count(F.lit(1)).alias("_n"))
                         .groupBy(*chain).agg(F.sum("_n").alias("_steps"), F.max("_n").alias("_most"))
                         .where((F.col("_steps") == reach) & (F.col("_most") == 1)).select(*chain))
            ended.append(steps.join(open_ends, chain, "left_anti"))
            growing = steps.join(open_ends, chain, "left_semi").checkpoint(eager=True)
            onward = jumps.select("_dir", F.col("url").alias("to"), F.col("to").alias("_far"))
            jumps = jumps.join(onward, ["_dir", "to"]).select(
                "_dir", "url", F.col("_far").alias("to")).checkpoint(eager=True)
        steps = reduce(DataFrame.unionByName, ended, starts.limit(0))
        firsts = steps.groupBy(*chain, "url").agg(F.min("page_no").alias("_first"))
        stops = (steps.join(firsts, [*chain, "url"]).where(F.col("page_no") > F.col("_first"))
                 .groupBy(*chain).agg(F.min("page_no").alias("_stop")))
        fetched = self.pages.select("url", F.lit(True).alias("_fetched"))
        return (steps.join(stops, chain, "left")
                .where(F.col("_stop").isNull() | (F.col("page_no") < F.col("_stop")))
                .join(fetched, "url", "left").join(links, ["_dir", "url"], "left")
                .select(*chain, "page_no", "url", F.coalesce("_fetched", F.lit(False)).alias("fetched"),
                        F.coalesce(F.col("page_no") + 1 == F.col("_stop"), F.lit(False)).alias("repeat_stop"),
                        F.col("to").alias("next_url")).checkpoint(eager=True))

    def follow_pagination(self) -> DataFrame:
        return self.chains().select("site", "link_pos", F.col("page_no").cast("int"), "url",
                                    "fetched", "repeat_stop")

    def pagination_anomalies(self) -> DataFrame:
        """Chains that stop at a repeated page or at a page never fetched."""
        chains = self.chains()
        pages = chains.groupBy("site", "link_pos").agg(
            F.sum(F.col("fetched").cast("int")).cast("int").alias("pages"),
            F.max(F.struct("page_no", "fetched", "repeat_stop", "url", "next_url"))
            .alias("_last"))
        names = self.category_links().select("site", "link_pos",
                                             F.col("name").alias("category_name"))
        last = F.col("_last")
        kind = (F.when(last["repeat_stop"], F.lit("cycle"))
                .when(~last["fetched"], F.lit("missing")))
        return (pages.withColumn("kind", kind).where(F.col("kind").isNotNull())
                .join(names, ["site", "link_pos"], "left")
                .select("site", "link_pos", "category_name", "kind",
                        F.when(F.col("kind") == "cycle", last["next_url"])
                        .otherwise(last["url"]).alias("url"), "pages"))

    # -- product links ----------------------------------------------------------
    def product_links(self) -> DataFrame:
        """Product links of every fetched chain page, tagged with the category walked."""
        chain_pages = self.chains().where(F.col("fetched")).select(
            "site", "link_pos", "page_no", "url")
        hrefs = self.pages.select("url", "product_hrefs")
        names = self.category_links().select("site", "link_pos",
                                             F.col("name").alias("category_name"))
        links = (chain_pages.join(hrefs, "url")
                 .select("site", "link_pos", "page_no",
                         F.posexplode("product_hrefs").alias("_pos", "_href")))
        return (links.join(names, ["site", "link_pos"])
                .select("site", "link_pos", "category_name", F.col("page_no").cast("int"),
                        (F.col("_pos") + 1).cast("int").alias("item_pos"),
                        F.concat("site", F.lit("catalogue/"),
                                 F.replace(F.col("_href"), F.lit("../../../"), F.lit("")))
                        .alias("url")))

    def page_lookup(self, links: DataFrame | None = None) -> DataFrame:
        """Each distinct product link with the earliest fetch answering it, or why none does."""
        links = links if links is not None else self.product_links()
        urls = links.select("url").distinct()
        fetch = self.pages.select("url", "page_id", "http_status", "ok")
        return (urls.join(fetch, "url", "left")
                .select("url", "page_id", "http_status",
                        F.when(F.col("ok"), F.lit("ok"))
                        .when(F.col("page_id").isNull(), F.lit("missing"))
                        .otherwise(F.lit("failed")).alias("status")))

    # -- detail pages -----------------------------------------------------------
    def detail_pages(self) -> DataFrame:
        return self.pages.where((F.col("kind") == DETAIL) & F.col("ok"))

    def product_fields(self) -> DataFrame:
        return self.detail_pages().select("url", "title", "description", "rating_word")

    def pivot_attributes(self) -> DataFrame:
        return self.detail_pages().select("url", "upc", "price_text", "tax_text",
                                          "availability", "reviews_text", "bad_row")

    def product_records(self) -> DataFrame:
        """One raw record per product link, as a scraper would emit it, with ``page_reason``.

        ``page_reason`` names why the link's detail page yields no record
        ('page_missing', 'page_failed', 'missing_h1', 'missing_rating'); it is
        NULL when the record can go on to cleaning.
        """
        links = self.product_links()
        # A category keeps the url of its first link, even if that one leads to no good record.
        category_urls = self.category_links().groupBy(F.col("name").alias("category_name")).agg(
            F.min(F.struct("site", "link_pos", "url"))["url"].alias("category_url"))
        details = self.pages.select(
            "url", F.col("page_id").alias("_page"), F.col("ok").alias("_ok"),
            F.col("fetched_at").alias("scraped_at"), "title", "description", "has_rating",
            "rating_word", "upc", "price_text", "tax_text", "availability", "reviews_text")
        reason = (F.when(F.col("_page").isNull(), F.lit("page_missing"))
                  .when(~F.col("_ok"), F.lit("page_failed"))
                  .when(F.col("title").isNull(), F.lit("missing_h1"))
                  .when(~F.coalesce(F.col("has_rating"), F.lit(False))
                        | F.col("rating_word").isNull(), F.lit("missing_rating")))
        return (links.join(category_urls, "category_name").join(details, "url", "left")
                .select("url", "category_name", "category_url",
                        F.col("link_pos").alias("category_pos"), "page_no", "item_pos",
                        "scraped_at", "site", "title", "description", "rating_word", "upc",
                        "price_text", "tax_text", "availability", "reviews_text",
                        reason.alias("page_reason")))

    # -- site summaries ---------------------------------------------------------
    def category_name_conflicts(self) -> DataFrame:
        """Names a home page links to more than one distinct url."""
        links = self.category_links()
        return (links.groupBy("site", "name")
                .agg(F.count(F.lit(1)).cast("long").alias("links"),
                     F.count_distinct("url").cast("long").alias("urls"),
                     F.min(F.struct("link_pos", "url"))["url"].alias("first_url"))
                .where(F.col("urls") > 1))

    def coverage_per_site(self) -> DataFrame:
        """Per site with a home page: links, listing pages, product links and their status."""
        sites = self.pages.where(F.col("kind") == HOME).select("site").distinct()
        links = self.category_links()
        cats = links.groupBy("site").agg(
            F.count(F.lit(1)).alias("category_links"),
            F.count_distinct("name").alias("distinct_names"))
        listing = (self.chains().where(F.col("fetched")).groupBy("site")
                   .agg(F.count(F.lit(1)).alias("listing_pages")))
        products = self.product_links()
        prod = products.groupBy("site").agg(
            F.count(F.lit(1)).alias("product_links"),
            F.count_distinct("url").alias("distinct_products"))
        status = (products.select("site", "url").distinct()
                  .join(self.page_lookup(products).select("url", "status"), "url")
                  .groupBy("site")
                  .agg(*[F.sum((F.col("status") == s).cast("long")).alias(s)
                         for s in ("ok", "failed", "missing")]))
        out = sites
        for part in (cats, listing, prod, status):
            out = out.join(part, "site", "left")
        counts = ["category_links", "distinct_names", "listing_pages", "product_links",
                  "distinct_products", "ok", "failed", "missing"]
        return out.select("site", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                    for c in counts])

    # -- link depth -------------------------------------------------------------
    def link_edges(self) -> DataFrame:
        """(src, dst) links from each ok home and listing page's earliest fetch."""
        ok = self.pages.where(F.col("ok"))
        home = (ok.where(F.col("kind") == HOME)
                .select(F.col("url").alias("src"), "site", F.explode("home_links").alias("_l"))
                .select("src", "site", F.concat("site", F.col("_l.href")).alias("dst")))
        listing = ok.where(F.col("kind") == LISTING)
        nxt = (listing.where(F.col("next_href").isNotNull())
               .select(F.col("url").alias("src"), "site",
                       F.concat(H.directory_of(F.col("url")), F.col("next_href")).alias("dst")))
        prods = (listing.select(F.col("url").alias("src"), "site",
                                F.explode("product_hrefs").alias("_h"))
                 .select("src", "site",
                         F.concat("site", F.lit("catalogue/"),
                                  F.replace(F.col("_h"), F.lit("../../../"), F.lit("")))
                         .alias("dst")))
        return home.unionByName(nxt).unionByName(prods).distinct()

    def page_depth(self) -> DataFrame:
        """Fewest links from the site's home page to every stored url reached."""
        edges = self.link_edges().checkpoint(eager=True)
        stored = self.pages.select("url", "site")
        frontier = (stored.where(F.col("url") == F.col("site"))
                    .select("url", "site", F.lit(0).alias("depth")))
        frontier = frontier.checkpoint(eager=True)
        levels = [frontier]
        depth = 0
        while not frontier.isEmpty():
            depth += 1
            reached = reduce(DataFrame.unionByName, levels).select("url")
            frontier = (frontier.join(edges.withColumnRenamed("src", "url"), ["url", "site"])
                        .select(F.col("dst").alias("url"), "site").distinct()
                        .join(stored, ["url", "site"], "left_semi")
                        .join(reached, "url", "left_anti")
                        .withColumn("depth", F.lit(depth))
                        .checkpoint(eager=True))
            levels.append(frontier)
        return (reduce(DataFrame.unionByName, levels)
                .select("url", "site", F.col("depth").cast("int")))

    def frontier(self) -> DataFrame:
        """Linked urls without a good fetch that are new, or whose failures are worth a retry."""
        good = Crawl.of_facts(self.facts.where("ok"))
        edges = good.link_edges().checkpoint(eager=True)
        level = (self.facts.where(F.col("url") == F.col("site")).select("url", "site").distinct()
                 .checkpoint(eager=True))
        levels = [level]
        while not level.isEmpty():
            reached = reduce(DataFrame.unionByName, levels)
            level = (level.join(edges.withColumnRenamed("src", "url"), ["url", "site"])
                     .groupBy(F.col("dst").alias("url")).agg(F.min("site").alias("site"))
                     .join(reached, "url", "left_anti").checkpoint(eager=True))
            levels.append(level)
        status = F.col("http_status")
        fetches = self.facts.groupBy("url").agg(
            F.count(F.lit(1)).cast("int").alias("attempts"), F.max("ok").alias("_good"),
            F.min(status.isNull() | status.isin(RETRIED_STATUS)).alias("_passing"))
        never = F.col("attempts").isNull()
        again = ~F.col("_good") & F.col("_passing") & (F.col("attempts") <= MOST_ATTEMPTS)
        return (reduce(DataFrame.unionByName, levels).join(fetches, "url", "left").where(never | again)
                .select("url", "site", F.when(never, F.lit("new")).otherwise(F.lit("retry")).alias("reason"),
                        F.coalesce("attempts", F.lit(0)).alias("attempts")))

    def unreachable_pages(self, crawl_pages: DataFrame) -> DataFrame:
        """Stored urls that no link path from a home page reaches."""
        reached = self.page_depth().select("url")
        return (self.pages.join(reached, "url", "left_anti")
                .join(crawl_pages.groupBy("url").agg(F.count(F.lit(1)).alias("fetches")), "url")
                .select("url", F.col("fetches").cast("long"),
                        F.col("http_status").alias("first_status")))
