"""HTML scoped to the storefront page template, as built-in Column expressions.

There is no HTML parser on the JVM side of Spark, and a Python parser per
row would be the slow path.  So each page is read once into the list of its
tags with their depth, after comments, scripts and styles are removed, and the
selectors the jobs need are array expressions over that list.  Everything here
runs inside Spark, row by row, with no data leaving the executor.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.parsing import strip_space

# A character reference: a number, a name with its semicolon, or a name that needs none.
_REFERENCE = (r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z][a-zA-Z0-9]*;|(?:"
              + "|".join(sorted((n for n in html5 if not n.endswith(";")), key=len, reverse=True)) + "))")
# Numbers 128 to 159 stand for the characters of Windows-1252, as browsers read them.
_WINDOWS = {f"{n}": bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)}
# Elements that have no closing tag.
_VOID = ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"]

_NOT_MARKUP = r"(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)|<style\b.*?(?:</style\s*>|$)"


def decode_utf8(body: Column) -> Column:
    """Bytes read as UTF-8, each invalid byte sequence replaced by U+FFFD, never failing."""
    return F.make_valid_utf8(body.cast("string"))


def markup_only(html: Column) -> Column:
    """The page with an empty tag for each comment, script and style, which hold no elements."""
    return F.regexp_replace(html, _NOT_MARKUP, "<!>")


def _code_point_char(code: Column) -> Column:
    return F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")


def _constant_map(entries: dict[str, str]) -> Column:
    """A map that the optimizer turns into one constant."""
    return F.from_json(F.lit(json.dumps(entries)), "map<string,string>")


def _referred(ref: Column) -> Column:
    """What one character reference stands for; an unknown name stands for itself."""
    hexadecimal = F.conv(F.regexp_extract(ref, "^&#[xX]([0-9a-fA-F]+)", 1), 16, 10)
    digits = F.when(ref.rlike("^&#[xX]"), hexadecimal).otherwise(
        F.regexp_extract(ref, "^&#0*([0-9]+)", 1))
    code = digits.try_cast("long")
    valid = (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    numbered = (F.when(code.between(128, 159), F.try_element_at(_constant_map(_WINDOWS), code.cast("string")))
                .when(valid, _code_point_char(F.when(valid, code))).otherwise(F.lit("\ufffd")))
    named = F.try_element_at(_constant_map(html5), F.substring(ref, 2, 64))
    return F.when(ref.startswith("&#"), numbered).otherwise(F.coalesce(named, ref))


def decode_entities(text: Column) -> Column:
    """Every character reference replaced once; what it gives is not decoded again."""
    between = F.split(text, _REFERENCE, -1)
    refs = F.regexp_extract_all(text, F.lit(_REFERENCE), 0)
    decoded = F.array_join(F.zip_with(between, refs, lambda t, r: F.concat(
        t, F.when(r.isNull(), F.lit("")).otherwise(_referred(r)))), "")
    return F.when(F.contains(text, F.lit("&")), decoded).otherwise(text)


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


# -- elements ---------------------------------------------------------------------------
def tag_list(markup: Column) -> Column:
    """The page's tags in order, each with the text after it and its place among the elements.

    array<struct<tag, text, name, closing, level, at>>: ``level`` is the depth of the element that
    an opening tag begins, and the depth left after a closing one; ``at`` is the position from 1.
    A closing tag ends all elements opened since its own; one that ends nothing is ignored.
    """
    pieces = F.regexp_extract_all(markup, F.lit("<[^>]*>[^<]*"), 0)
    named = lambda p: F.lower(F.regexp_extract(p, r"^</?([a-zA-Z][\w-]*)", 1))
    single, opening, closing = range(3)
    tags = F.transform(pieces, lambda p: _let(named(p), lambda name: F.struct(
        F.substring(p, F.lit(1), F.instr(p, F.lit(">"))).alias("tag"),
        F.substring(p, F.instr(p, F.lit(">")) + 1, F.length(p)).alias("text"), name.alias("name"),
        F.when(F.startswith(p, F.lit("</")), closing)
        .when((name == "") | name.isin(_VOID) | (F.substring(p, F.instr(p, F.lit(">")) - 1, F.lit(1)) == "/"), single).otherwise(opening).alias("kind"))))

    def place(acc: Column, t: Column) -> Column:
        # Names of the open elements, the innermost first; how many are open before each tag.
        stack, name = acc["stack"], t["name"]
        ended = F.array_position(stack, name).cast("int")
        after = (F.when(t["kind"] == opening, F.concat(F.array(name), stack))
                 .when(t["kind"] == closing, F.slice(stack, ended + 1, F.size(stack))).otherwise(stack))
        return F.struct(after.alias("stack"), F.array_append(acc["open"], F.size(stack)).alias("open"))

    start = F.struct(F.array().cast("array<string>").alias("stack"), F.array().cast("array<int>").alias("open"))
    after = lambda end: F.when(F.size(end["open"]) > 0, F.array_append(
        F.slice(end["open"], F.lit(2), F.size(end["open"])), F.size(end["stack"]))).otherwise(end["open"])
    return _let(tags, lambda ts: F.transform(
        F.arrays_zip(ts.alias("t"), F.aggregate(ts, start, place, after).alias("open")), lambda z, i: F.struct(
            *[z["t"][c].alias(c) for c in ("tag", "text", "name")], (z["t"]["kind"] == closing).alias("closing"),
            (z["open"] + (z["t"]["kind"] == single).cast("int")).alias("level"), (i + 1).alias("at"))))


def attribute(tag: Column, name: str) -> Column:
    """Value of an attribute of an opening tag, NULL if it has none."""
    quoted = F.regexp_extract(tag, rf"""(?is)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", 1)
    return _let(quoted, lambda q: F.when(q.rlike("""^["']"""), F.substring(q, F.lit(2), F.length(q) - 2))
                .when(q != "", q))


def has_class(tag: Column, *names: str) -> Column:
    """True when the white-space separated classes of an opening tag contain every name."""
    classes = F.split(strip_space(attribute(tag, "class")), r"\s+")
    return F.coalesce(F.size(F.array_intersect(classes, F.lit(list(names)))) == len(set(names)), F.lit(False))


def elements(tags: Column, name: str, *classes: str) -> Column:
    """Opening tags of all elements of that name and classes, in document order."""
    def wanted(t: Column) -> Column:
        named = ~t["closing"] & (t["name"] == name)
        return named & has_class(t["tag"], *classes) if classes else named

    return F.filter(tags, wanted)


def _until_closed(rest: Column, level: Column) -> Column:
    """The tags up to the one that leaves fewer than ``level`` elements open."""
    def cut(tags: Column) -> Column:
        end = F.array_position(F.transform(tags, lambda t: t["closing"] & (t["level"] < level)), True).cast("int")
        return _let(end, lambda e: F.when(e > 0, F.slice(tags, F.lit(1), e - 1)).otherwise(tags))

    return _let(rest, cut)


def inside(tags: Column, element: Column) -> Column:
    """The tags inside an element of the page; ``tags`` is the whole page's list."""
    rest = F.slice(tags, element["at"] + 1, F.size(tags))
    return _until_closed(rest, element["level"])


def within(tags: Column, outer: Column, name: str, *classes: str) -> Column:
    """Elements inside any of the ``outer`` ones, in document order."""
    return F.flatten(F.transform(outer, lambda e: elements(inside(tags, e), name, *classes)))


def first(items: Column) -> Column:
    return F.try_element_at(items, F.lit(1))


def text_of(tags: Column, element: Column) -> Column:
    """Element text: entities decoded, each text node stripped, joined with nothing; NULL without an element."""
    def read(e: Column) -> Column:
        nodes = F.concat(F.array(e["text"]), F.transform(inside(tags, e), lambda t: t["text"]))
        return F.array_join(F.transform(nodes, lambda t: strip_space(decode_entities(t))), "")

    return _let(element, read)


# -- template selectors ---------------------------------------------------------------
def category_links(tags: Column) -> Column:
    """Anchors of the list nested in the first list item of div.side_categories.

    Returns array<struct<href, name>> in document order; the first-level anchor
    (the all-books link) is not part of the nested list.
    """
    item = first(within(tags, F.array(first(elements(tags, "div", "side_categories"))), "li"))
    nested = first(within(tags, F.array(item), "ul"))
    links = F.transform(within(tags, F.array(nested), "a"), lambda a: F.struct(
        attribute(a["tag"], "href").alias("href"), text_of(tags, a).alias("name")))
    return F.coalesce(F.filter(links, lambda a: a["href"].isNotNull()),
                      F.array().cast("array<struct<href:string,name:string>>"))


def _hrefs(anchors: Column) -> Column:
    return F.filter(F.transform(anchors, lambda a: attribute(a["tag"], "href")), lambda h: h.isNotNull())


def next_page_href(tags: Column) -> Column:
    """href of the first anchor inside li.next, NULL when there is none."""
    return first(_hrefs(within(tags, elements(tags, "li", "next"), "a")))


def product_hrefs(tags: Column) -> Column:
    """hrefs of the anchors inside h3 of each article.product_pod, in document order."""
    return _hrefs(within(tags, within(tags, elements(tags, "article", "product_pod"), "h3"), "a"))


def title(tags: Column) -> Column:
    """Element text of the first h1."""
    return text_of(tags, first(elements(tags, "h1")))


def description(tags: Column) -> Column:
    """Element text of the first p that follows the #product_description element as a sibling."""
    marked = first(F.filter(tags, lambda t: ~t["closing"] & F.coalesce(
        attribute(t["tag"], "id") == "product_description", F.lit(False))))

    def sibling(m: Column) -> Column:
        after = _until_closed(F.slice(tags, m["at"] + 1, F.size(tags)), m["level"] - 1)
        return first(F.filter(after, lambda t: ~t["closing"] & (t["name"] == "p") & (t["level"] == m["level"])))

    return text_of(tags, _let(marked, sibling))


def rating_classes(tags: Column) -> Column:
    """Class list of the first p whose classes include star-rating (NULL if none)."""
    return attribute(first(elements(tags, "p", "star-rating"))["tag"], "class")


def rating_word(tags: Column) -> Column:
    """Second class token of the first p.star-rating, verbatim; NULL if missing."""
    return F.try_element_at(F.split(strip_space(rating_classes(tags)), r"\s+"), F.lit(2))


def attribute_rows(tags: Column) -> Column:
    """Rows of every table.table.table-striped as array<struct<header, value, complete>>."""
    rows = within(tags, elements(tags, "table", "table", "table-striped"), "tr")

    cells = F.transform(rows, lambda tr: _let(inside(tags, tr), lambda own: F.struct(
        first(elements(own, "th")).alias("th"), first(elements(own, "td")).alias("td"))))
    return F.transform(cells, lambda c: F.struct(
        text_of(tags, c["th"]).alias("header"), text_of(tags, c["td"]).alias("value"),
        (c["th"].isNotNull() & c["td"].isNotNull()).alias("complete")))


def attribute_value(rows: Column, header: str) -> Column:
    """Value of the last complete row with this exact header, NULL when absent."""
    hits = F.filter(rows, lambda r: r["complete"] & (r["header"] == F.lit(header)))
    return F.try_element_at(hits, F.lit(-1))["value"]


def site_root(url: Column) -> Column:
    """Scheme, host and '/' of an absolute URL."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+/)", 1)


def directory_of(url: Column) -> Column:
    """The URL up to and including its last '/'."""
    return F.regexp_extract(url, r"^(.*/)", 1)
