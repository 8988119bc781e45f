"""From stored crawl fetches to harvested reviews.

The crawl walks listing pages of each category, then the review pages of each
listed product, retrying a page until it shows blocks.  Here that walk is a
plan over stored fetches:

1. ``parse_*_fetches``: one ``mapInPandas`` pass parses each stored attempt
   once (attempt caps and page caps are applied before it, and pages with no
   block marker skip Python entirely); ``html`` is dropped right there, so it
   never reaches a shuffle.
2. ``*_pages``: the first usable attempt per page is a grouped ``min`` over a
   struct key, carrying its blocks along; review pages are hash-partitioned by
   (crawl, product) once, which serves that aggregate, the pagination window
   and the per-product reports without another exchange.
3. Blocks are exploded from the chosen attempts and resolved with native
   expressions; the join to listing appearances is an equi-join that adaptive
   execution can broadcast when the product side is measured small.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ratewise.functions import codec, markup
from ratewise.schemas import LISTING_BLOCK, REVIEW_BLOCK

# Attempts the crawler makes per page before it gives up.
LISTING_MAX_ATTEMPTS = 101
REVIEW_MAX_ATTEMPTS = 11
# Pages the crawler walks: listing pages 2-200, review pages 1-100.
LISTING_FIRST_PAGE = 2
LISTING_LAST_PAGE = 200
REVIEW_LAST_PAGE = 100
# URL templates of the walk.
LISTING_URL_TEMPLATE = "https://market.example/s?i={category}&page={page}"
REVIEW_URL_TEMPLATE = (
    "https://market.example/product-reviews/{asin}/ref=cm_cr_paging?ie=UTF8&sortBy=recent&pageNumber={page}"
)
# The suffix a star rating text carries.
RATING_SUFFIX = " out of 5 stars"

_FETCH_KEYS = ("fetch_id", "crawl_id", "page", "attempt", "fetched_at")


def _fill(template: str, **values: Column) -> Column:
    out = F.lit(template)
    for name, value in values.items():
        out = F.replace(out, F.lit("{" + name + "}"), value.cast("string"))
    return out


# ---------------------------------------------------------------- frontiers


def read_crawl_categories(lines: DataFrame) -> DataFrame:
    """One category per stored line, exactly as written (blank lines stay)."""
    return lines.select("line_no", F.col("line").alias("category"))


def listing_frontier(
    categories: DataFrame,
    template: str = LISTING_URL_TEMPLATE,
    first: int = LISTING_FIRST_PAGE,
    last: int = LISTING_LAST_PAGE,
) -> DataFrame:
    """One listing URL per category line and page ``first``..``last``."""
    paged = categories.select(
        "line_no", "category", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("page")
    )
    return paged.withColumn("url", _fill(template, category=F.col("category"), page=F.col("page")))


def review_frontier(products: DataFrame, template: str = REVIEW_URL_TEMPLATE, last: int = REVIEW_LAST_PAGE) -> DataFrame:
    """One review URL per distinct (crawl, product) and page 1..``last``."""
    listed = products.select("crawl_id", "asin").distinct()
    paged = listed.select("crawl_id", "asin", F.explode(F.sequence(F.lit(1), F.lit(last))).alias("page"))
    return paged.withColumn("url", _fill(template, asin=F.col("asin"), page=F.col("page")))


def remaining_frontier(
    categories: DataFrame,
    listing_fetches: DataFrame,
    review_fetches: DataFrame,
    listing_template: str = LISTING_URL_TEMPLATE,
    review_template: str = REVIEW_URL_TEMPLATE,
) -> DataFrame:
    """Every page that a stopped crawl still has to fetch, with the number of its next attempt.

    A listing page is left while no attempt shows result blocks and attempts
    remain.  Of a product's review pages only the one after its unbroken run
    from page 1 can be left: the walk doesn't know yet whether there are more.
    Products count once they are seen on a usable listing page.
    """
    # One walk per crawl and seed: the seed list is one small file.
    seeds = categories.select(F.collect_set("category")).scalar()
    walks = listing_fetches.select("crawl_id").distinct().withColumn("target", F.explode(seeds))
    listed = walks.withColumn("page", F.explode(F.sequence(F.lit(LISTING_FIRST_PAGE), F.lit(LISTING_LAST_PAGE))))
    usable = listing_pages(listing_fetches, with_blocks=False).filter("usable")
    listings = (
        listed.join(usable.select("crawl_id", F.col("category").alias("target"), "page"), ["crawl_id", "target", "page"], "left_anti")
        .join(_last_attempts(listing_fetches, "category"), ["crawl_id", "target", "page"], "left")
        .filter(F.coalesce("last_attempt", F.lit(0)) < LISTING_MAX_ATTEMPTS)
        .withColumn("kind", F.lit("listing"))
        .withColumn("url", _fill(listing_template, category=F.col("target"), page=F.col("page")))
    )
    products = extract_products(listing_pages(listing_fetches)).select("crawl_id", "asin").distinct()
    kept = review_pages(review_fetches, last_page=REVIEW_LAST_PAGE, with_blocks=False).filter("kept")
    walked = kept.groupBy("crawl_id", "asin").agg(F.max("page").alias("walked"))
    reviews = (
        products.join(walked, ["crawl_id", "asin"], "left")
        .select("crawl_id", F.col("asin").alias("target"), (F.coalesce("walked", F.lit(0)) + 1).alias("page"))
        .filter(F.col("page") <= REVIEW_LAST_PAGE)
        .join(_last_attempts(review_fetches, "asin"), ["crawl_id", "target", "page"], "left")
        .filter(F.coalesce("last_attempt", F.lit(0)) < REVIEW_MAX_ATTEMPTS)
        .withColumn("kind", F.lit("review"))
        .withColumn("url", _fill(review_template, asin=F.col("target"), page=F.col("page")))
    )
    next_attempt = (F.coalesce("last_attempt", F.lit(0)) + 1).alias("next_attempt")
    return listings.unionByName(reviews).select("crawl_id", "kind", "target", "page", next_attempt, "url")


def _last_attempts(fetches: DataFrame, target: str) -> DataFrame:
    """The highest stored attempt number of each page, whatever it returned."""
    return fetches.groupBy("crawl_id", F.col(target).alias("target"), "page").agg(F.max("attempt").alias("last_attempt"))


# ------------------------------------------------------------------ parsing


def _listing_parser(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        counts, products = [], []
        for html in pdf["html"]:
            n, found = markup.listing_blocks(html)
            counts.append(n)
            products.append([{"asin": a, "price_text": p} for a, p in found])
        out = pdf.drop(columns=["html"])
        out["n_blocks"] = counts
        out["blocks"] = products
        yield out


def _review_parser(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        counts, blocks = [], []
        for html in pdf["html"]:
            n, found = markup.review_blocks(html)
            counts.append(n)
            blocks.append(
                [
                    {
                        "title_a": ta,
                        "title_span": ts,
                        "rating_i": ri,
                        "rating_cmps": rc,
                        "body_spans": [{"has_class": h, "text": t} for h, t in spans],
                    }
                    for ta, ts, ri, rc, spans in found
                ]
            )
        out = pdf.drop(columns=["html"])
        out["n_blocks"] = counts
        out["blocks"] = blocks
        yield out


def _counting(parser):
    """The parser without the blocks' text, for pages that are only counted."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for parsed in parser(batches):
            yield parsed.drop(columns=["blocks"])

    return count


def _parse(fetches: DataFrame, key: str, marker: str, parser, block_type, with_blocks: bool) -> DataFrame:
    cols = [*_FETCH_KEYS, key]
    # A page without the block marker anywhere cannot hold a block: it reaches
    # the parser as NULL and costs no parse.  Attribute names are not case
    # sensitive in HTML, so neither is the test.
    html = F.when(F.col("html").rlike("(?i)" + marker), F.col("html"))
    src = fetches.select(*cols, html.alias("html"))
    schema = StructType(
        [f for f in src.schema.fields if f.name != "html"]
        + [StructField("n_blocks", IntegerType())]
        + [StructField("blocks", ArrayType(block_type))] * with_blocks
    )
    return src.mapInPandas(parser if with_blocks else _counting(parser), schema)


def parse_listing_fetches(
    listing_fetches: DataFrame, max_attempts: int = LISTING_MAX_ATTEMPTS, with_blocks: bool = True
) -> DataFrame:
    """Each stored listing attempt, parsed once (no html); those beyond the cap show no block."""
    within = F.col("attempt").between(1, max_attempts)
    return _parse(_blank_unless(listing_fetches, within), "category", "data-asin", _listing_parser, LISTING_BLOCK, with_blocks)


def parse_review_fetches(
    review_fetches: DataFrame, max_attempts: int = REVIEW_MAX_ATTEMPTS, last_page: int | None = None, with_blocks: bool = True
) -> DataFrame:
    """Each stored review attempt, parsed once (no html); those beyond the caps show no block."""
    within = F.col("attempt").between(1, max_attempts)
    if last_page is not None:
        within = within & (F.col("page") <= last_page)
    return _parse(_blank_unless(review_fetches, within), "asin", "data-hook", _review_parser, REVIEW_BLOCK, with_blocks)


def _blank_unless(fetches: DataFrame, within: Column) -> DataFrame:
    """Fetches without the html of attempts that the crawl never makes; their pages stay known."""
    return fetches.withColumn("html", F.when(within, F.col("html")))


# ------------------------------------------------------------- page choice


def first_usable_fetch(parsed: DataFrame, page_keys: list[str], max_attempts: int) -> DataFrame:
    """Per page, the usable attempt with the smallest (attempt, fetched_at, fetch_id).

    One row per page: ``fetch_id``, ``attempt`` (NULL when no attempt shows a
    block), ``n_attempts`` within the cap, ``usable``, and the chosen attempt's
    ``n_blocks`` and, where they were parsed, ``blocks``.
    """
    blocks = [name for name in parsed.columns if name == "blocks"]
    usable = F.col("n_blocks") > 0
    best = F.min(
        F.when(usable, F.struct("attempt", "fetched_at", "fetch_id", "n_blocks", *blocks))
    ).alias("_best")
    return (
        parsed.groupBy(*page_keys)
        .agg(best, F.count_if(F.col("attempt").between(1, max_attempts)).cast("int").alias("n_attempts"))
        .select(
            *page_keys,
            F.col("_best.fetch_id").alias("fetch_id"),
            F.col("_best.attempt").alias("attempt"),
            "n_attempts",
            F.col("_best").isNotNull().alias("usable"),
            F.coalesce(F.col("_best.n_blocks"), F.lit(0)).alias("n_blocks"),
            *(F.col(f"_best.{name}") for name in blocks),
        )
    )


def listing_pages(
    listing_fetches: DataFrame, max_attempts: int = LISTING_MAX_ATTEMPTS, with_blocks: bool = True
) -> DataFrame:
    """Per (crawl, category, page): the chosen attempt and its result blocks."""
    parsed = parse_listing_fetches(listing_fetches, max_attempts, with_blocks)
    return first_usable_fetch(parsed, ["crawl_id", "category", "page"], max_attempts)


def review_pages(
    review_fetches: DataFrame,
    max_attempts: int = REVIEW_MAX_ATTEMPTS,
    last_page: int | None = None,
    cut_last: int = REVIEW_LAST_PAGE,
    with_blocks: bool = True,
) -> DataFrame:
    """Per (crawl, product, page): the chosen attempt, its blocks and ``kept``.

    ``kept`` is the pagination cut-off: page p is kept when pages 1..p are all
    stored and usable and p <= ``cut_last``.  Rows are hash-partitioned by
    (crawl_id, asin) once, which serves the attempt choice, this window and
    any later per-product aggregate.  ``pages_kept`` is the product's count.
    """
    parsed = parse_review_fetches(review_fetches, max_attempts, last_page, with_blocks).repartition("crawl_id", "asin")
    pages = first_usable_fetch(parsed, ["crawl_id", "asin", "page"], max_attempts)
    walk = Window.partitionBy("crawl_id", "asin").orderBy("page").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    good = F.when(F.col("usable") & (F.col("page") >= 1), 1).otherwise(0)
    kept = F.col("usable") & (F.sum(good).over(walk) == F.col("page")) & (F.col("page") <= cut_last)
    pages = pages.withColumn("kept", kept)
    whole = Window.partitionBy("crawl_id", "asin")
    return pages.withColumn("pages_kept", F.sum(F.col("kept").cast("int")).over(whole).cast("int"))


def cut_off_pagination(pages: DataFrame) -> DataFrame:
    """Kept review pages with their chosen fetch and block count."""
    return pages.filter("kept").select("crawl_id", "asin", "page", "fetch_id", "n_blocks")


# ------------------------------------------------------------------ blocks


def extract_products(pages: DataFrame) -> DataFrame:
    """One row per non-empty ``data-asin`` block of each chosen listing attempt."""
    return pages.filter("usable").select(
        "crawl_id", "category", "page", F.posexplode("blocks").alias("_pos", "_block")
    ).select(
        "crawl_id",
        "category",
        "page",
        (F.col("_pos") + 1).alias("pos"),
        F.col("_block.asin").alias("asin"),
        F.col("_block.price_text").alias("price_text"),
    )


def listing_prices(products: DataFrame) -> DataFrame:
    """Products with the listing price text parsed as a float."""
    return products.withColumn("price", codec.parse_plain_float(codec.price_digits(F.col("price_text"))))


def extract_review_blocks(pages: DataFrame) -> DataFrame:
    """One row per review block of each kept page, with its candidate texts."""
    return pages.filter("kept").select(
        "crawl_id", "asin", "page", F.posexplode("blocks").alias("_pos", "_block")
    ).select("crawl_id", "asin", "page", (F.col("_pos") + 1).alias("pos"), "_block.*")


def _trim_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def resolve_titles(blocks: DataFrame) -> DataFrame:
    """The link title when that element exists (even empty), else the span form."""
    return blocks.withColumn("title", F.coalesce(F.col("title_a"), F.col("title_span")))


def parse_star_ratings(blocks: DataFrame) -> DataFrame:
    """``rating_text`` from the standard or alternative element, parsed to a float."""
    text = F.coalesce(F.col("rating_i"), F.col("rating_cmps"))
    number = _trim_space(F.replace(text, F.lit(RATING_SUFFIX), F.lit("")))
    return blocks.withColumn("rating_text", text).withColumn("rating", codec.parse_plain_float(number))


def select_review_bodies(blocks: DataFrame) -> DataFrame:
    """The text of the first body span without a class attribute."""
    first = F.get(F.filter("body_spans", lambda s: ~s["has_class"]), 0)
    return blocks.withColumn("content", first["text"])


def filter_valid_reviews(blocks: DataFrame) -> DataFrame:
    """Resolved blocks with ``reject_reason``: NULL for a review the crawler sends."""
    resolved = select_review_bodies(parse_star_ratings(resolve_titles(blocks)))
    title = _trim_space(F.col("title"))
    content = _trim_space(F.col("content"))
    reason = (
        F.when(F.col("title").isNull(), F.lit("no_title"))
        .when(F.col("rating").isNull(), F.lit("bad_rating"))
        .when(title == "", F.lit("empty_title"))
        .when(content.isNull() | (content == ""), F.lit("empty_body"))
    )
    return resolved.withColumn("title", title).withColumn("content", content).withColumn("reject_reason", reason)


def review_block_reject_counts(checked: DataFrame) -> DataFrame:
    """Blocks per crawl and outcome (the reject reason, or ``kept``)."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("kept"))
    return checked.groupBy("crawl_id", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_blocks"))


# --------------------------------------------------------------- harvesting


def attach_product_context(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Each kept review once per listing appearance of its product in the crawl."""
    r = reviews.select(
        "crawl_id",
        "asin",
        F.col("page").alias("review_page"),
        F.col("pos").alias("review_pos"),
        "title",
        "rating",
        "content",
    )
    p = products.select("crawl_id", "category", "page", "pos", "asin", "price_text")
    return p.join(r, ["crawl_id", "asin"], "inner").select(
        "crawl_id", "category", "page", "pos", "asin", "price_text",
        "review_page", "review_pos", "title", "rating", "content",
    )


def kept_reviews(review_fetches: DataFrame) -> DataFrame:
    """Valid reviews of kept pages, pages past the cap never parsed."""
    pages = review_pages(review_fetches, last_page=REVIEW_LAST_PAGE)
    checked = filter_valid_reviews(extract_review_blocks(pages))
    return checked.filter(F.col("reject_reason").isNull())


def harvest_reviews(listing_fetches: DataFrame, review_fetches: DataFrame) -> DataFrame:
    """Stored fetches to valid reviews with their listing's category and price."""
    products = extract_products(listing_pages(listing_fetches))
    return attach_product_context(kept_reviews(review_fetches), products)


def frontier_fetches(listing_fetches: DataFrame, frontier: DataFrame) -> DataFrame:
    """Listing fetches of pages the walk visits, matched before any parsing."""
    walked = frontier.select("category", "page").distinct()
    return listing_fetches.join(walked, ["category", "page"], "left_semi")


def review_walk_outcomes(pages: DataFrame) -> DataFrame:
    """Per (crawl, product): pages kept, blocks, valid reviews and why the walk stopped."""
    # Every page stays with at least one row, so one aggregate sees pages and blocks.
    kept_blocks = F.posexplode_outer(F.when(F.col("kept"), F.col("blocks"))).alias("_pos", "_block")
    rows = pages.select("crawl_id", "asin", "page", "usable", "kept", "pages_kept", kept_blocks).select("*", "_block.*")
    past_end = (F.col("page") == F.col("pages_kept") + 1) & ~F.col("usable")
    found = filter_valid_reviews(rows).groupBy("crawl_id", "asin").agg(
        F.first("pages_kept").alias("pages_kept"),
        F.count("_pos").alias("n_blocks"),
        F.count_if(F.col("_pos").isNotNull() & F.col("reject_reason").isNull()).alias("n_valid"),
        F.bool_or(F.col("kept") & (F.col("page") == REVIEW_LAST_PAGE)).alias("_cap"),
        F.bool_or(past_end).alias("_empty"),
    )
    stop = F.when(F.col("_cap"), "cap").when(F.col("_empty"), "empty").otherwise("missing")
    return found.select("crawl_id", "asin", "pages_kept", "n_blocks", "n_valid", stop.alias("stop"))


def listing_page_outcomes(listing_fetches: DataFrame, max_attempts: int = LISTING_MAX_ATTEMPTS) -> DataFrame:
    """Per (crawl, category): pages, usable and empty pages, attempts and products."""
    pages = listing_pages(listing_fetches, max_attempts)
    return pages.groupBy("crawl_id", "category").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(F.col("usable"), 1)).alias("n_usable"),
        F.count(F.when(~F.col("usable"), 1)).alias("n_empty"),
        F.sum("n_attempts").cast("bigint").alias("n_attempts"),
        F.sum(F.coalesce(F.array_size("blocks"), F.lit(0))).cast("bigint").alias("n_products"),
        F.sum(
            F.coalesce(F.array_size(F.filter("blocks", lambda b: b["price_text"].isNotNull())), F.lit(0))
        ).cast("bigint").alias("n_priced"),
    )
