"""Listing and review pages: first usable attempt, products, prices and reviews.

The pages below are made up for the test.
"""

import datetime as dt

from ratewise.operators import crawl

TS = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
FETCH = "fetch_id bigint, crawl_id bigint, category string, page int, attempt int, url string, fetched_at timestamp, status int, html string"
REVIEW_FETCH = "fetch_id bigint, crawl_id bigint, asin string, page int, attempt int, url string, fetched_at timestamp, status int, html string"

LISTING = """<html><body>
<script>var x = '<div data-asin="FAKE"></div>';</script>
<div data-asin="A1"><span class="a-price"><span>$1,299.00</span><span>$5</span></span></div>
<div data-asin=""><span class="a-price"><span>$3</span></span></div>
<div data-asin="A2"><span class="a-price a-text-price"><span>$9.99</span></span></div>
<DIV DATA-ASIN="A1"><span class="a-price"><span> $ 12.50 </span></span></DIV>
</body></html>"""


def test_first_usable_listing_and_products(spark):
    rows = [
        (1, 7, "Books", 2, 1, "u", TS, 503, "<html>busy</html>"),
        (2, 7, "Books", 2, 2, "u", TS, 200, LISTING),
        (3, 7, "Books", 2, 3, "u", TS, 200, LISTING),
        (4, 7, "Books", 3, 1, "u", TS, 200, None),
        (5, 7, "Books", 4, 1, "u", TS, 200, '<div Data-Asin="B9"></div>'),
    ]
    fetches = spark.createDataFrame(rows, FETCH)
    pages = crawl.listing_pages(fetches)
    chosen = {(r["page"]): r for r in pages.collect()}
    assert chosen[2]["fetch_id"] == 2
    assert chosen[4]["fetch_id"] == 5
    products = crawl.extract_products(pages).filter("page = 2").orderBy("pos").collect()
    assert [(r["pos"], r["asin"], r["price_text"]) for r in products] == [
        (1, "A1", "1,299.00"),
        (2, "A2", None),
        (3, "A1", "12.50"),
    ]
    prices = {
        r["pos"]: r["price"] for r in crawl.listing_prices(crawl.extract_products(pages)).filter("page = 2").collect()
    }
    assert prices == {1: 1299.0, 2: None, 3: 12.5}


def _review(title_a, stars, body):
    return f"""<div data-hook="review">
<a data-hook="review-title"><span>{title_a}</span></a>
<i data-hook="review-star-rating"><span>{stars} out of 5 stars</span></i>
<span data-hook="review-body"><span class="video-wrap"><img src="v.png"></span><span>{body}</span><span>Read more</span></span>
</div>"""


def test_reviews_are_checked_and_cut_at_the_first_empty_page(spark):
    page1 = "<html>" + _review("Great", "5.0", "Works well") + _review("No body", "4.0", "") + "</html>"
    page2 = "<html>" + _review("Fine", "3.0", "It is fine") + "</html>"
    rows = [
        (1, 7, "A1", 1, 1, "u", TS, 200, page1),
        (2, 7, "A1", 2, 1, "u", TS, 200, "<html>no reviews</html>"),
        (3, 7, "A1", 3, 1, "u", TS, 200, page2),
    ]
    fetches = spark.createDataFrame(rows, REVIEW_FETCH)
    kept = crawl.kept_reviews(fetches).collect()
    assert [(r["title"], r["rating"], r["content"]) for r in kept] == [("Great", 5.0, "Works well")]
