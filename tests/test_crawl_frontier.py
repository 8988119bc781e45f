"""What a stopped crawl still has to fetch, on made-up pages."""

import datetime

from ratewise.operators import crawl

FETCH = "fetch_id long, crawl_id long, {} string, page int, attempt int, url string, fetched_at timestamp, status int, html string"
WHEN = datetime.datetime(2026, 3, 1)


def test_remaining_frontier(spark):
    listing = lambda i, crawl_id, category, page, attempt, *asins: (
        i, crawl_id, category, page, attempt, "u", WHEN, 200, "".join(f'<div data-asin="{a}"></div>' for a in asins) or None,
    )
    review = lambda i, asin, page, attempt, found=True: (
        i, 1, asin, page, attempt, "u", WHEN, 200, '<div data-hook="review"></div>' if found else None,
    )
    categories = spark.createDataFrame([(1, "toys"), (2, "toys"), (3, "")], "line_no int, category string")
    listings = [listing(1, 1, "toys", 2, 1), listing(2, 1, "toys", 2, 3, "new", "deep", "open", "tried", "whole"), listing(3, 1, "toys", 3, 4)]
    listings += [listing(4, 1, "toys", 4, 101), listing(5, 1, "", 200, 102, "unseen"), listing(6, 2, "pets", 2, 1, "open")]
    reviews = [review(k, "whole", k, 1) for k in range(1, 101)]
    reviews += [review(201, "open", 1, 2), review(202, "open", 2, 5, False), review(203, "open", 4, 1)]
    reviews += [review(204, "tried", 1, 11, False), review(205, "deep", 2, 1), review(206, "stranger", 1, 1)]
    left = crawl.remaining_frontier(
        categories, spark.createDataFrame(listings, FETCH.format("category")), spark.createDataFrame(reviews, FETCH.format("asin"))
    ).collect()

    pages = {(r.crawl_id, r.target, r.page): r.next_attempt for r in left if r.kind == "listing"}
    expected = {(c, t, p): 1 for c in (1, 2) for t in ("toys", "") for p in range(2, 201)}
    del expected[1, "toys", 2], expected[1, "toys", 4], expected[1, "", 200]
    assert pages == expected | {(1, "toys", 3): 5}
    walks = {(r.crawl_id, r.target, r.page, r.next_attempt) for r in left if r.kind == "review"}
    assert walks == {(1, "new", 1, 1), (1, "deep", 1, 1), (1, "open", 2, 6), (2, "open", 1, 1)}
    assert len(left) == len(pages) + len(walks)
    assert {r.url for r in left if r.target == "new"} == {crawl.REVIEW_URL_TEMPLATE.format(asin="new", page=1)}
