-- Reference SQL of the crawl jobs that need no page parsing.

-- name: read_crawl_categories
-- One category per stored line, kept exactly as written.
select cast(line_no as int) as line_no, line as category
from crawl_categories;

-- name: listing_frontier
-- One listing URL per category line and page 2 to 200.
select cast(c.line_no as int) as line_no, c.line as category, cast(p.page as int) as page,
       'https://market.example/s?i=' || c.line || '&page=' || cast(p.page as varchar) as url
from crawl_categories c cross join range(2, 201) as p(page);
