-- name: cast_rating_labels
-- Each distinct rating with its truncated integer label and row count.
select rating, cast(trunc(rating) as int) as label, count(*) as n_rows
from archived_reviews
group by rating;

-- name: derive_batch_dates
-- Each archive file's flush epoch, UTC batch date and daily index names.
with files as (select distinct file_path from archived_reviews),
dated as (
  select file_path,
         cast(nullif(regexp_extract(regexp_extract(file_path, '[^/]*$'), '[0-9]{10}'), '') as bigint) as epoch
  from files)
select file_path, epoch,
       strftime(make_timestamp(epoch * 1000000), '%m-%d-%Y') as batch_date,
       'train_data.' || strftime(make_timestamp(epoch * 1000000), '%m-%d-%Y') as train_index,
       'predict_data.' || strftime(make_timestamp(epoch * 1000000), '%m-%d-%Y') as predict_index
from dated;

-- name: rating_label_counts
-- Rows per (category, label) and their share of the category.
with counted as (
  select category, cast(trunc(rating) as int) as label, count(*) as n_rows
  from archived_reviews group by all)
select category, label, n_rows, n_rows / sum(n_rows) over (partition by category) as share
from counted;

-- name: archive_daily_category_counts
-- Per batch date of the file and category: rows, products, missing prices, mean rating.
with dated as (
  select *,
         strftime(make_timestamp(cast(nullif(regexp_extract(regexp_extract(file_path, '[^/]*$'), '[0-9]{10}'), '')
                                      as bigint) * 1000000), '%m-%d-%Y') as batch_date
  from archived_reviews)
select batch_date, category, count(*) as n_rows, count(distinct asin) as n_products,
       count(*) filter (where price is null) as n_null_price, avg(rating) as avg_rating
from dated
group by all;

-- name: unpublished_archive_files
-- Archive files that no file event names.
select a.file_path, count(*) as n_rows
from archived_reviews a
where not exists (select 1 from file_events e where try(decode(e.value)) = a.file_path)
group by a.file_path;

-- name: orphan_file_events
-- File events whose path names no archive file.
select e.partition, e."offset", try(decode(e.value)) as path
from file_events e
where not exists (select 1 from archived_reviews a where a.file_path = try(decode(e.value)));

-- name: format_crawl_times
-- Each distinct crawl time (the job clock 1775001600 where missing) as UTC document time text.
select distinct coalesce(crawled_timestamp, 1775001600) as crawled_timestamp,
       strftime(make_timestamp(coalesce(crawled_timestamp, 1775001600) * 1000000), '%Y-%m-%dT%H:%M:%S.000+0000')
         as crawled_text
from archived_reviews;

-- name: crawl_date_vs_file_date
-- Per archive file: reviews crawled before, on and after the file's batch date (UTC).
with dated as (
  select file_path, crawled_timestamp,
         cast(make_timestamp(cast(nullif(regexp_extract(regexp_extract(file_path, '[^/]*$'), '[0-9]{10}'), '')
                                  as bigint) * 1000000) as date) as file_day,
         cast(make_timestamp(crawled_timestamp * 1000000) as date) as crawl_day
  from archived_reviews)
select file_path, strftime(any_value(file_day), '%m-%d-%Y') as batch_date, count(*) as n_rows,
       count(crawled_timestamp) as n_timed,
       count(*) filter (where crawl_day < file_day) as n_earlier,
       count(*) filter (where crawl_day > file_day) as n_later,
       count(crawled_timestamp) - count(*) filter (where crawl_day < file_day)
         - count(*) filter (where crawl_day > file_day) as n_same
from dated
group by file_path;

-- name: product_scorecards
-- Per product: stored rows, distinct reviews, their mean rating and label counts, categories, latest known price.
with reviews as (select distinct asin, title, rating, content from archived_reviews),
rated as (select asin, count(*) as n_reviews, avg(rating::double) as avg_rating from reviews group by asin),
labels as (select asin, cast(trunc(rating) as int) as label, count(*) as n from reviews group by all),
counted as (select asin, list({'label': label, 'n': n} order by label) as label_counts from labels group by asin),
stored as (
  select asin, count(*) as n_rows, list_sort(list(distinct category)) as categories
  from archived_reviews group by asin),
priced as (
  select asin, price from archived_reviews where price is not null
  qualify row_number() over (partition by asin order by crawled_timestamp desc nulls last, price desc) = 1)
select asin, n_rows, n_reviews, avg_rating, label_counts, categories, price
from stored join rated using (asin) join counted using (asin) left join priced using (asin);

-- name: find_rating_shifts
-- Per product: the day that best splits its reviews' ratings in two, with both means and the gain.
with dated as (
  select asin, title, rating, content,
         cast(make_timestamp(cast(nullif(regexp_extract(regexp_extract(file_path, '[^/]*$'), '[0-9]{10}'), '') as bigint) * 1000000) as date) as day
  from archived_reviews),
reviews as (select asin, rating::double as stars, min(day) as day from dated where day is not null group by asin, title, rating, content),
days as (select distinct asin, day from reviews),
splits as (
  select d.asin, d.day as shift_date,
         count(*) filter (r.day < d.day) as n_before, count(*) filter (r.day >= d.day) as n_after,
         avg(stars) filter (r.day < d.day) as avg_before, avg(stars) filter (r.day >= d.day) as avg_after
  from days d join reviews r using (asin) group by all),
gains as (
  select *, round(n_before * n_after / (n_before + n_after) * (avg_after - avg_before) * (avg_after - avg_before), 9) as gain
  from splits where n_before > 0)
select * from gains where gain > 0
qualify row_number() over (partition by asin order by gain desc, shift_date) = 1;
