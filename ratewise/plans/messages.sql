-- Reference SQL of the review-message jobs over the stored review topic.
-- 1775001600 is the job clock (2026-04-01T00:00:00Z) used where a message
-- carries no crawl time.

-- name: quarantine_bad_messages
-- Each message with the first reason it cannot be decoded, NULL when it can.
with texts as (
  select partition, "offset", try(decode(value)) as text from review_log),
split as (
  select partition, "offset", text, string_split(text, '[this_is_sep]') as fields from texts)
select partition, "offset",
  case
    when text is null then 'encoding'
    when len(fields) not in (6, 7) then 'field_count'
    when not regexp_full_match(fields[2], '[+-]?[0-9]+(\.[0-9]+)?') then 'rating'
    when fields[6] <> 'None'
         and not regexp_full_match(replace(replace(fields[6], '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') then 'price'
    when len(fields) = 7 and not regexp_full_match(fields[7], '[+-]?[0-9]+(\.[0-9]+)?') then 'time'
  end as reason
from split;

-- name: normalize_prices
-- Field 6 of each UTF-8 message with six or more fields, parsed as a price.
with split as (
  select partition, "offset", string_split(try(decode(value)), '[this_is_sep]') as fields
  from review_log where try(decode(value)) is not null),
priced as (
  select partition, "offset", fields[6] as price_text, replace(replace(fields[6], '$', ''), ',', '') as digits
  from split where len(fields) >= 6)
select partition, "offset", price_text,
  case when price_text <> 'None' and regexp_full_match(digits, '[+-]?[0-9]+(\.[0-9]+)?')
       then try_cast(digits as float) end as price,
  price_text = 'None' or regexp_full_match(digits, '[+-]?[0-9]+(\.[0-9]+)?') as valid
from priced;

-- name: fill_crawl_times
-- Crawl time of each UTF-8 message with six or more fields; the job clock when absent.
with split as (
  select partition, "offset", string_split(try(decode(value)), '[this_is_sep]') as fields
  from review_log where try(decode(value)) is not null)
select partition, "offset",
  case when len(fields) = 6 then 1775001600
       when regexp_full_match(fields[7], '[+-]?[0-9]+(\.[0-9]+)?')
       then try_cast(regexp_extract(fields[7], '^[+-]?[0-9]+') as bigint) end as crawled_timestamp,
  len(fields) = 6 or regexp_full_match(fields[7], '[+-]?[0-9]+(\.[0-9]+)?') as valid
from split where len(fields) >= 6;

-- name: quarantine_reason_counts
-- Messages and distinct values per quarantine reason, accepted for none.
with texts as (
  select value, try(decode(value)) as text from review_log),
split as (
  select value, text, string_split(text, '[this_is_sep]') as fields from texts),
reasons as (
  select value,
    case
      when text is null then 'encoding'
      when len(fields) not in (6, 7) then 'field_count'
      when not regexp_full_match(fields[2], '[+-]?[0-9]+(\.[0-9]+)?') then 'rating'
      when fields[6] <> 'None'
           and not regexp_full_match(replace(replace(fields[6], '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') then 'price'
      when len(fields) = 7 and not regexp_full_match(fields[7], '[+-]?[0-9]+(\.[0-9]+)?') then 'time'
      else 'accepted'
    end as reason
  from split)
select reason, count(*) as n_messages, count(distinct value) as n_values
from reasons group by reason;

-- name: decode_review_messages
-- Typed records of the messages that decode.
with split as (
  select partition, "offset", string_split(try(decode(value)), '[this_is_sep]') as fields
  from review_log where try(decode(value)) is not null),
ok as (
  select * from split
  where len(fields) in (6, 7)
    and regexp_full_match(fields[2], '[+-]?[0-9]+(\.[0-9]+)?')
    and (fields[6] = 'None'
         or regexp_full_match(replace(replace(fields[6], '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?'))
    and (len(fields) = 6 or regexp_full_match(fields[7], '[+-]?[0-9]+(\.[0-9]+)?')))
select partition, "offset", fields[1] as title, try_cast(fields[2] as float) as rating, fields[3] as content,
  fields[4] as category, fields[5] as asin,
  case when fields[6] <> 'None' then try_cast(replace(replace(fields[6], '$', ''), ',', '') as float) end as price,
  case when len(fields) = 6 then 1775001600
       else try_cast(regexp_extract(fields[7], '^[+-]?[0-9]+') as bigint) end as crawled_timestamp
from ok;
