"""Filter URLs by curated host rules and by association rules mined from them.

FP-growth finds token combinations that go with a block label.  Rules that
pass the support and confidence bounds are matched to URLs by an inverted index from
token to rule.  Everything is a DataFrame or MLlib operation.

The number of combinations doubles with every token, so a long path is mined
in stretches of a few segments, each with the host.  All segments take part,
but a rule combines only segments of one stretch.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKED = "verdict=block"
# Path segments of one stretch.
STRETCH = 4
# Last labels of a host that make a token each, besides the whole host.
HOST_SUFFIXES = 3
# Parts into which the URLs of one token set are dealt when they get their verdict.
SALTS = 16


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def curated_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits a host or its subdomains and starts the path; else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def url_tokens(host: Column, path: Column) -> Column:
    """The token lists of a URL, one per stretch of its path.

    A list has the host, its last labels, and the stretch's segments without
    digits and with their depth.  Every token names its stretch, so the same
    host tokens don't count several times for a URL with a long path.
    """
    labels = F.split(host, r"\.")
    short = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(HOST_SUFFIXES))),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."),
    )
    hosts = F.transform(F.array_distinct(F.array_append(short, host)), lambda h: F.concat(F.lit("host="), h))
    segments = F.filter(F.split(F.regexp_replace(path, r"[0-9]+", "0"), "/"), lambda s: s != "")
    placed = F.transform(segments, lambda s, i: F.concat(F.lit("path"), i.cast("string"), F.lit("="), s))
    starts = F.sequence(F.lit(0), F.greatest(F.size(segments) - 1, F.lit(0)), F.lit(STRETCH))
    return F.transform(
        starts,
        lambda start: F.transform(
            F.concat(hosts, F.slice(placed, start + 1, STRETCH)), lambda token: F.concat(start.cast("string"), F.lit(":"), token)
        ),
    )


def mine_block_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Token combinations that go with blocked URLs.

    ``labelled`` has tokens (the lists of :func:`url_tokens`) and verdict;
    ``min_support`` is a share of its rows.  Returns rule_id, antecedent and
    confidence.  A rule is dropped where it is as confident without one of its
    tokens.  Without blocked URLs there are no rules.
    """
    size = labelled.agg(F.count("*").alias("urls"), F.sum(F.size("tokens")).alias("lists")).first()
    support = min_support * size["urls"] / max(size["lists"] or 0, 1)
    stretches = labelled.select("verdict", F.explode("tokens").alias("items"))
    baskets = stretches.select(
        F.when(F.col("verdict") == "block", F.array_append("items", F.lit(BLOCKED))).otherwise(F.col("items")).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = (
        model.associationRules.where(F.col("consequent")[0] == BLOCKED)
        .select(F.array_sort("antecedent").alias("antecedent"), "confidence")
        .withColumn("rule_id", F.xxhash64("antecedent"))
        .checkpoint()
    )
    shorter = F.transform("antecedent", lambda token: F.xxhash64(F.array_remove("antecedent", token)))
    covered = (
        rules.select(F.col("rule_id").alias("longer"), F.col("confidence").alias("found"), F.explode(shorter).alias("rule_id"))
        .join(rules.select("rule_id", "confidence"), "rule_id")
        .where("confidence >= found")
        .select(F.col("longer").alias("rule_id"))
        .distinct()
    )
    return rules.join(covered, "rule_id", "left_anti")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Confidence of the surest rule contained in each URL's tokens.

    ``urls`` has tokens; the result has one row per distinct value of them
    that some rule fits.  The inverted index lists a rule under the one of its
    tokens that the fewest rules have, and sends it to the lists with that token.
    """
    listed = rules.select("rule_id", "confidence", "antecedent", F.explode("antecedent").alias("token"))
    common = listed.groupBy("token").agg(F.count("*").alias("n_rules"))
    rarest = F.min_by("token", F.struct("n_rules", "token")).alias("token")
    index = listed.join(common, "token").groupBy("rule_id", "confidence", "antecedent").agg(rarest)
    lists = urls.select("tokens").distinct().withColumn("items", F.explode("tokens"))
    return (
        lists.withColumn("token", F.explode("items"))
        .join(index, "token")
        .where(F.size(F.array_except("antecedent", "items")) == 0)
        .groupBy("tokens")
        .agg(F.max("confidence").alias("confidence"))
    )


def judge_urls(pages: DataFrame, rules: dict[str, str], min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Allow or block every page by its URL.

    ``rules`` maps ``host/path`` to allow or block and decides where a rule
    fits.  The URLs it decides are the labels from which token rules are
    mined; these judge all other URLs, which are allowed unless a mined rule
    blocks them.  Returns page_id, host, path, rule and verdict, one row per
    input row.  Null URLs have an empty host and path.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", curated_rule(F.col("host"), F.col("path"), rules))
    said = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        said = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(said)
    urls = urls.withColumns({"verdict": said, "tokens": url_tokens(F.col("host"), F.col("path"))})
    mined = mine_block_rules(urls.where("verdict is not null"), min_support, min_confidence)
    matched = match_rules(urls.where("verdict is null"), mined)
    # Very many URLs may share their tokens: they are dealt over several tasks.
    dealt = matched.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (
        urls.withColumn("salt", F.pmod(F.xxhash64("page_id", "path"), F.lit(SALTS)).cast("int"))
        .join(dealt, ["tokens", "salt"], "left")
        .withColumn("verdict", F.coalesce("verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")))
        .select("page_id", "host", "path", "rule", "verdict")
    )
