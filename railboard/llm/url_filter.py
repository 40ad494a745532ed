"""URL filtering by given rules, and by association rules learnt from labelled pages.

A given rule names a host and the start of a path, and fits the host and its subdomains; the longest one
that fits decides. For all other URLs, FP-growth has mined combinations of URL tokens that go with bad
pages. Rules with enough support (a share of all pages, and ``LEAST`` bad pages) and confidence are kept, unless a part of theirs does as well. They are matched
by an inverted index: URL tokens are joined with rule tokens, and a rule fits when all its tokens are met.

Defined cases: a null URL or one without ``://`` has an empty host and path, fits no rule and is allowed; without labels
nothing is learnt; rows with equal ids are judged alike; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD = "label:bad"
SUPPORT = 0.001
#: Bad pages that a rule needs, however few pages are labelled.
LEAST = 5
CONFIDENCE = 0.7


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path."""
    host = F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def given_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. rules: a host and path, such as ``example.org/en/``, and its verdict."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: (len(x), x)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def tokens(host: Column, path: Column) -> Column:
    """Distinct parts of host and path; numbers count as one token."""
    split = lambda kind, x: F.transform(F.filter(F.split(x, "[^\\p{L}\\p{N}]+"), lambda t: t != ""), lambda t: F.concat(F.lit(kind), F.regexp_replace(t, "[0-9]+", "0")))
    return F.array_distinct(F.concat(split("h:", host), split("p:", path)))


def learn(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Columns rule (an id), token and size from rows of tokens and bad; one row for each token of a rule.

    Their number is bounded by the support, not by the input.
    """
    items = labelled.select(F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(BAD)))).otherwise(F.col("tokens")).alias("items"))
    # Half a page less, as the share is turned back into a number of pages and rounded up.
    support = min(1.0, max(support, (LEAST - 0.5) / max(1, items.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0] == BAD).select(F.array_sort("antecedent").alias("tokens"))
    rules = rules.withColumn("rule", F.array_join("tokens", " ")).withColumn("size", F.size("tokens"))
    one = rules.select(F.explode("tokens").alias("token"), F.col("rule").alias("part"), F.col("size").alias("need"))
    wider = rules.select("rule", "size", F.explode("tokens").alias("token")).join(one, "token").where("need < size")
    wider = wider.groupBy("rule", "part", "need").count().where("count = need").select("rule").distinct()
    return rules.join(wider, "rule", "left_anti").select("rule", F.explode("tokens").alias("token"), "size")


def judge(pages: DataFrame, labels: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Columns id, host, path, rule (the given one) and verdict. labels: id and bad for some of the pages."""
    host, path = split_url(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    parts = urls.withColumn("tokens", tokens(F.col("host"), F.col("path")))
    index = learn(parts.join(labels.where("bad is not null"), "id").select("tokens", "bad"))
    met = parts.select("host", "path", F.explode("tokens").alias("token")).distinct().join(index, "token")
    bad = met.groupBy("host", "path", "rule").agg(F.count("*").alias("n"), F.first("size").alias("size")).where("n = size").select("host", "path").distinct()
    out = urls.join(bad.withColumn("bad", F.lit(True)), ["host", "path"], "left").withColumn("rule", given_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, what in rules.items():
        verdict = F.when(F.col("rule") == rule, what).otherwise(verdict)
    verdict = F.coalesce(verdict, F.when(F.col("bad"), "block").otherwise("allow"))
    return out.select("id", "host", "path", "rule", verdict.alias("verdict"))
