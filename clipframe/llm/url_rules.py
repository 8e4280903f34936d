"""URL filtering with given rules and with association rules mined from what they label.

Given rules judge the hosts and paths they name. Spark's FP-growth then finds
combinations of URL tokens that go with one verdict; these judge the other URLs.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.llm.common import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What stands between the first '://' and the path, A-Z lower-cased; '' without '://'."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """The path with its leading '/', without query and fragment; '' without '://'."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` ('host/path start', verdict) that fits, and its verdict; null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: host labels, path parts and names of query parameters."""
    query = F.split(F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1), "&")
    parts = [
        F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x)),
        F.transform(F.split(path, r"[/.]"), lambda x: F.concat(F.lit("path:"), x)),
        F.transform(query, lambda x: F.concat(F.lit("query:"), F.substring_index(x, "=", 1))),
    ]
    return F.array_distinct(F.filter(F.concat(*parts), lambda x: ~x.endswith(":")))


def mine_rules(labelled: DataFrame, support: float, confidence: float, wanted: DataFrame | None = None) -> DataFrame:
    """(key_token, groups, says, confidence, support) mined from ``labelled`` (tokens, verdict).

    A rule fits a URL that has a token of each of its ``groups``. Tokens that occur in
    exactly the same URLs form one group, and a group that always has the same verdict
    is a rule by itself; longer rules with it could add nothing. FP-growth
    combines all other groups. Their number of rules can double with every group that
    frequent URLs share, so only tokens in ``wanted`` (token) take part, if it is given: rules with
    others fit no URL that is to be judged. ``key_token`` is a token of the rule's rarest group,
    under which the index lists it.
    """
    baskets = saved(labelled.select(F.monotonically_increasing_id().alias("row"), "tokens", "verdict"), "url-baskets")
    rows = baskets.count()
    items = baskets.select("row", "verdict", F.explode("tokens").alias("token"))
    urls = [F.bit_xor(F.xxhash64("row", F.lit(n))).alias(f"urls_{n}") for n in range(2)]
    seen = items.groupBy("token").agg(F.count("*").alias("n"), *urls, F.min("verdict").alias("says"), F.max("verdict").alias("other"))
    frequent = seen.where(F.col("n") >= support * rows)
    if wanted is not None:
        frequent = frequent.join(wanted, "token", "left_semi")
    groups = frequent.groupBy("n", "urls_0", "urls_1", "says", "other").agg(F.sort_array(F.collect_list("token")).alias("group"))
    groups = saved(groups.select("n", "says", "other", "group"), "url-token-groups")

    sure = groups.where("says = other").select(F.array("group").alias("groups"), F.col("group").alias("key"), "says", F.lit(1.0).alias("confidence"), (F.col("n") / rows).alias("support"))
    mixed = groups.where("says <> other").select("n", F.col("group")[0].alias("item"), "group")
    offered = items.join(mixed.select("n", "item", F.explode("group").alias("token")), "token").groupBy("row", "verdict").agg(F.collect_set("item").alias("items"))
    offered = saved(offered.select(F.concat("items", F.array(F.concat(F.lit("="), "verdict"))).alias("items")), "url-items")
    share = offered.count() / max(rows, 1)
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, support / share) if share else 1.0, minConfidence=confidence).fit(offered)
    found = model.associationRules.where(F.col("consequent")[0].startswith("=")).select(
        "antecedent", F.substring(F.col("consequent")[0], 2, 99).alias("says"), "confidence", (F.col("support") * share).alias("support")
    )
    combined = found.select("*", F.explode("antecedent").alias("item")).join(mixed, "item").groupBy("antecedent", "says", "confidence", "support").agg(
        F.sort_array(F.collect_list("group")).alias("groups"), F.min_by("group", F.struct("n", "item")).alias("key")
    )
    every = sure.unionByName(combined.select(*sure.columns))
    return saved(every.select(F.explode("key").alias("key_token"), "groups", "says", "confidence", "support"), "url-rules")


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow", support: float = 0.01, confidence: float = 0.9
) -> DataFrame:
    """(page_id, host, path, rule, verdict, confidence) of every row of ``pages`` (page_id, url).

    ``rule`` is the given rule that fits, with its verdict. Without one, the
    mined rule with the highest confidence, then support, decides; if none
    matches the verdict is ``default``. Null URLs and those without '://' have
    an empty host and path. Repeated rows are each judged; an empty table gives
    no rows. However long a URL is, all its tokens count where rules are matched.
    """
    split = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = split.select("*", rule.alias("rule"), verdict.alias("given"))
    urls = judged.select("url", "given", tokens(F.col("url"), F.col("host"), F.col("path")).alias("url_tokens"))
    labelled = urls.where("given is not null").select(F.col("url_tokens").alias("tokens"), F.col("given").alias("verdict"))
    postings = urls.where("given is null and url is not null").select("url", "url_tokens", F.explode("url_tokens").alias("key_token"))
    mined = mine_rules(labelled, support, confidence, wanted=postings.select(F.col("key_token").alias("token")).distinct())
    best = (
        postings.join(mined, "key_token").where(F.forall("groups", lambda group: F.arrays_overlap(group, F.col("url_tokens"))))
        .groupBy("url").agg(F.max(F.struct("confidence", "support", "says")).alias("best"))
    )
    return judged.join(best, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("given", "best.says", F.lit(default)).alias("verdict"), F.col("best.confidence").alias("confidence")
    )
