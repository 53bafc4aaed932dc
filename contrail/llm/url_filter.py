"""Allow or block pages by their URL: listed rules first, boosted trees for the rest.

URLs that a rule covers are the labelled ones. Gradient-boosted trees learn from
their lexical features and judge the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, rule). A rule is a host, which stands for its subdomains too, and the start of a path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Labelled URLs, at most about, from which the trees are grown.
TRAINING_URLS = 50_000
FEATURES = (
    "url_length",
    "host_length",
    "host_labels",
    "depth",
    "digit_ratio",
    "host_hyphens",
    "host_entropy",
    "parameters",
    "suffix_blocked",
    "section_blocked",
)
#: Weight, in URLs, of the share of all that are blocked when a suffix or section has few URLs.
PRIOR_URLS = 2

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_part(group: int) -> Column:
    """1: what follows the first ://, up to the path, query or fragment. 2: the path. Empty where there is none."""
    return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def matching_rule(rules=RULES) -> Column:
    """The longest rule that fits host and path, or null."""
    longest = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, path = rule.partition("/")
        fits = (F.col("host") == name) | F.endswith("host", F.lit(f".{name}"))
        longest = F.when(fits & F.startswith("path", F.lit(slash + path)), rule).otherwise(longest)
    return longest


def _count(text: str | Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.length(text)

    def add(bits: Column, char: Column) -> Column:
        share = (n - F.length(F.replace(text, char, F.lit("")))) / n
        return bits - share * F.log2(share)

    return F.when(n > 0, F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add)).otherwise(0.0)


def _with_rule(pages: DataFrame, rules) -> DataFrame:
    keep = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.select(*keep, F.translate(url_part(1), _UPPER, _UPPER.lower()).alias("host"), url_part(2).alias("path"))
    return pages.withColumn("rule", matching_rule(rules))


def _blocked_by_rule(rules) -> Column:
    return F.col("rule").isin([rule for rule, verdict in {r: v for v, r in rules}.items() if verdict == "block"])


def _labelled(pages: DataFrame, rules) -> DataFrame:
    """(url, host, path, label) of the pages that a rule covers; label is 1 where it blocks."""
    return pages.where("rule IS NOT NULL").select("url", "host", "path", _blocked_by_rule(rules).cast("double").alias("label"))


def _with_features(urls: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    return urls.withColumns({
        "_url_length": F.length(url),
        "_host_length": F.length("host"),
        "_host_labels": _count("host", "."),
        "_depth": _count("path", "/"),
        "_digit_ratio": _count(url, "0123456789") / F.greatest(F.length(url), F.lit(1)),
        "_host_hyphens": _count("host", "-"),
        "_host_entropy": _entropy(F.col("host")),
        "_parameters": F.regexp_count(url, F.lit("[?&][^&#]")),
        "_suffix": F.xxhash64(F.substring_index("host", ".", -1)),
        "_section": F.xxhash64(F.split_part("path", F.lit("/"), F.lit(2))),
    })


def _grow_trees(labelled: DataFrame, training_urls: int) -> Callable[[DataFrame], DataFrame] | float | None:
    """What adds `_blocked`, the trees' verdict, to URLs with host and path.

    If all labelled URLs have one label, that label; None if there are none. How often a
    host's suffix and a path's first section are blocked is a feature. For the labelled
    URLs it comes from the half that a URL is not in, so none knows its own label.
    """
    # A URL counts once, however many pages have it.
    distinct = [F.approx_count_distinct(F.when(F.col("label") == label, F.col("url"))) for label in (0, 1)]
    allowed, blocked = labelled.agg(*distinct).first()
    if not allowed or not blocked:
        return 1.0 if blocked else 0.0 if allowed else None
    share = blocked / (allowed + blocked)
    drawn = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < F.lit(1_000_000 * training_urls / (allowed + blocked))
    half = F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2))
    labelled = _with_features(labelled.where(drawn).distinct().withColumn("_half", half))

    def with_rate(urls: DataFrame, name: str) -> DataFrame:
        """The share of URLs blocked among those of equal `name`; few of them count less than the share of all."""
        sums = [
            agg(F.when(F.col("_half") == i, F.col("label"))).alias(f"_{what}{i}")
            for i in (0, 1) for what, agg in (("n", F.count), ("blocked", F.sum))
        ]
        known = labelled.groupBy(F.col(name).alias("_known")).agg(*sums)
        urls = urls.join(F.broadcast(known), F.col(name) == F.col("_known"), "left")  # no more rows than training URLs

        def others(what: str) -> Column:
            first, second = (F.coalesce(f"_{what}{i}", F.lit(0)) for i in (0, 1))
            return F.when(F.col("_half") == 0, second).when(F.col("_half") == 1, first).otherwise(first + second)

        rate = (others("blocked") + share * PRIOR_URLS) / (others("n") + PRIOR_URLS)
        return urls.withColumn(f"{name}_blocked", rate).drop("_known", "_n0", "_n1", "_blocked0", "_blocked1")

    def assembled(urls: DataFrame) -> DataFrame:
        urls = with_rate(with_rate(urls, "_suffix"), "_section")
        return VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="_features").transform(urls)

    trees = GBTClassifier(
        featuresCol="_features", labelCol="label", predictionCol="_blocked", maxDepth=4, maxIter=10, seed=7
    ).fit(assembled(labelled))
    trees = trees.setRawPredictionCol("").setProbabilityCol("")
    return lambda urls: trees.transform(assembled(_with_features(urls.withColumn("_half", F.lit(None).cast("int")))))


def judge_urls(pages: DataFrame, rules=RULES, training_urls: int = TRAINING_URLS) -> DataFrame:
    """The pages with columns host, path, rule and verdict.

    The host is lower-cased (A-Z). A null url, or one without ://, has an empty
    host and path. verdict is that of the longest rule that fits, else that of the trees.
    If the rules label no page to block, or none to allow, there is nothing to learn and
    the rest gets the one verdict known, or allow. Columns already named so are replaced.
    """
    pages = _with_rule(pages, rules)
    trees = _grow_trees(_labelled(pages, rules), training_urls)
    judged = trees(pages) if callable(trees) else pages.withColumn("_blocked", F.lit(trees or 0.0))
    block = F.when(F.col("rule").isNull(), F.col("_blocked") == 1).otherwise(_blocked_by_rule(rules))
    return judged.select(*pages.columns, F.when(block, "block").otherwise("allow").alias("verdict"))


def held_out_accuracy(pages: DataFrame, rules=RULES, training_urls: int = TRAINING_URLS) -> DataFrame:
    """One row: n_urls, accuracy, commoner. How well the trees judge URLs whose rule they did not learn from.

    A fifth of the distinct labelled URLs is held out. accuracy is the share of them that
    trees grown from the rest judge as their rule does, and commoner what the commoner
    verdict alone would get right. Both are NULL if no URL is held out.
    """
    labelled = _labelled(_with_rule(pages, rules), rules).distinct()
    held_out = F.pmod(F.xxhash64("url", F.lit("held out")), F.lit(5)) == 0
    trees = _grow_trees(labelled.where(~held_out), training_urls)
    rest = labelled.where(held_out)
    judged = trees(rest) if callable(trees) else rest.withColumn("_blocked", F.lit(trees or 0.0))
    return judged.agg(
        F.count(F.lit(1)).alias("n_urls"),
        F.avg((F.col("_blocked") == F.col("label")).cast("int")).alias("accuracy"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("commoner"),
    )
