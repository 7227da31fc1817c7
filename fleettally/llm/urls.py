"""Classify URLs with allow/block lists, falling back to association rules mined from labelled URLs.

All processing runs in the JVM.
"""

import math
import string
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.llm.frames import materialize_to_storage
from fleettally.operators.itemsets import extend_itemsets
from fleettally.operators.joins import join_summary
from fleettally.session import create_empty_df

ALLOW, BLOCK = "allow", "block"
MINED_RULES_SCHEMA = (
    "tokens array<string>, rarest string, confidence double, support double"
)

# Basket item for the label. It can't collide with a URL token, which always contains a colon.
_UNWANTED_LABEL = "unwanted"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_QUERY_PATTERN = r"://[^?#]*\?([^#]*)"


class ListedRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, under the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name, e.g. ``example.org/news/``."""
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://``, up to ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. The result is empty if there is no ``://``.
    """
    host = _extract_url_part(url, _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return _extract_url_part(url, _HOST_AND_PATH_PATTERN, 2)


def url_tokens(url: Column) -> Column:
    """Tokenize a URL into distinct lowercase words and numbers, each prefixed with its URL part."""

    def tokenize(prefix: str, part: Column) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}+|\p{N}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    parts = {
        "host": url_host(url),
        "path": url_path(url),
        "query": _extract_url_part(url, _QUERY_PATTERN, 1),
    }
    return F.array_distinct(
        F.concat(*(tokenize(name, part) for name, part in parts.items()))
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    min_urls: int = 10,
    basket_width: int = 10,
) -> DataFrame:
    """Mine the combinations of ``tokens`` that predict an unwanted page, using FP-growth.

    ``labelled_urls`` must have ``url`` and the boolean ``unwanted``; rows with a null in either are
    ignored. URLs are deduplicated and count as unwanted if a majority of their rows are. A rule
    must match at least ``min_urls`` unwanted URLs, which must also make up at least ``min_support``
    of all URLs. Without labels, no rules are returned.

    FP-growth enumerates every subset of a frequent basket, so a URL with more than ``basket_width``
    frequent tokens is split into several baskets, and a level-wise search over the unsplit URLs
    generates the candidates that span them. All candidates are then recounted over unsplit URLs,
    so confidence and support are exact. A rule is omitted only if a subset of its tokens forms a
    rule with at least the same confidence, which ``match_rules`` would prefer anyway.
    ``basket_width`` therefore affects performance, but never which rule matches.
    """
    urls = materialize_to_storage(
        labelled_urls.select("url", "unwanted")
        .dropna()
        .groupBy("url")
        .agg((F.avg(F.col("unwanted").cast("int")) > 0.5).alias("unwanted"))
        .select(
            F.monotonically_increasing_id().alias("url_no"),
            "unwanted",
            url_tokens(F.col("url")).alias("tokens"),
        )
    )
    num_urls = urls.count()
    min_count = max(1, min_urls, math.ceil(min_support * num_urls))
    occurrences = urls.select("url_no", "unwanted", F.explode("tokens").alias("token"))
    frequent_tokens = materialize_to_storage(
        occurrences.groupBy("token")
        .agg(F.count("*").alias("urls"), F.count_if("unwanted").alias("unwanted_urls"))
        .filter(F.col("unwanted_urls") >= min_count)
    )
    full_baskets = materialize_to_storage(
        _build_baskets(occurrences.join(frequent_tokens, "token"))
    )
    baskets = _slice_baskets(full_baskets, basket_width)
    num_baskets = baskets.count()
    if num_baskets < min_count:
        return create_empty_df(labelled_urls.sparkSession, MINED_RULES_SCHEMA)

    # FP-growth rounds minSupport up to a count; subtract 0.5 so it can't overshoot min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / num_baskets, minConfidence=min_confidence
    )
    rules = fp_growth.fit(baskets).associationRules.filter(
        F.col("consequent")[0] == _UNWANTED_LABEL
    )
    within_baskets = rules.select(F.sort_array("antecedent").alias("tokens"))
    across_baskets = _mine_wide_basket_itemsets(
        full_baskets, basket_width, min_count, min_confidence
    )
    candidates = materialize_to_storage(
        reduce(DataFrame.union, across_baskets, within_baskets)
        .withColumn("token", F.explode("tokens"))
        .join(frequent_tokens, "token")
        .groupBy("tokens")
        .agg(F.min(F.struct("urls", "token"))["token"].alias("rarest"))
    )
    hits = F.count_if("unwanted")
    return materialize_to_storage(
        _join_satisfied_rules(
            urls.select("unwanted", F.col("tokens").alias("held")), candidates
        )
        .groupBy("tokens", "rarest")
        .agg(hits.alias("hits"), (hits / F.count("*")).alias("confidence"))
        .filter((F.col("hits") >= min_count) & (F.col("confidence") >= min_confidence))
        .select(
            "tokens",
            "rarest",
            "confidence",
            (F.col("hits") / num_urls).alias("support"),
        )
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-confidence matching rule per distinct ``url``; ties go to the shortest.

    The rules form an inverted index keyed on each rule's rarest token only, so very common tokens
    produce few candidate rules.
    """
    tokenized = (
        urls.select("url").distinct().withColumn("held", url_tokens(F.col("url")))
    )
    sort_key = F.struct(
        (-F.col("confidence")).alias("doubt"), F.size("tokens"), "tokens"
    )
    return (
        _join_satisfied_rules(tokenized, rules)
        .groupBy("url")
        .agg(F.min(sort_key).alias("best"))
        .select("url", "best.tokens", (-F.col("best.doubt")).alias("confidence"))
    )


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, mined_tokens, confidence`` for each page.

    ``rule`` is the longest matching listed rule and determines the verdict. Ties go to the longer
    host, then to the blocking rule. If no listed rule matches, a page is blocked when it matches a
    mined rule, which is reported in the last two columns. A null URL, or one without ``://``, has
    an empty host and path and is allowed. Duplicate rows are preserved.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    parsed = join_summary(
        pages, match_rules(pages, mined_rules), ["url"], "left"
    ).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    sorted_rules = sorted(
        listed_rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
    )
    listed_match = F.coalesce(
        *(_apply_listed_rule(rule) for rule in sorted_rules),
        F.lit(None).cast("struct<rule string, verdict string>"),
    )
    mined_verdict = F.when(F.col("tokens").isNull(), ALLOW).otherwise(BLOCK)
    return parsed.withColumn("listed", listed_match).select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        F.coalesce("listed.verdict", mined_verdict).alias("verdict"),
        F.col("tokens").alias("mined_tokens"),
        "confidence",
    )


def _join_satisfied_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``urls`` to every rule whose tokens are a subset of its ``held`` tokens."""
    return (
        urls.withColumn("rarest", F.explode("held"))
        .join(rules, "rarest")
        .filter(F.size(F.array_except("tokens", "held")) == 0)
    )


def _extract_url_part(url: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, group)


def _apply_listed_rule(rule: ListedRule) -> Column:
    host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
        f".{rule.host}"
    )
    result = F.struct(
        F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
    )
    return F.when(host_matches & F.col("path").startswith(rule.path), result)


def _build_baskets(occurrences: DataFrame) -> DataFrame:
    by_frequency = F.sort_array(F.collect_list(F.struct("urls", "token")), asc=False)[
        "token"
    ]
    return (
        occurrences.groupBy("url_no", "unwanted")
        .agg(by_frequency.alias("tokens"))
        .drop("url_no")
    )


def _slice_baskets(full_baskets: DataFrame, width: int) -> DataFrame:
    label = F.when(F.col("unwanted"), F.array(F.lit(_UNWANTED_LABEL))).otherwise(
        F.array()
    )
    starts = F.explode(F.sequence(F.lit(1), F.size("tokens"), F.lit(width)))
    return full_baskets.withColumn("start", starts).select(
        F.concat(F.slice("tokens", "start", width), label).alias("items")
    )


def _mine_wide_basket_itemsets(
    full_baskets: DataFrame, width: int, min_count: int, min_confidence: float
) -> Iterator[DataFrame]:
    """Yield, by length, the ``tokens`` of rules matching an unwanted URL wider than ``width``.

    Only these rules can lose support when baskets are sliced. An itemset is extended only while
    each of its tokens eliminates a false positive that the remaining tokens would match. Otherwise
    the itemset and all its supersets are at least as confident without that token. Tokens that
    always co-occur are therefore never combined.
    """
    is_split = F.col("unwanted") & (F.size("tokens") > width)
    if full_baskets.filter(is_split).isEmpty():
        return
    conditions = {
        "hits": F.col("unwanted"),
        "misses": ~F.col("unwanted"),
        "split": is_split,
    }
    sums = [F.sum(F.col("baskets")[name]).alias(name) for name in conditions]
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    tails = full_baskets.groupBy(
        F.slice("tokens", 1, 0).alias("items"), F.sort_array("tokens").alias("tail")
    ).agg(F.struct(*counts).alias("baskets"))
    confidence = F.col("hits") / (F.col("hits") + F.col("misses"))
    extendable = None
    while True:
        tails = materialize_to_storage(tails)
        candidates = (
            tails.withColumn("item", F.explode("tail"))
            .groupBy("items", "item")
            .agg(*sums)
            .filter((F.col("hits") >= min_count) & (F.col("split") > 0))
            .withColumn("tokens", F.array_append("items", F.col("item")))
        )
        level = materialize_to_storage(
            candidates
            if extendable is None
            else _prune_combinations(candidates, extendable)
        )
        yield level.filter(confidence >= min_confidence).select("tokens")
        extendable = level.filter(F.col("misses") > 0)
        if extendable.isEmpty():
            return
        extension_items = extendable.groupBy("items").agg(
            F.collect_list("item").alias("useful")
        )
        pruned_tail = F.array_intersect("tail", "useful")
        tails = (
            extend_itemsets(
                join_summary(tails, extension_items, ["items"]).withColumn(
                    "tail", pruned_tail
                )
            )
            .groupBy("items", "tail")
            .agg(F.struct(*sums).alias("baskets"))
        )


def _prune_combinations(candidates: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Keep candidates whose immediate subsets are all in ``previous_level`` with more ``misses``."""
    subsets = F.transform("tokens", lambda token: F.array_remove("tokens", token))
    subset_misses = previous_level.select(
        F.col("tokens").alias("part"), F.col("misses").alias("part_misses")
    )
    return (
        candidates.withColumn("part", F.explode(subsets))
        .join(subset_misses, "part")
        .filter(F.col("misses") < F.col("part_misses"))
        .groupBy(*candidates.columns)
        .count()
        .filter(F.col("count") == F.size("tokens"))
        .drop("count")
    )
