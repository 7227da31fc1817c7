"""Tests for URL filtering. All URLs are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from fleettally.llm.queries import LISTED_RULES, url_verdicts
from fleettally.llm.queries_sql import LISTED_URL_RULES_SQL
from fleettally.llm.urls import classify_urls, match_rules, mine_rules, url_tokens
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan, rows
from tests.llm.corpus import table


def make_labelled_urls_df(spark, data):
    return table(spark, "url string, unwanted boolean", data)


def pages(spark, urls):
    return table(spark, "page_id bigint, url string", list(enumerate(urls)))


def test_listed_rules_handle_edge_case_urls(spark):
    cases = {
        "http://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "x://example.com/de/?u=http://a.org/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://É.org/FR/": ("É.org", "/FR/", None, "allow"),
        "http://org?/fr/": ("org", "", None, "allow"),
        "example.net/a": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    empty_rules_df = mine_rules(
        make_labelled_urls_df(spark, [(None, True), ("http://a/", None)])
    )
    classified_df = classify_urls(
        pages(spark, cases).union(pages(spark, cases)), LISTED_RULES, empty_rules_df
    )
    expected = [(n, *outcome, None, None) for n, outcome in enumerate(cases.values())]
    assert_rows_equal(classified_df, expected * 2)
    assert classify_urls(pages(spark, []), [], empty_rules_df).isEmpty()


def test_mined_rules_match_brute_force_and_block_only_full_itemset_matches(spark):
    rng, data = random.Random(2), []
    for n in range(400):
        host = rng.choice(["win", "news", "shop"])
        segment = rng.choice(["prize", "help", "blog"])
        unwanted = rng.random() < (0.95 if (host, segment) == ("win", "prize") else 0.1)
        data.append((f"http://{host}.example/{segment}/{n}", unwanted))
    rules_df = mine_rules(make_labelled_urls_df(spark, data + data[:1] * 200))

    total_counts = Counter()
    unwanted_counts = Counter()
    baskets_df = make_labelled_urls_df(spark, data).select(
        url_tokens(F.col("url")), "unwanted"
    )
    for tokens, unwanted in rows(baskets_df):
        itemsets = [
            c for size in range(1, 5) for c in combinations(sorted(tokens), size)
        ]
        total_counts.update(itemsets)
        unwanted_counts.update(itemsets * unwanted)
    expected = [
        (list(c), n / total_counts[c], n / 400)
        for c, n in unwanted_counts.items()
        if n >= 10
    ]
    assert_rows_equal(
        rules_df.drop("rarest"), [rule for rule in expected if rule[1] >= 0.8]
    )

    urls = [
        "https://WIN.test/prize" + "/x" * 50_000,
        "http://win.test/help",
        "http://a.test/prize",
    ]
    classified_df = classify_urls(
        pages(spark, [*urls, "http://win.org/fr/prize"]), LISTED_RULES, rules_df
    )
    pair = ["host:win", "path:prize"]
    expected_verdicts = [
        (0, "block", pair),
        (1, "allow", None),
        (2, "allow", None),
        (3, "allow", pair),
    ]
    assert_rows_equal(
        classified_df.select("page_id", "verdict", "mined_tokens"), expected_verdicts
    )


def test_basket_width_bounds_rule_count_for_urls_with_many_frequent_tokens(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    data = [(f"http://deep.example/{path}/{n}", True) for n in range(20)]
    rules_df = mine_rules(make_labelled_urls_df(spark, data), basket_width=6)
    assert rules_df.count() == 11 * (2**6 - 1)
    assert rules_df.filter(F.size("tokens") == 1).count() == 66


def test_long_urls_count_toward_support_and_confidence(spark):
    """In the long URLs, intervening tokens split ``win`` and ``prize`` into different baskets."""
    short_urls = [(f"x://win/prize/{n}", True) for n in range(20)]
    long_urls = [(f"x://win/a/b/c/prize/{n}", n < 10) for n in range(50)]
    other_urls = [(f"x://win/a/b/c/{n}", False) for n in range(30)]
    labelled_df = make_labelled_urls_df(spark, short_urls + long_urls + other_urls)
    pair = ["host:win", "path:prize"]
    assert mine_rules(labelled_df, basket_width=2).isEmpty()
    rules_df = mine_rules(labelled_df, min_confidence=0.4, basket_width=2)
    assert_rows_equal(
        rules_df.filter(F.col("tokens") == F.lit(pair)),
        [(pair, "path:prize", 30 / 70, 0.3)],
    )


def test_token_pair_found_only_in_long_urls_blocks_matching_pages(spark):
    """Twelve path segments rank between ``win`` and ``prize`` by frequency, separating the pair."""
    deep_path = "/".join("abcdefghijkl")
    unwanted_prefix = f"win/{deep_path}/prize"
    url_counts = {
        unwanted_prefix: 20,
        f"win/{deep_path}": 40,
        f"news/{deep_path}/prize": 20,
        "win": 50,
    }
    data = [
        (f"x://{prefix}/{n}", prefix == unwanted_prefix)
        for prefix, count in url_counts.items()
        for n in range(count)
    ]
    rules_df = mine_rules(make_labelled_urls_df(spark, data))
    classified_df = classify_urls(
        pages(spark, [f"x://{prefix}" for prefix in url_counts]), [], rules_df
    )
    expected = [(0, "block", ["host:win", "path:prize"])] + [
        (n, "allow", None) for n in (1, 2, 3)
    ]
    assert_rows_equal(
        classified_df.select("page_id", "verdict", "mined_tokens"), expected
    )


def test_rule_matching_across_baskets_matches_brute_force(spark):
    rng, data = random.Random(5), []
    for n in range(300):
        segments = [segment for segment in "abcdef" if rng.random() < 0.6]
        unwanted = rng.random() < (0.85 if {"a", "c", "f"} <= set(segments) else 0.4)
        data.append((segments, n, unwanted))
    itemsets = [c for size in range(1, 7) for c in combinations("abcdef", size)]
    scored_rules = []
    for itemset in itemsets:
        labels = [
            unwanted for segments, _, unwanted in data if set(itemset) <= set(segments)
        ]
        if sum(labels) >= 10 and sum(labels) / len(labels) >= 0.8:
            scored_rules.append((-sum(labels) / len(labels), len(itemset), itemset))
    urls = ["x:///" + "/".join(itemset) for itemset in itemsets]
    expected = []
    for url, itemset in zip(urls, itemsets):
        if matching_rules := [
            rule for rule in scored_rules if set(rule[2]) <= set(itemset)
        ]:
            neg_confidence, _, best_itemset = min(matching_rules)
            expected.append(
                (url, [f"path:{segment}" for segment in best_itemset], -neg_confidence)
            )

    data = [
        (f"x:///{'/'.join(segments)}/{n}", unwanted) for segments, n, unwanted in data
    ]
    rules_df = mine_rules(make_labelled_urls_df(spark, data), basket_width=2)
    assert max(len(tokens) for _, tokens, _ in expected) > 3
    assert_rows_equal(match_rules(pages(spark, urls), rules_df), expected)


def test_url_verdicts_matches_reference_sql_and_avoids_python_udfs(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    assert "Python" not in get_physical_plan(verdicts_df)
    assert_matches_sql(
        verdicts_df["page_id", "host", "path", "rule"], sample_dir, LISTED_URL_RULES_SQL
    )
