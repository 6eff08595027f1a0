"""Tests for curated URL rules, and for mined rules against a brute-force search of token combinations."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal
from tierscope.llm.jobs import CURATED_URL_RULES, url_verdicts
from tierscope.llm.url_filter import (
    RuleMiningConfig,
    classify_urls,
    mine_rules,
    generate_seed_labels,
    url_tokens,
)
from tierscope.sources.literals import create_local_dataframe


def pages(spark, urls):
    return with_clashing_columns(
        create_local_dataframe(spark, enumerate(urls), "page_id bigint, url string")
    )


def generate_labelled_urls(seed, n_urls):
    """Yield (url, unwanted) pairs, flagging hosts with both "free" and "spins", and downloads on .biz hosts."""
    rng = Random(seed)
    for _ in range(n_urls):
        first_word, second_word = rng.sample(
            ["free", "spins", "news", "shop", "wiki"], 2
        )
        tld = rng.choice(["org", "biz", "info"])
        segment = rng.choice(["download", "about", "blog"])
        unwanted = {first_word, second_word} == {"free", "spins"} or (tld, segment) == (
            "biz",
            "download",
        )
        yield f"https://{first_word}-{second_word}{rng.randrange(99)}.{tld}/{segment}/{rng.randrange(999)}", unwanted


def brute_force_rules(labelled_df, least_urls, most_tokens=None):
    total_counts = Counter()
    unwanted_counts = Counter()
    rows = labelled_df.dropna().select(url_tokens(), "unwanted").collect()
    for tokens, unwanted in rows:
        sizes = range(1, (most_tokens or len(tokens)) + 1)
        itemsets = [
            frozenset(items) for size in sizes for items in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        unwanted_counts.update(itemsets * unwanted)
    confident = [
        itemset
        for itemset, count in unwanted_counts.items()
        if count >= least_urls and count >= 0.95 * total_counts[itemset]
    ]
    minimal = [
        itemset
        for itemset in confident
        if not any(other < itemset for other in confident)
    ]
    return sorted(
        (
            sorted(itemset),
            unwanted_counts[itemset] / len(rows),
            unwanted_counts[itemset] / total_counts[itemset],
        )
        for itemset in minimal
    )


@pytest.mark.usefixtures("as_if_large")
def test_mines_minimal_high_confidence_rules_that_generalize_to_unseen_urls(spark):
    labelled_df = create_local_dataframe(
        spark,
        [*generate_labelled_urls(0, 600), ("https://x.biz/", None)],
        "url string, unwanted boolean",
    )
    rules_df = mine_rules(labelled_df, RuleMiningConfig(least_support=0.02))
    expected = brute_force_rules(labelled_df, least_urls=12)
    assert [itemset for itemset, *_ in expected] == [
        ["path:download", "tld:biz"],
        ["word:free", "word:spins"],
    ]
    assert_rows_equal(rules_df.drop("token"), expected)

    urls, labels = zip(*generate_labelled_urls(1, 300))
    verdicts_df = classify_urls(pages(spark, urls), [], rules_df).select(
        "page_id", "verdict"
    )
    assert_rows_equal(
        verdicts_df, enumerate("block" if unwanted else "allow" for unwanted in labels)
    )


def test_mines_rule_from_least_predictive_tokens_of_long_urls(spark):
    # The shared tokens fall just short of the confidence threshold. "a", "d" and "z" are weaker and only reach it together.
    shared = [first + second for first in "bcde" for second in "aeiouy"]
    paths = {
        (*shared, "a", "d", "z"): (40, 0),
        (*shared, "a", "d"): (0, 3),
        (*shared, "a", "z"): (0, 3),
    }
    paths |= {
        (*shared, "d", "z"): (0, 3),
        ("a",): (0, 50),
        ("d",): (0, 50),
        ("z",): (0, 50),
    }
    # The pair "x", "y" is below minimum support, but appears in many token subsets of its long URLs.
    paths |= {
        (*shared, "x", "y"): (4, 0),
        (*shared, "x"): (5, 5),
        (*shared, "y"): (5, 5),
    }
    rows = [
        (f"http://site.test/{'/'.join(segments)}", unwanted)
        for segments, (n_unwanted, n_wanted) in paths.items()
        for unwanted in [True] * n_unwanted + [False] * n_wanted
    ]
    labelled_df = create_local_dataframe(spark, rows, "url string, unwanted boolean")
    expected = brute_force_rules(labelled_df, least_urls=5, most_tokens=3)
    assert [itemset for itemset, *_ in expected] == [["path:a", "path:d", "path:z"]]
    assert_rows_equal(mine_rules(labelled_df).drop("token"), expected)


def test_longest_curated_match_takes_precedence_over_mined_rules(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://COM/?x": ("com", "/", "com/", "allow"),
        "http://Ä.Example.com/en/a\nb#c?d": (
            "Ä.example.com",
            "/en/a\nb",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://m.www.example.com/en/x": (
            "m.www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        "a://b.net?u=http://c.net/es/": ("b.net", "", None, "allow"),
        "http://b.net:80/es/": ("b.net:80", "/es/", None, "allow"),
        "http://b.net/ES/": ("b.net", "/ES/", None, "allow"),
        "http://poker.com/": ("poker.com", "/", "com/", "allow"),
        "http://poker.org/"
        + "a/" * 50_000: ("poker.org", "/" + "a/" * 50_000, None, "block"),
    }
    rules_df = mine_rules(
        generate_seed_labels(
            pages(spark, [f"http://poker.{tld}/" for tld in "abcde"] + [None]), []
        )
    )
    verdicts_df = classify_urls(pages(spark, [*cases] * 2), CURATED_URL_RULES, rules_df)
    assert_rows_equal(
        verdicts_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_empty_input_produces_no_rules_or_verdicts(spark):
    empty_df = pages(spark, [])
    rules_df = mine_rules(generate_seed_labels(empty_df, CURATED_URL_RULES))
    assert (
        rules_df.isEmpty()
        and classify_urls(empty_df, CURATED_URL_RULES, rules_df).isEmpty()
    )


def test_mined_rules_block_small_fraction_of_urls_without_curated_match(
    spark, large_sample_dir
):
    verdict_counts = dict(
        url_verdicts(spark, large_sample_dir)
        .filter("rule IS NULL")
        .groupBy("verdict")
        .count()
        .collect()
    )
    assert 0 < verdict_counts["block"] < 0.2 * verdict_counts["allow"]
