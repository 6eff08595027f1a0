"""URL filtering with a curated list, falling back to association rules for unlisted URLs.

FP-growth mines frequent itemsets of URL tokens from unwanted pages. Itemsets that meet the support
and confidence thresholds become rules. An inverted index keys each rule by its rarest token, so a URL
is checked only against the rules indexed under its own tokens.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tierscope.llm.corpus import sanitize_text
from tierscope.operators.skew import balanced_join
from tierscope.session import get_shuffle_partitions
from tierscope.storage.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult and pharma spam sites.
SEED_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

_TOKENS_PER_GROUP = 3


@dataclass(frozen=True)
class UrlListEntry:
    """An allow or block verdict for a host and all its subdomains, limited to paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    Attributes:
        least_support: Minimum fraction of all labelled URLs that contain the tokens and are unwanted.
        least_urls: Minimum number of such URLs, to avoid spurious rules on small datasets.
        least_confidence: Minimum fraction of unwanted URLs among those containing the tokens.
        most_tokens: Maximum rule length. All rules up to this length are found, however many tokens a URL has.
    """

    least_support: float = 0.001
    least_urls: int = 5
    least_confidence: float = 0.95
    most_tokens: int = 3


def classify_urls(
    pages_df: DataFrame, curated_entries: Sequence[UrlListEntry], rules_df: DataFrame
) -> DataFrame:
    """Classify the ``url`` of each row of ``pages_df`` as allowed or blocked.

    The longest match in ``curated_entries`` takes precedence, with ties broken by list order. If no entry
    matches, a URL is blocked when it contains all tokens of a mined rule in ``rules_df``. A URL that is null
    or lacks ``://`` has an empty host and path and is allowed. Duplicate rows are preserved.

    Returns:
        ``page_id``, ``host``, ``path``, the curated ``rule``, the ``verdict``, and the tokens (``mined_rule``) and
        ``confidence`` of the highest-confidence matching rule. Ties are broken by highest support, then by
        the tokens that sort last.
    """
    curated_match = _match_curated_entry(curated_entries)
    urls_df = pages_df.select(
        "page_id",
        url_host().alias("host"),
        url_path().alias("path"),
        url_tokens().alias("tokens"),
    )
    urls_df = materialize(urls_df, "urls")
    best_rules_df = (
        _join_matching_rules(urls_df.select("tokens").distinct(), rules_df)
        .groupBy("tokens")
        .agg(
            F.max(
                struct("confidence", "support", col("needs").alias("mined_rule"))
            ).alias("surest")
        )
    )
    mined_verdict = when(isnull("surest"), ALLOW).otherwise(BLOCK)
    return balanced_join(
        urls_df, materialize(best_rules_df, "mined-verdicts"), "tokens"
    ).select(
        "page_id",
        "host",
        "path",
        curated_match["rule"].alias("rule"),
        coalesce(curated_match["verdict"], mined_verdict).alias("verdict"),
        "surest.mined_rule",
        "surest.confidence",
    )


def mine_rules(
    labelled_df: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine blocking rules from rows with a ``url`` and a boolean ``unwanted`` label.

    Unlabelled rows are ignored and duplicates are counted separately. The result is empty if no row is
    unwanted. A rule is dropped as redundant if a proper subset of its tokens is already a rule.

    Returns:
        ``needs`` (the rule's sorted tokens), ``token`` (the rarest of them), ``support`` and ``confidence``.
    """
    baskets_df = (
        labelled_df.filter(isnotnull("unwanted"))
        .groupBy(url_tokens().alias("tokens"), "unwanted")
        .count()
    )
    baskets_df = materialize(baskets_df, "baskets")
    n_urls = baskets_df.agg(F.sum("count")).first()[0] or 1
    min_count = max(config.least_urls, config.least_support * n_urls)
    count_aggs = [
        F.sum("count").alias("urls"),
        F.sum(when(col("unwanted"), col("count"))).alias("hits"),
    ]
    confidence = col("hits") / col("urls")
    is_frequent = col("hits") >= min_count
    is_confident = confidence >= config.least_confidence

    occurrences_df = baskets_df.select("*", explode("tokens").alias("token"))
    frequent_tokens_df = materialize(
        occurrences_df.groupBy("token").agg(*count_aggs).filter(is_frequent), "tokens"
    )
    # A token that meets the confidence threshold alone gets its own transaction: longer rules with it are redundant.
    items_df = (
        balanced_join(
            occurrences_df.filter("unwanted"), frequent_tokens_df, "token", "inner"
        )
        .groupBy("tokens", when(is_confident, col("token")))
        .agg(sort_array(collect_list("token")).alias("items"))
    )
    sub_baskets_df = materialize(_split_baskets(items_df, config.most_tokens), "items")
    unwanted_df = labelled_df.filter("unwanted").select(url_tokens().alias("tokens"))
    transactions_df = materialize(
        balanced_join(unwanted_df, sub_baskets_df, "tokens", "inner").select("items"),
        "transactions",
    )
    itemsets_df = _mine_frequent_itemsets(
        transactions_df, min_count, config.most_tokens
    )

    candidates_df = (
        balanced_join(
            itemsets_df.select("needs", explode("needs").alias("token")),
            frequent_tokens_df,
            "token",
        )
        .groupBy("needs")
        .agg(F.min(struct("urls", "token"))["token"].alias("token"))
    )
    rules_df = (
        _join_matching_rules(baskets_df, materialize(candidates_df, "candidate-rules"))
        .groupBy("needs", "token")
        .agg(*count_aggs)
        .filter(is_frequent & is_confident)
        .select(
            "needs",
            "token",
            (col("hits") / n_urls).alias("support"),
            confidence.alias("confidence"),
        )
    )
    return materialize(
        _drop_redundant_rules(materialize(rules_df, "sure-rules")), "rules"
    )


def generate_seed_labels(
    pages_df: DataFrame,
    curated_entries: Sequence[UrlListEntry],
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Return ``url`` and a heuristic ``unwanted`` label for each page of an unlabelled crawl.

    A page is unwanted if the curated list blocks it or its host contains one of the ``seed_words``.
    """
    seed_tokens = lit([f"word:{word}" for word in seed_words]).cast("array<string>")
    urls_df = pages_df.select("url", url_host().alias("host"), url_path().alias("path"))
    is_unwanted = _match_curated_entry(curated_entries)["verdict"].eqNullSafe(
        BLOCK
    ) | arrays_overlap(url_tokens(), seed_tokens)
    return urls_df.select("url", is_unwanted.alias("unwanted"))


def url_host() -> Column:
    """Extract the host of ``url``, from the first ``://`` to the next ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    return translate(_url_part(1), ascii_uppercase, ascii_lowercase)


def url_path() -> Column:
    """Extract the path of ``url``, from the end of the host to the next ``?`` or ``#``."""
    return _url_part(2)


def url_tokens() -> Column:
    """Extract the sorted, distinct tokens of ``url``: its TLD and the words in its host, path and query."""

    def extract_tokens(prefix: str, text: Column, pattern: str) -> Column:
        return transform(
            regexp_extract_all(text, lit(pattern), 0),
            lambda word: concat(lit(prefix), word),
        )

    host = regexp_replace(url_host(), r"(?s)^.*@|:\d*$", "")
    tokens = concat(
        extract_tokens("tld:", host, r"(?<=\.)\p{L}++$"),
        extract_tokens("word:", regexp_replace(host, r"\.\p{L}++$", ""), r"\p{L}+"),
        extract_tokens("path:", lower(url_path()), r"\p{L}+"),
        extract_tokens("query:", lower(_url_part(3)), r"\p{L}+"),
    )
    return sort_array(array_distinct(tokens))


def _url_part(group: int) -> Column:
    return regexp_extract(sanitize_text("url"), _URL_PARTS_PATTERN, group)


def _match_curated_entry(curated_entries: Sequence[UrlListEntry]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest entry matching ``host`` and ``path``, or null."""
    dotted_host = concat(lit("."), "host")
    cases = [
        when(
            dotted_host.endswith(f".{entry.host}") & col("path").startswith(entry.path),
            struct(
                lit(entry.host + entry.path).alias("rule"),
                lit(entry.verdict).alias("verdict"),
            ),
        )
        for entry in sorted(
            curated_entries, key=lambda entry: -len(entry.host + entry.path)
        )
    ]
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _split_baskets(baskets_df: DataFrame, max_tokens: int) -> DataFrame:
    """Split each basket's ``items`` into sub-baskets so that any ``max_tokens`` items co-occur in at least one.

    FP-growth would otherwise enumerate all ``2 ** k`` subsets of ``k`` items. Items are split into small groups,
    and every combination of ``max_tokens`` groups forms a sub-basket. Sub-baskets overlap, which can only
    overestimate an itemset's count; rules are later recounted against the full URLs.
    """
    n_groups = greatest(ceil(size("items") / _TOKENS_PER_GROUP), lit(max_tokens)).cast(
        "int"
    )
    group_items = F.slice(
        "items", col("group") * _TOKENS_PER_GROUP + 1, _TOKENS_PER_GROUP
    )
    sub_baskets_df = baskets_df.withColumns(
        {"group": lit(-1), "part": array().cast("array<string>")}
    )
    for n_remaining in range(max_tokens, 0, -1):
        next_groups = sequence(col("group") + 1, n_groups - n_remaining)
        sub_baskets_df = sub_baskets_df.withColumn(
            "group", explode(next_groups)
        ).withColumn("part", concat("part", group_items))
    return sub_baskets_df.select("tokens", col("part").alias("items"))


def _mine_frequent_itemsets(
    transactions_df: DataFrame, min_count: float, max_tokens: int
) -> DataFrame:
    # Subtract 0.5 so that rounding cannot drop an itemset whose count is exactly at the threshold.
    min_support = (math.ceil(min_count) - 0.5) / max(
        transactions_df.count(), math.ceil(min_count)
    )
    n_partitions = get_shuffle_partitions(transactions_df.sparkSession)
    itemsets_df = (
        FPGrowth(minSupport=min_support, numPartitions=n_partitions)
        .fit(transactions_df)
        .freqItemsets
    )
    short_itemsets_df = itemsets_df.filter(size("items") <= max_tokens)
    return materialize(
        short_itemsets_df.select(sort_array("items").alias("needs")), "combinations"
    )


def _join_matching_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``needs`` is a subset of its ``tokens``, using ``token`` as the join key."""
    candidates_df = balanced_join(
        df.select("*", explode("tokens").alias("token")), rules_df, "token", "inner"
    )
    return candidates_df.filter(size(array_except("needs", "tokens")) == 0)


def _drop_redundant_rules(rules_df: DataFrame) -> DataFrame:
    redundant_df = _join_matching_rules(
        rules_df.select(col("needs").alias("tokens")), rules_df
    ).filter("needs != tokens")
    return rules_df.join(
        redundant_df.select(col("tokens").alias("needs")), "needs", "left_anti"
    )
