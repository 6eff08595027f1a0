"""Quality rules with limits derived from the corpus per language and source, using only built-in SQL functions.

Typical word lengths and symbol ratios vary by language and source, so fixed thresholds misclassify
some groups. Instead, each task builds a quantile sketch of every signal, Spark merges the sketches
per group, and a document fails if a signal lies far outside its group's interquartile range (IQR).
Unlike a percentile cutoff, this drops nothing from a clean group.

A sketch counts a signal's values in bins with a relative width of 1% (DDSketch; Masson et al., 2019).
Sketches merge by summing counts, so the limits do not depend on partitioning or task retries, and
merging the bins of a large group is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    flatten,
    floor,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tierscope.llm.corpus import filter_by_ids, pack_documents, sanitize_text
from tierscope.operators.skew import balanced_join
from tierscope.storage.workspace import materialize

_GROUP_KEYS = ["lang", "source"]
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_WINDOW = 5

# At this ratio, values from 1e-6 to 1e6 need fewer than 3,000 bins.
_BIN_RATIO = 1.01


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects high outliers of a signal, and also low outliers if ``two_sided`` is set.

    Attributes:
        signal: A SQL expression over the columns of ``text_measures``. Null passes the rule.
        least_spread: Lower bound on the IQR, needed for signals that are zero in most documents.
    """

    name: str
    signal: str
    least_spread: float
    two_sided: bool = False


QUALITY_RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", 0.5, two_sided=True),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.04),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.08),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.12),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.06),
)


@dataclass(frozen=True)
class FenceConfig:
    """Settings for deriving outlier limits (Tukey fences) from quartiles.

    Attributes:
        spreads: Distance from a quartile to its limit, as a multiple of the IQR.
        least_documents: Minimum group size. A source with fewer documents in a language falls back to the
            language's limits, and a language with fewer documents falls back to the corpus-wide limits.
        steady_words: Word count below which the limits are widened, because signals are noisier in short
            documents. The margin is scaled by ``sqrt(steady_words / n_words)``.
    """

    rules: Sequence[QualityRule] = QUALITY_RULES
    spreads: float = 3.0
    least_documents: int = 50
    steady_words: int = 150


def evaluate_quality(
    docs: DataFrame,
    config: FenceConfig = FenceConfig(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the text metrics of each row of ``docs`` and whether it passes the quality rules.

    A document is ``base_failed`` if it has fewer than ten words or more than 20% of its words are in repeated
    n-grams. This includes null and empty texts. Such documents are always rejected and do not affect the limits.
    A null language or source is treated as a regular group. Duplicate rows are each counted and get the same
    result, and a signal exactly at its limit passes. Sketching shifts a quartile outwards by less than 1% of
    its value.

    Args:
        earlier: Output of ``sketch_signals`` for other parts of the corpus, which then contribute to the limits
            without being rescanned.

    Returns:
        ``doc_id``, the columns of ``text_measures``, ``base_failed``, ``kept`` and ``failed_rules``.
    """
    return _apply_quality_rules(docs, config, earlier).drop("content")


def filter_by_quality(
    docs: DataFrame,
    config: FenceConfig = FenceConfig(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged. Ids do not need to be unique."""
    rejected_df = _apply_quality_rules(docs, config, earlier).filter(~col("kept"))
    rejected_df = materialize(rejected_df.select("doc_id", "content"), "rejected")
    return filter_by_ids(
        pack_documents(docs, "doc_id", _content_fingerprint()), rejected_df, "left_anti"
    ).select("doc.*")


def text_measures(docs: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    """Compute count metrics over each full text. Words are delimited by ASCII whitespace.

    Returns:
        The ``passthrough_columns``, followed by ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``),
        ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in a 5-gram
        that occurs more than once in the text), ``n_lines`` (non-blank lines) and ``n_capitals`` (A to Z).
    """
    text = col("text")
    tokenized_df = docs.select(
        struct(*passthrough_columns).alias("kept"), sanitize_text().alias("text")
    ).select(
        "kept",
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit("[#*$%&|<>]")).alias("symbols"),
        regexp_count(text, lit("[A-Z]")).alias("capitals"),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
        "n_lines": size("lines"),
        "n_capitals": col("capitals"),
    }
    metric_columns = [
        metric.cast("bigint").alias(name) for name, metric in metrics.items()
    ]
    return tokenized_df.withColumn("windows", _window_hashes(col("words"))).select(
        "kept.*", *metric_columns
    )


def sketch_signals(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule`` from the output of ``text_measures``.

    Rows that are ``base_failed`` are excluded.

    Returns:
        One row per ``bin`` with its number of ``documents`` and their ``least`` and ``greatest`` signal values.
        Sketches can be merged by taking the union of these DataFrames.
    """
    signals = [expr(rule.signal).cast("double").alias(rule.name) for rule in rules]
    magnitude = F.pow(lit(_BIN_RATIO), floor(log(_BIN_RATIO, F.abs("signal"))))
    return (
        metrics_df.filter(~_fails_base_rules())
        .unpivot(_GROUP_KEYS, signals, "rule", "signal")
        .filter(isnotnull("signal"))
        .groupBy(
            *_GROUP_KEYS,
            "rule",
            coalesce(signum("signal") * magnitude, lit(0.0)).alias("bin"),
        )
        .agg(
            count("*").alias("documents"),
            F.min("signal").alias("least"),
            F.max("signal").alias("greatest"),
        )
    )


def compute_adaptive_limits(
    sketches_df: DataFrame, config: FenceConfig = FenceConfig()
) -> DataFrame:
    """Compute every rule's ``limits`` for each ``lang`` and ``source`` in the output of ``sketch_signals``.

    A rule's limits hold the ``lower`` and ``upper`` quartiles of its signal and ``reach``, the margin allowed
    beyond them.
    """
    limits = struct(
        *(_rule_limits(rule, config.spreads).alias(rule.name) for rule in config.rules)
    )
    is_source_level, is_language_level, is_corpus_level = (
        col("level") == level for level in (0b00, 0b01, 0b11)
    )
    is_reliable = is_corpus_level | (F.max("total") >= config.least_documents)
    rollup_df = (
        _roll_up_sketches(sketches_df)
        .groupBy(*_GROUP_KEYS, "level")
        .agg(when(is_reliable, limits).alias("limits"))
    )
    rollup_df = materialize(rollup_df, "quality-limits")
    language_limits_df = rollup_df.filter(is_language_level).select(
        "lang", col("limits").alias("of_language")
    )
    corpus_limits = rollup_df.filter(is_corpus_level).select("limits").scalar()
    groups_df = balanced_join(
        rollup_df.filter(is_source_level), language_limits_df, "lang", nulls_equal=True
    )
    return groups_df.select(
        *_GROUP_KEYS, coalesce("limits", "of_language", corpus_limits).alias("limits")
    )


def _roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge bins at source, language and corpus level, adding cumulative (``so_far``) and ``total`` document counts."""
    keys = ["rule", "bin", *_GROUP_KEYS]
    merged_df = sketches_df.groupingSets([keys, keys[:-1], keys[:-2]], *keys).agg(
        grouping_id().alias("level"),
        F.sum("documents").alias("documents"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )
    doc_count = F.sum("documents")
    window = Window.partitionBy(*_GROUP_KEYS, "level", "rule")
    return merged_df.withColumns(
        {
            "so_far": doc_count.over(window.orderBy("bin")),
            "total": doc_count.over(window),
        }
    )


def _apply_quality_rules(
    docs: DataFrame, config: FenceConfig, earlier: DataFrame | None
) -> DataFrame:
    metrics_df = materialize(
        text_measures(docs, "doc_id", _content_fingerprint(), *_GROUP_KEYS),
        "text-measures",
    )
    sketches_df = sketch_signals(metrics_df, config.rules)
    if earlier is not None:
        sketches_df = sketches_df.unionByName(earlier)
    limits_df = materialize(
        compute_adaptive_limits(sketches_df, config), "group-limits"
    )
    failed_rules = array_compact(
        array(*(when(_violates_rule(rule, config), rule.name) for rule in config.rules))
    )
    passes_rules = ~_fails_base_rules() & (size(failed_rules) == 0)
    return (
        balanced_join(metrics_df, limits_df, _GROUP_KEYS, nulls_equal=True)
        .withColumns(
            {
                "base_failed": _fails_base_rules(),
                "kept": passes_rules,
                "failed_rules": failed_rules,
            }
        )
        .drop("limits", *_GROUP_KEYS)
    )


def _fails_base_rules() -> Column:
    return (col("n_words") < 10) | (100 * col("n_repeat_words") > 20 * col("n_words"))


def _content_fingerprint() -> Column:
    """Return a hash that distinguishes rows that share an id but could get different quality results."""
    return xxhash64("text", *_GROUP_KEYS, isnull("lang")).alias("content")


def _rule_limits(rule: QualityRule, iqr_multiplier: float) -> Column:
    def estimate_quantile(probability: float, bound_column: str) -> Column:
        is_reached = (col("rule") == rule.name) & (
            col("so_far") >= probability * col("total")
        )
        return F.min(when(is_reached, col(bound_column)))

    lower = estimate_quantile(0.25, "least")
    upper = estimate_quantile(0.75, "greatest")
    margin = iqr_multiplier * greatest(upper - lower, lit(rule.least_spread))
    return struct(lower.alias("lower"), upper.alias("upper"), margin.alias("reach"))


def _violates_rule(rule: QualityRule, config: FenceConfig) -> Column:
    signal = expr(rule.signal)
    limits = col("limits")[rule.name]
    variance_scale = greatest(try_divide(lit(config.steady_words), "n_words"), lit(1))
    margin = limits["reach"] * sqrt(variance_scale)
    return (signal > limits["upper"] + margin) | (
        lit(rule.two_sided) & (signal < limits["lower"] - margin)
    )


def _window_hashes(words: Column) -> Column:
    ngram_count = greatest(size(words) - (_REPEAT_WINDOW - 1), lit(0))
    shifted_words = [
        F.slice(words, start, ngram_count) for start in range(1, _REPEAT_WINDOW + 1)
    ]
    return transform(arrays_zip(*shifted_words), lambda ngram: xxhash64(ngram))


def _count_words_in_repeats(ngram_hashes: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting to find duplicates avoids quadratic time on long texts."""
    indexed_hashes = transform(
        ngram_hashes,
        lambda ngram_hash, index: struct(ngram_hash.alias("hash"), index.alias("at")),
    )

    def find_repeat_starts(sorted_hashes: Column) -> Column:
        next_hashes = F.slice(sorted_hashes, 2, size(sorted_hashes))
        duplicate_pairs = zip_with(
            sorted_hashes,
            next_hashes,
            lambda a, b: when(a["hash"] == b["hash"], array(a["at"], b["at"])),
        )
        return sort_array(
            flatten(F.filter(duplicate_pairs, lambda pair: pair.isNotNull()))
        )

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        end = start + _REPEAT_WINDOW
        return struct(
            (acc["words"] + end - greatest(start, acc["end"])).alias("words"),
            end.alias("end"),
        )

    # Bind the sorted hashes to a lambda variable via a single-element array, so the sort is evaluated only once.
    repeat_starts = transform(array(sort_array(indexed_hashes)), find_repeat_starts)[0]
    n_covered = aggregate(
        repeat_starts,
        struct(lit(0).alias("words"), lit(0).alias("end")),
        accumulate_coverage,
    )["words"]
    return when(
        size(array_distinct(ngram_hashes)) < size(ngram_hashes), n_covered
    ).otherwise(0)
