"""Quality metrics match a reference implementation, and thresholds adapt to each language and source."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    column_by_id,
    documents,
    generate_text,
    sliding_windows,
    with_clashing_columns,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, physical_plan
from tierscope.llm.jobs import quality_rule_report
from tierscope.llm.quality_rules import (
    FenceConfig,
    QualityRule,
    compute_adaptive_limits,
    filter_by_quality,
    evaluate_quality,
    sketch_signals,
    text_measures,
)
from tierscope.sources.literals import create_local_dataframe

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(ngrams := sliding_windows(words, 5))
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def with_symbols(text):
    return text.replace(" ", "# ")


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    ngram = "a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        "a " * 6,
        f"{ngram} {generate_text(0, 40)} {ngram}",
        f"{ngram} A b c d e",
        "x\n \nx\r\n \nx|<",
    ]
    texts += [
        generate_text(1, 100_000),
        generate_text(2, 30_000) + " " + generate_text(2, 20_000),
    ]
    result_df = evaluate_quality(with_clashing_columns(documents(spark, texts)))
    assert_rows_equal(
        result_df.select(*METRIC_COLUMNS),
        [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)],
    )
    assert result_df.where("base_failed AND kept").isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_thresholds_are_per_group_with_language_fallback_for_small_groups(spark):
    baseline = [(generate_text(n, 60), "en", "news") for n in range(300)]
    baseline += [(with_symbols(generate_text(n, 60)), None, "code") for n in range(60)]
    groups = [("en", "news"), ("en", None), (None, "new"), ("fr", "x")]
    probes = [(with_symbols(generate_text(0, 60)), *group) for group in groups]
    rows = [(doc_id, *row, None) for doc_id, row in enumerate(probes + baseline)]
    rejected_df = evaluate_quality(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
    ).where("NOT kept")
    assert_rows_equal(
        rejected_df.select("doc_id", "failed_rules"),
        [(0, ["symbols"]), (1, ["symbols"]), (3, ["symbols"])],
    )


def test_signal_equal_to_threshold_passes(spark):
    docs_df = documents(
        spark, [generate_text(0, n_words) for n_words in [203, 204, *[200] * 10]]
    )
    rejected_df = evaluate_quality(
        docs_df, FenceConfig([QualityRule("length", "n_words", least_spread=1)])
    ).where("NOT kept")
    assert_rows_equal(rejected_df.select("n_words"), [(204,)])


@pytest.mark.parametrize("shift", [0, -1, -100])
def test_merged_sketches_match_full_sketch_and_approximate_quartiles(spark, shift):
    rng = Random(0)
    fences = FenceConfig([QualityRule("any", "value", least_spread=0)])
    values = sorted([0.0, *(rng.lognormvariate(0, 2) + shift for _ in range(3999))])
    rows = [("en", "web", 10, 0, value, rng.randrange(2)) for value in [*values, None]]
    schema = "lang string, source string, n_words int, n_repeat_words int, value double, part int"
    metrics_df = create_local_dataframe(spark, rows, schema)
    left_sketch, right_sketch = (
        sketch_signals(metrics_df.where(f"part = {part}"), fences.rules)
        for part in range(2)
    )
    (full_result,) = compute_adaptive_limits(
        sketch_signals(metrics_df, fences.rules), fences
    ).collect()
    assert compute_adaptive_limits(
        left_sketch.union(right_sketch), fences
    ).collect() == [full_result]
    assert 0 <= values[999] - full_result.limits.any.lower <= 0.01 * abs(values[999])
    assert 0 <= full_result.limits.any.upper - values[2999] <= 0.01 * abs(values[2999])


def test_historical_sketches_detect_entirely_low_quality_batch(spark):
    historical_sketch = sketch_signals(
        text_measures(
            documents(spark, [generate_text(n, 60) for n in range(60)]),
            "lang",
            "source",
        )
    )
    batch_df = documents(spark, [with_symbols(generate_text(n, 60)) for n in range(10)])
    assert filter_by_quality(batch_df).count() == 10
    assert filter_by_quality(batch_df, earlier=historical_sketch).isEmpty()


def test_short_documents_get_wider_limits(spark):
    def generate_long_words(n_words):
        return " ".join(f"word{i:04d}" for i in range(n_words))

    docs_df = documents(
        spark,
        [
            generate_long_words(10),
            generate_long_words(200),
            *(generate_text(n, 200) for n in range(20)),
        ],
    )
    assert_rows_equal(
        evaluate_quality(docs_df).where("NOT kept").select("doc_id", "failed_rules"),
        [(1, ["word_length"])],
    )


def test_filter_applies_per_row_not_per_id_and_preserves_schema(spark):
    valid_text = generate_text(0, 50)
    docs_df = with_clashing_columns(
        documents(
            spark,
            [valid_text, valid_text, "short", valid_text, None],
            [1, 1, 1, None, None],
        )
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [(1, valid_text), (1, valid_text), (None, valid_text)],
    )
    assert filter_by_quality(docs_df.limit(0)).isEmpty()


def test_plan_splits_text_once_without_python_udfs(spark, sample_dir):
    plan = physical_plan(
        text_measures(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id")
    )
    assert not re.search("Python|Arrow|Pandas", plan)
    assert len(re.findall(r"\+, 0\) AS words", plan)) == plan.count("+, 0)") == 1


def test_quality_report_agrees_with_sample_labels(spark, large_sample_dir):
    labels = column_by_id(large_sample_dir, "labels", "quality")
    texts = column_by_id(large_sample_dir, "documents", "text")
    rows = quality_rule_report(spark, large_sample_dir).collect()
    assert all(
        row[1:7] == reference_metrics(texts[row.doc_id]) for row in rows
    ) and len(rows) == len(texts)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
