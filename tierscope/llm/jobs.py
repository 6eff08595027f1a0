"""Jobs that run each operator with production settings on its full input table in a corpus directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from tierscope.llm.corpus import Corpus, is_held_out
from tierscope.llm.decontamination import find_benchmark_passages, is_contaminated
from tierscope.llm.jaccard_join import SimilarityConfig, similarity_join
from tierscope.llm.language_model import score_texts, train_language_model
from tierscope.llm.mixing import mix_tempered
from tierscope.llm.pii import find_personal_data, train_detector
from tierscope.llm.pii_examples import generate_synthetic_examples
from tierscope.llm.quality_classifier import score_quality, train_line_model
from tierscope.llm.quality_rules import evaluate_quality
from tierscope.llm.token_counts import count_tokens
from tierscope.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlListEntry,
    classify_urls,
    mine_rules,
    generate_seed_labels,
)
from tierscope.llm.warc import read_records, write_archive
from tierscope.storage.workspace import resolve_output_path

CURATED_URL_RULES = (
    UrlListEntry(ALLOW, "com"),
    UrlListEntry(BLOCK, "example.com", "/en/"),
    UrlListEntry(ALLOW, "www.example.com", "/en/"),
    UrlListEntry(BLOCK, "net", "/es/"),
    UrlListEntry(BLOCK, "net", "/fr/"),
)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document.

    ``spans`` lists every match as ``kind:start:end``. The four counts and ``base_sha256`` cover only
    strict-format spans, so they stay comparable when the detector is retrained.
    """
    docs = Corpus(spark, data_dir).documents()
    strict_spans = F.filter("spans", lambda span: span["strict"])

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(
        docs, train_detector(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *map(count_strict_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, its matched items, and whether it is contaminated."""
    corpus = Corpus(spark, data_dir)
    return find_benchmark_passages(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens.

    The tokenizer defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts = count_tokens(Corpus(spark, data_dir).documents(), tokenizer_file)
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_splices", "n_widenings"
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it is kept, and which rules it fails."""
    results = evaluate_quality(Corpus(spark, data_dir).documents())
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", failed_rules
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% Jaccard threshold on four-word shingles."""
    return similarity_join(
        Corpus(spark, data_dir).documents(),
        SimilarityConfig(shingle_words=4, percent=85),
    ).classes


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive and return the record metadata read back through its index."""
    archive_dir = resolve_output_path(spark, output_dir, "archive")
    index = write_archive(Corpus(spark, data_dir).pages(), archive_dir)
    return read_records(index, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 90% of the documents and return the log10 probability of every document."""
    docs = Corpus(spark, data_dir).documents()
    held_out = is_held_out(10)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def mixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that downweights large sources, and whether it is included."""
    return mix_tempered(Corpus(spark, data_dir).documents().select("doc_id", "source"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the curated list, falling back to rules mined from the crawl's seed labels."""
    pages = Corpus(spark, data_dir).pages()
    verdicts = classify_urls(
        pages,
        CURATED_URL_RULES,
        mine_rules(generate_seed_labels(pages, CURATED_URL_RULES)),
    )
    return verdicts.withColumn("mined_rule", array_join("mined_rule", " "))


def quality_scores(
    spark: SparkSession, data_dir: str, least_score: float = 0.3
) -> DataFrame:
    """Score document quality with a model trained on 80% of the labels, and flag scores of at least ``least_score``."""
    corpus = Corpus(spark, data_dir)
    held_out = is_held_out(5)
    docs = corpus.documents()
    model = train_line_model(docs, corpus.labels().filter(~held_out))
    predicted = (col("score") >= least_score).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
