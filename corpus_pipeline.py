"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full
output of the previous stage. All stages except the last preserve their input columns, including any extra
ones. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierscope.llm.corpus import Corpus
from tierscope.llm.decontamination import decontaminate
from tierscope.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tierscope.llm.mixing import mix_tempered
from tierscope.llm.pii import redact_personal_data, train_detector
from tierscope.llm.pii_examples import generate_synthetic_examples
from tierscope.llm.quality_rules import filter_by_quality
from tierscope.storage.workspace import materialize, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return filter_by_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity on five-word shingles and keep one row per cluster.

    The document with the smallest ID is kept. Rows with no words or a null ID never match and are also kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages, and strip the passages from the rest.

    Rows without a match are unchanged, including null texts and duplicates.
    """
    return decontaminate(docs, Corpus(spark, sf_dir).benchmark())


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``. No rows are dropped, and null texts remain null."""
    return redact_personal_data(docs, train_detector(generate_synthetic_examples(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources with tempered weights and return the selected documents with their ``position``.

    Null is treated as a separate source. Schedule columns overwrite input columns with the same name.
    """
    return mix_tempered(docs).filter("in_mixture").drop("in_mixture")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as a shared Parquet table."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), name, outlives_scope=True)
    return docs
