"""End-to-end tests that the pipeline output reflects every stage."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, with_clashing_columns
from tierscope.sources.literals import create_local_dataframe

BENCHMARK_ITEM = generate_text(500, 24, line_words=24)


def write_corpus(spark, corpus_dir, rows):
    docs = with_clashing_columns(create_local_dataframe(spark, rows, DOCUMENT_SCHEMA))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return docs


def test_drops_or_rewrites_bad_documents_and_preserves_clean_ones(spark, tmp_path):
    clean = {n: generate_text(n, 200) for n in range(60)} | {
        None: generate_text(60, 200),
        61: generate_text(61, 50_000),
    }
    dropped = {
        100: None,
        101: "",
        102: generate_text(102, 200).replace(" ", "### "),
        103: clean[0],
        104: f"{clean[1]} and a little more",
        105: f"{generate_text(105, 100)} {BENCHMARK_ITEM}",
    }
    # The email address is synthetic test data.
    rewritten = {
        106: (
            f"{generate_text(106, 900)} {BENCHMARK_ITEM}",
            f"{generate_text(106, 900)} .",
        ),
        107: (
            f"{generate_text(107, 200)} ann@example.org",
            f"{generate_text(107, 200)} <EMAIL>",
        ),
    }
    texts = (
        clean | dropped | {doc_id: before for doc_id, (before, _) in rewritten.items()}
    )
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]
    docs = write_corpus(spark, tmp_path, rows + rows[:3])

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = clean | {doc_id: after for doc_id, (_, after) in rewritten.items()}
    assert {row.doc_id: row.text for row in result} == expected
    assert sorted(row.position for row in result) == list(range(len(expected)))
    assert all(row.n_chars == len(row.text) for row in result)
    assert set(docs.columns) <= result[0].asDict().keys()


def test_empty_corpus_returns_empty_mixture(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
