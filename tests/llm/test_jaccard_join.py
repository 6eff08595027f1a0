"""Tests for the similarity join and connected components, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from functools import partial
from itertools import combinations, pairwise
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    column_by_id,
    documents,
    generate_text,
    sliding_windows,
    with_clashing_columns,
    split_on_whitespace,
)
from tests.support import assert_rows_equal
from tierscope.llm import jaccard_join
from tierscope.llm.components import find_component_roots
from tierscope.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similarity_join,
)
from tierscope.llm.jobs import near_duplicate_classes
from tierscope.operators.pairs import pair_join
from tierscope.sources.literals import create_local_dataframe


def get_shingles(text, similarity):
    words = split_on_whitespace(ascii_lower(text))
    return (
        set(sliding_windows(words, min(similarity.shingle_words, len(words))))
        if words
        else set()
    )


def brute_force_classes(texts, similarity):
    shingles = {
        doc_id: get_shingles(text, similarity) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap
            and right not in components[left]
            and 100 * overlap
            >= similarity.percent * len(shingles[left] | shingles[right])
        ):
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in texts
    ]


def similarity_classes(docs, similarity=SimilarityConfig()):
    return similarity_join(docs, similarity).classes.drop("original_id")


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85), SimilarityConfig(1, 60, orders=2)], ids=str
)
def test_classes_match_brute_force(spark, similarity):
    rng = Random(2)
    boilerplate = generate_text(99, 40)
    texts = [
        apply_random_edits(
            generate_text(n % 5, 30 + 25 * (n % 5)), rng, rng.randrange(6)
        )
        for n in range(250)
    ]
    texts += [
        f"{boilerplate} {generate_text(100 + n, rng.randrange(1, 20))}"
        for n in range(60)
    ]
    texts += [
        " ".join(rng.choices("abcdefghijklmnop", k=rng.randrange(1, 9)))
        for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        texts[0].upper(),
        long_text := generate_text(7, 40_000),
        apply_random_edits(long_text, rng, 30),
    ]
    rng.shuffle(texts)
    result = similarity_classes(
        with_clashing_columns(documents(spark, texts)), similarity
    )
    assert_rows_equal(result, brute_force_classes(dict(enumerate(texts)), similarity))


def test_threshold_is_inclusive_and_classes_are_transitive(spark):
    texts = [" ".join(map(str, range(n_words))) for n_words in (125, 100, 80, 63, 80)]
    result = similarity_join(documents(spark, texts), SimilarityConfig(1, 80))
    assert_rows_equal(
        result.classes,
        [(0, 125, 0, 0), (1, 100, 0, 1), (2, 80, 0, 2), (3, 63, 3, 3), (4, 80, 0, 2)],
    )
    assert_rows_equal(
        [(*sorted(link[:2]), link.jaccard) for link in result.links.collect()],
        [(0, 1, 0.8), (1, 2, 0.8)],
    )


def test_all_links_match_brute_force_when_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(
        jaccard_join, "pair_join", partial(pair_join, pairs_per_piece=20)
    )
    rng = Random(5)
    similarity = SimilarityConfig(3, 75)
    texts = [
        apply_random_edits(generate_text(n % 3, 60), rng, rng.randrange(5))
        for n in range(120)
    ] + [None, None, "", generate_text(9, 60)]
    shingles = [get_shingles(text, similarity) for text in texts]
    pairs = [
        (left, right)
        for left, right in combinations(range(len(texts)), 2)
        if shingles[left] & shingles[right]
    ]
    scored_pairs = [
        (
            left,
            right,
            len(shingles[left] & shingles[right])
            / len(shingles[left] | shingles[right]),
        )
        for left, right in pairs
    ]
    links = [link for link in scored_pairs if link[2] >= 0.75]
    n_links = Counter(doc_id for link in links for doc_id in link[:2])

    result = similarity_join(documents(spark, texts), similarity, all_links=True)
    expected = [
        (*row, n_links[row[0]])
        for row in brute_force_classes(dict(enumerate(texts)), similarity)
    ]
    assert_rows_equal(result.classes.drop("original_id"), expected)
    links_between_originals = [
        link
        for link in links
        if all(texts.index(texts[doc_id]) == doc_id for doc_id in link[:2])
    ]
    assert_rows_equal(
        [(*sorted(link[:2]), link.jaccard) for link in result.links.collect()],
        links_between_originals,
    )


def test_large_near_duplicate_cluster_needs_few_verifications_per_document(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    rng = Random(3)
    texts = [apply_random_edits(generate_text(0, 200), rng, 2) for _ in range(1500)]
    assert_rows_equal(
        similarity_classes(documents(spark, texts)).select("component_id").distinct(),
        [(0,)],
    )
    assert sum(pair_counts) < 5 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    text = generate_text(0, 100)
    unrelated_text = generate_text(1, 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (7, None),
        (8, None),
        (9, unrelated_text),
    ]
    docs = with_clashing_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(deduplicated.select("doc_id", "text"), rows[2:])


def test_duplicate_id_counts_as_one_document_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, ["one text", "another text"], [1, 1])
    assert_rows_equal(similarity_classes(docs), [(1, 1, 1)])
    assert similarity_classes(docs.limit(0)).isEmpty()


def test_finds_component_roots_of_long_paths(spark):
    nodes = Random(4).sample(range(300), 300)
    paths = [nodes[:200], nodes[200:]]
    links = [(9, 9), *(link for path in paths for link in pairwise(path))] * 2
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    assert_rows_equal(
        find_component_roots(
            create_local_dataframe(spark, links, "one bigint, other bigint")
        ),
        expected,
    )


def test_classes_match_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_classes(
        column_by_id(sample_dir, "documents", "text"), SimilarityConfig(4, 85)
    )
    assert_rows_equal(
        near_duplicate_classes(spark, sample_dir).drop("original_id"), expected
    )
