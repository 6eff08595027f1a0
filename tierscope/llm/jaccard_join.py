"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

If two sets meet the similarity threshold, their prefixes (first few shingles) overlap under *any* global
ordering of the shingles. The join runs its cheapest stages first, and no stage introduces false negatives.

1. Deduplicate identical texts, using the smallest id as the representative.
2. Prune texts with enough corpus-unique shingles to fill a prefix. Counting only a fixed hash range
   across the corpus is sufficient to prove this for most texts.
3. Count all shingles of the remaining texts. Every ordering sorts rare shingles first to keep boilerplate
   out of the prefixes, but each permutes shingles of similar frequency differently.
4. Bucket texts by their prefix shingles under the first ordering. A pair is a candidate only if its
   prefixes also overlap under every other ordering. Verify candidates against their full sets.

A bucket may hold millions of near-duplicates, so the join avoids comparing all pairs. Initially only the most
central member probes the others. Members already in the same connected component need no comparison, and the
rest probe in growing batches until no bucket spans two components. Skewed buckets are split across tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tierscope.llm.arrow_texts import (
    expand_ranges,
    extended,
    to_list_array,
    lengths_to_offsets,
    map_text_batches,
    lengths_to_parent_indices,
    split_words,
    to_struct_array,
)
from tierscope.llm.components import find_component_roots
from tierscope.llm.corpus import (
    filter_by_ids,
    pack_documents,
    text_digest,
    hash_to_uniform,
)
from tierscope.operators.pairs import pair_join
from tierscope.operators.skew import balanced_join
from tierscope.session import shuffle_cleanup_scope
from tierscope.storage.workspace import materialize, scratch_scope

# Size of the prefilter's hash range, as a multiple of the fraction of shingles in a prefix.
_SCREENING_PREFIX_FACTOR = 1.75

_PROBE_GROWTH = 16
_DOC_KEY_COLUMNS = ["doc_id", "digest"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Two texts are linked if the Jaccard similarity of their shingle sets is at least ``percent``.

    Words are split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words``
    consecutive words, or all the words of a shorter text, and is compared by its 64-bit hash. The number
    of global orderings, ``orders``, affects how many pairs are verified but never the result.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or self.orders < 2:
            raise ValueError(
                "a similarity needs shingles of a word or more, 1 to 100 percent and two orders or more"
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with another to be linked."""
        return ceil(size * self.percent / 100)


Linker = Callable[[DataFrame, SimilarityConfig], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class JoinResult:
    """Result of ``similarity_join``.

    Attributes:
        classes: One row per ``doc_id`` with its ``n_shingles``, ``component_id`` (the smallest id in its
            connected component) and ``original_id`` (the smallest id with identical text).
        links: Pairs of original ids, ``doc_id`` and ``partner_id``, with their ``jaccard`` similarity. These
            edges span every component.
    """

    classes: DataFrame
    links: DataFrame


def similarity_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    all_links: bool = False,
) -> JoinResult:
    """Cluster documents into connected components of similar texts.

    The threshold is inclusive. Null texts and texts without words have no shingles and are never linked,
    even to each other. Rows with the same id count as one document; if their texts differ, the one with
    the greatest digest is used. Rows with a null id cannot be identified and are excluded.

    Args:
        all_links: Also find links between texts that are already transitively connected, and add ``n_links``,
            each document's link count including exact duplicates. The components are the same either way,
            but the number of links grows quadratically with the size of a near-duplicate group.
    """
    components, links = _run_similarity_join(
        docs, similarity, _find_all_links if all_links else _find_connected_components
    )
    components = components.drop("digest", "is_repeated")
    return JoinResult(
        _with_link_counts(components, links) if all_links else components, links
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``similarity_join`` component.

    Texts without words are all kept, and duplicate rows are kept once. Rows with a null id pass through.
    """
    is_representative = col("doc_id") == col("component_id")
    components, _ = _run_similarity_join(docs, similarity, _find_connected_components)
    duplicates = materialize(
        components.filter(~is_representative | col("is_repeated")), "exceptions"
    )
    packed_docs = pack_documents(docs, "doc_id", text_digest().alias("digest"))
    unique_docs = filter_by_ids(packed_docs, duplicates.select("doc_id"), "left_anti")
    deduplicated_docs = filter_by_ids(
        packed_docs,
        duplicates.filter(is_representative).select(*_DOC_KEY_COLUMNS),
        "left_semi",
    ).dropDuplicates(_DOC_KEY_COLUMNS)
    return unique_docs.unionByName(deduplicated_docs).select("doc.*")


def _run_similarity_join(
    docs: DataFrame, similarity: SimilarityConfig, linker: Linker
) -> tuple[DataFrame, DataFrame]:
    texts = docs.filter(isnotnull("doc_id")).select(
        "doc_id", "text", text_digest().alias("digest")
    )
    with shuffle_cleanup_scope(docs.sparkSession), scratch_scope():
        members, originals, candidates = _prefilter_documents(texts, similarity)
        roots, links = linker(
            _build_ordered_sets(texts, candidates, similarity), similarity
        )
        roots_by_digest = originals.select("digest", col("doc_id").alias("node")).join(
            roots, "node", "left"
        )
        components = balanced_join(
            members, materialize(roots_by_digest, "text-classes"), "digest"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("root", "node", "doc_id").alias("component_id"),
            coalesce("node", "doc_id").alias("original_id"),
            "digest",
            "is_repeated",
        )
        return materialize(components, "classes", outlives_scope=True), materialize(
            links, "links", outlives_scope=True
        )


def _with_link_counts(components: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, counting a document's exact duplicates plus all copies of the texts linked to it."""
    copy_counts = materialize(
        components.groupBy("original_id").agg(count("*").alias("copies")), "copies"
    )
    edges = links.select("doc_id", "partner_id")
    symmetric_edges = edges.union(edges.select("partner_id", "doc_id"))
    partner_counts = balanced_join(
        symmetric_edges, copy_counts.toDF("partner_id", "copies"), "partner_id"
    ).select("doc_id", "copies")
    duplicate_counts = copy_counts.withColumn("copies", col("copies") - 1)
    link_counts = (
        duplicate_counts.union(partner_counts)
        .groupBy("original_id")
        .agg(F.sum("copies").alias("n_links"))
    )
    with_counts = balanced_join(
        components, materialize(link_counts, "link-counts"), "original_id"
    )
    return with_counts.select(*components.columns, "n_links")


def _prefilter_documents(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents, the originals (smallest id per text with words), and the originals that may link."""
    materialize_output = partial(materialize, outlives_scope=True)
    shingles = _shingle_sets(
        similarity, share=_SCREENING_PREFIX_FACTOR * (101 - similarity.percent) / 100
    )
    with scratch_scope():
        profiles = texts.select("doc_id", "digest", shingles.alias("set")).select(
            "doc_id", "digest", "set.*"
        )
        profiles = materialize(profiles, "profiles")
        members = profiles.groupBy("doc_id").agg(
            F.max(struct("digest", "size")).alias("text"),
            (count("*") > 1).alias("is_repeated"),
        )
        members = materialize_output(
            members.select("doc_id", "text.*", "is_repeated"), "members"
        )
        originals = (
            members.filter(col("size") > 0)
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        originals = materialize_output(originals, "originals")
        unshared_counts = (
            profiles.join(originals, _DOC_KEY_COLUMNS, "left_semi")
            .select("doc_id", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(count("*").alias("texts"), F.min("doc_id").alias("doc_id"))
            .filter(col("texts") == 1)
            .groupBy("doc_id")
            .agg(count("*").alias("unshared"))
        )
        is_candidate = col("size") - coalesce(
            "unshared", lit(0)
        ) >= similarity.least_overlap(col("size"))
        candidates = originals.join(unshared_counts, "doc_id", "left").filter(
            is_candidate
        )
        return (
            members,
            originals,
            materialize_output(candidates.select(*_DOC_KEY_COLUMNS), "suspects"),
        )


def _build_ordered_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate ``node`` with its set ``size`` and the ``shingles`` it shares with other candidates.

    ``buckets`` is its prefix under the first ordering, and ``prefixes`` holds those under the other orderings.
    Unshared shingles sort first in every ordering, so they shorten the prefixes but need not be stored.
    """
    with scratch_scope():
        sets = filter_by_ids(texts, candidates, "left_semi").dropDuplicates(
            _DOC_KEY_COLUMNS
        )
        sets = sets.select(
            col("doc_id").alias("node"), _shingle_sets(similarity).alias("set")
        )
        sets = materialize(sets.select("node", "set.*"), "sets")
        elements = sets.select("node", "size", explode("shingles").alias("shingle"))
        frequencies = materialize(
            elements.groupBy("shingle").count().filter(col("count") > 1), "frequencies"
        )
        prefix_length = (
            F.size("counted") - similarity.least_overlap(col("size")) + 1
        ).cast("int")
        prefixes = [
            F.slice(_sort_by_frequency(col("counted"), ordering), 1, prefix_length)
            for ordering in range(similarity.orders)
        ]
        ordered_sets = (
            elements.join(frequencies, "shingle")
            .groupBy("node", "size")
            .agg(collect_list(struct("count", "shingle")).alias("counted"))
            .filter(prefix_length > 0)
            .select(
                "node",
                "size",
                F.size("counted").alias("n_shared"),
                col("counted.shingle").alias("shingles"),
                prefixes[0].alias("buckets"),
                array(*prefixes[1:]).alias("prefixes"),
            )
        )
        return materialize(ordered_sets, "ordered-sets", outlives_scope=True)


def _sort_by_frequency(shingle_counts: Column, ordering: int) -> Column:
    """Sort shingles rarest first: by exact count for ordering 0, otherwise by log-scale bin. Break ties by hash."""

    def sort_key(element: Column) -> Column:
        frequency_key = (
            element["count"] if ordering == 0 else floor(log2(element["count"]) / 2)
        )
        tiebreaker = xxhash64(element["shingle"], lit(ordering))
        return struct(
            frequency_key.alias("rarity"),
            tiebreaker.alias("lot"),
            element["shingle"].alias("shingle"),
        )

    return sort_array(transform(shingle_counts, sort_key))["shingle"]


def _find_all_links(
    sets: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the same roots as ``_find_connected_components`` plus every link, probing all entries in one pass."""
    entries = _build_prefix_index(sets, similarity).withColumn("probes", lit(True))
    links = materialize(
        _verified(_generate_candidate_pairs(entries, sets), sets, similarity),
        "all-links",
    )
    return find_component_roots(links.drop("jaccard")), links


def _find_connected_components(
    sets: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the ``root`` of every ``node`` connected to a smaller one, and the links that span the components.

    Once the remaining pair count is at most the initial entry count, a final pass processes all of them.
    """
    roots = sets.select("node", col("node").alias("root")).limit(0)
    links = roots.toDF("doc_id", "partner_id").withColumn("jaccard", lit(1.0))
    entries = _build_prefix_index(sets, similarity)
    probe_quota, pair_budget = 0, None
    while True:
        buckets = materialize(_find_active_buckets(entries), "buckets")
        n_pairs, n_members, max_minority_members = buckets.agg(
            F.sum(col("outsiders").cast("double") * col("members")),
            F.sum("members"),
            F.max("outsiders"),
        ).first()
        if not n_members:
            return roots, links
        if pair_budget is None:
            pair_budget = n_members
        elif n_pairs <= pair_budget:
            probe_quota = max_minority_members
        entries = materialize(_assign_probes(entries, buckets, probe_quota), "entries")
        new_links = materialize(
            _verified(_generate_candidate_pairs(entries, sets), sets, similarity),
            "new-links",
        )
        if not new_links.isEmpty():
            roots = find_component_roots(roots.union(new_links.drop("jaccard")))
            links = links.union(new_links)
        if probe_quota >= max_minority_members:
            return roots, links
        # Probe entries have been checked against the rest of their bucket and can be dropped.
        entries = (
            entries.filter(~col("probes"))
            .drop("probes", "root")
            .join(roots, "node", "left")
        )
        entries = entries.withColumn("root", coalesce("root", "node"))
        probe_quota = _PROBE_GROWTH * max(probe_quota, 1)


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index with one row per set and first-prefix shingle. Each set starts as its own ``root``.

    ``largest_partner`` is the positional filter's size bound: if this is the first shingle two sets share, only
    later shingles can add to their overlap. ``remoteness`` is lower for sets with fewer unshared shingles.
    """
    n_remaining = (col("n_shared") - col("place")).cast("bigint")
    max_partner_size = floor(
        n_remaining * (100 + similarity.percent) / similarity.percent
    ) - col("size")
    center_distance = col("size") - col("n_shared") + hash_to_uniform("node")
    return (
        sets.select(
            "node", "size", "n_shared", posexplode("buckets").alias("place", "bucket")
        )
        .select(
            "bucket",
            "node",
            "size",
            max_partner_size.alias("largest_partner"),
            center_distance.alias("remoteness"),
        )
        .withColumn("root", col("node"))
    )


def _find_active_buckets(entries: DataFrame) -> DataFrame:
    """Return buckets that may still link two components. ``outsiders`` counts members outside the largest one."""
    aggregations = {"size": F.min, "largest_partner": F.max, "remoteness": F.min}
    component_stats = entries.groupBy("bucket", "root").agg(
        count("*").alias("of_class"),
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("of_class").alias("members"),
        (F.sum("of_class") - F.max("of_class")).alias("outsiders"),
        max_by("root", "of_class").alias("main_root"),
        *(agg_fn(name).alias(f"best_{name}") for name, agg_fn in aggregations.items()),
    )
    return bucket_stats.filter(
        (col("outsiders") > 0) & (col("best_size") <= col("best_largest_partner"))
    )


def _assign_probes(
    entries: DataFrame, buckets: DataFrame, probe_quota: int
) -> DataFrame:
    """Keep the entries that may still match and flag each bucket's probes.

    The probes are the most central entry and about ``probe_quota`` entries outside the largest component.
    """
    within_size_bounds = (col("best_size") <= col("largest_partner")) & (
        col("size") <= col("best_largest_partner")
    )
    is_center = col("remoteness") == col("best_remoteness")
    is_sampled = (col("root") != col("main_root")) & (
        hash_to_uniform("node") * col("outsiders") < probe_quota
    )
    return (
        entries.join(buckets, "bucket")
        .filter(within_size_bounds)
        .select(*entries.columns, (is_center | is_sampled).alias("probes"))
    )


def _generate_candidate_pairs(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Return cross-component (``prober``, ``partner``) pairs whose prefixes overlap under every ordering."""
    entry = struct("node", "root", "size", "largest_partner")
    prober = col("prober")
    partner = col("partner")
    members = entries.select(
        "bucket", entry.alias("partner"), col("probes").alias("both_probe")
    )
    pairs = (
        pair_join(
            members,
            entries.filter("probes").select("bucket", entry.alias("prober")),
            "bucket",
        )
        .filter(prober["root"] != partner["root"])
        .filter(
            (prober["size"] <= partner["largest_partner"])
            & (partner["size"] <= prober["largest_partner"])
        )
        .filter(~col("both_probe") | (prober["node"] < partner["node"]))
        .select(prober["node"].alias("prober"), partner["node"].alias("partner"))
        .distinct()
    )
    prefix_overlaps = zip_with(
        "of_prober", "of_partner", lambda left, right: arrays_overlap(left, right)
    )
    return (
        _attach_pair_values(pairs, sets, "prefixes")
        .filter(array_min(prefix_overlaps))
        .select("prober", "partner")
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    intersection_size = F.size(
        array_intersect("of_prober.shingles", "of_partner.shingles")
    ).cast("bigint")
    union_size = col("of_prober.size") + col("of_partner.size") - col("common")
    # Wrap the intersection in a generator so Spark does not inline it into the filter and evaluate it again.
    return (
        _attach_pair_values(pairs, sets, struct("size", "shingles"))
        .withColumn("common", explode(array(intersection_size)))
        .filter(100 * col("common") >= similarity.percent * union_size)
        .select("prober", "partner", col("common") / union_size)
        .toDF("doc_id", "partner_id", "jaccard")
    )


def _attach_pair_values(
    pairs: DataFrame, sets: DataFrame, value: Column | str
) -> DataFrame:
    """Add ``value`` as ``of_prober`` and ``of_partner``. Both joins read plain shuffles so Spark can split skewed keys."""
    for side in ("partner", "prober"):
        pairs = pairs.join(sets.select("node", value).toDF(side, f"of_{side}"), side)
    return pairs


def _shingle_sets(similarity: SimilarityConfig, share: float = 1.0) -> Column:
    """Return each text's full set ``size`` and its ``shingles`` in the lowest ``share`` of the hash range."""
    shingle_fn = partial(
        _shingle_slice, similarity.shingle_words, min(int(share * 2**64), 2**64 - 1)
    )
    return map_text_batches(
        lambda: shingle_fn, "struct<size: bigint, shingles: array<bigint>>"
    )


def _shingle_slice(shingle_words: int, highest_hash: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    word_hashes = words.hashes()
    n_words = words.counts()
    n_windows = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    window_starts = expand_ranges(words.bounds[:-1], n_windows)
    text_indices = lengths_to_parent_indices(n_windows)
    hashes = word_hashes[window_starts]
    text_lengths = n_words[text_indices]
    for step in range(1, shingle_words):
        hashes = np.where(
            step < text_lengths,
            extended(hashes, word_hashes.take(window_starts + step, mode="clip")),
            hashes,
        )
    offsets = lengths_to_offsets(n_windows)
    for start, end in zip(offsets[:-1], offsets[1:]):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = (hashes[1:] != hashes[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    is_selected = is_first_occurrence & (hashes <= highest_hash)
    return to_struct_array(
        size=np.bincount(text_indices[is_first_occurrence], minlength=len(texts)),
        shingles=to_list_array(
            hashes[is_selected].view(np.int64), text_indices[is_selected], len(texts)
        ),
    )
