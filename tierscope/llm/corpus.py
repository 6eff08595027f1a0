"""Corpus table readers and document helpers shared across operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    md5,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from tierscope.operators.skew import balanced_join, estimated_bytes

# Each id takes about 64 bytes in an executor's hash table.
_MOST_BROADCAST_IDS = 1_000_000

_ROW_GROUP_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables in ``data_dir``, each stored as a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

        Each row group is read by a single task and text processing is expensive, so the table is
        repartitioned first if it may have fewer row groups than there are cores.
        """
        docs = self._scan("documents")
        cores = self.spark.sparkContext.defaultParallelism
        needs_repartition = (
            estimated_bytes(docs) <= _ROW_GROUP_BYTES and len(docs.inputFiles()) < cores
        )
        return docs.repartition(cores, "doc_id") if needs_repartition else docs

    def pages(self) -> DataFrame:
        """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
        return self._scan("pages")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
        return self._scan("benchmark")

    def labels(self) -> DataFrame:
        """Read the labels for a subset of documents: ``doc_id``, ``quality`` and ``toxic``."""
        return self._scan("labels")

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls to empty strings and invalid UTF-8 bytes to replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of a document's sanitized text."""
    return unhex(md5(sanitize_text()))


def is_held_out(folds: int) -> Column:
    """Flag one in ``folds`` documents as held out, by id hash. Documents with a null id are also held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(True))


def hash_to_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest hashes of ``key``, independent of partitioning."""
    key_hash = hash_to_uniform(key, lit("sample"))
    # Pre-filter so the final task receives on the order of max_rows rows in total, rather than per upstream task.
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    return rows.filter(key_hash < fraction).orderBy(key_hash).limit(max_rows)


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter text rows with a null-safe 'left_semi' or 'left_anti' join on all columns of materialized ``ids``.

    A text is about 100 times the size of its id, so an id table of known size is worth broadcasting well
    above the session's threshold. The texts are shuffled only if the count exceeds ``_MOST_BROADCAST_IDS``.
    """
    if ids.count() > _MOST_BROADCAST_IDS:
        return balanced_join(rows, ids, ids.columns, how, nulls_equal=True)
    return rows.join(
        broadcast(ids), [rows[name].eqNullSafe(ids[name]) for name in ids.columns], how
    )


def pack_documents(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside the given working columns, avoiding column name collisions."""
    return docs.select(struct("*").alias("doc"), *columns)


def unpack_with_text(rows: DataFrame, new_text: Column) -> DataFrame:
    """Unpack rows from ``pack_documents``, updating ``text`` and any ``n_chars`` where ``new_text`` is not null."""
    doc = col("doc").withField("text", coalesce(new_text, "doc.text"))
    doc_schema = rows.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        length = F.length(new_text).cast(doc_schema["n_chars"].dataType)
        doc = doc.withField("n_chars", coalesce(length, "doc.n_chars"))
    return rows.select(doc.alias("doc")).select("doc.*")
