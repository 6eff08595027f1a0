"""Incrementally written tables, stored as one Parquet directory per batch.

A batch becomes visible once its write commits, and rewriting it overwrites it. Writes are therefore
idempotent: a job can stop at any point and replay its last batch without losing or duplicating data.

A run deletes only the superseded batches that it wrote itself. Those from earlier runs get a
``_SUPERSEDED`` marker file instead, so that a retention job can find them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierscope.operators.latest import latest_per_key
from tierscope.sources.literals import create_local_dataframe
from tierscope.storage import files
from tierscope.storage.columnar import write_table
from tierscope.storage.lookups import bucket_by_keys, within

_written_in_this_run: set[str] = set()


class BatchLog:
    """An append-only table of numbered batches with the given DDL schema."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def batch_ids(self, before: float = math.inf) -> list[int]:
        """Return the committed batch IDs below ``before``, in ascending order."""
        markers = files.glob(
            self._spark, f"{files.escape_glob(self._folder)}/batch-*/_SUCCESS"
        )
        committed_ids = (
            int(marker.split("/")[-2].removeprefix("batch-")) for marker in markers
        )
        return sorted(batch_id for batch_id in committed_ids if batch_id < before)

    def next_id(self) -> int:
        """Return the ID following the last committed batch."""
        return max(self.batch_ids(), default=-1) + 1

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write one batch and read it back."""
        write_table(rows, self._path(batch_id))
        _written_in_this_run.add(self._path(batch_id))
        return self.read([batch_id])

    def write_snapshot(self, batch_id: int, rows: DataFrame) -> None:
        """Write a snapshot that supersedes all earlier batches, retaining the previous one in case of a replay."""
        self.write(batch_id, rows)
        self.retire(self.batch_ids(before=batch_id)[:-1])

    def retire(self, batch_ids: Sequence[int]) -> None:
        """Delete obsolete batches written by this run, and mark those from earlier runs as superseded."""
        for path in map(self._path, batch_ids):
            file_system, folder = files.resolve_hadoop_path(self._spark, path)
            if path in _written_in_this_run:
                file_system.delete(folder, True)
                _written_in_this_run.remove(path)
            else:
                file_system.createNewFile(folder.suffix("/_SUPERSEDED"))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not batch_ids:
            return create_local_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *map(self._path, batch_ids)
        )

    def last(
        self, before: float = math.inf, opening: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest committed batch below ``before``, for logs whose batches are full snapshots.

        If there is none, return the initial state ``opening`` if given, otherwise an empty DataFrame.
        """
        batch_ids = self.batch_ids(before)[-1:]
        return self.read(batch_ids) if batch_ids or opening is None else opening

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/batch-{batch_id:08d}"


class KeyedTable:
    """A merge-on-read table with one current row per key, where upsert cost scales with the batch size.

    Each batch is appended, and readers take the latest version of each key, ordered by the ``version``
    columns, if any, and then by batch ID. Every ``fold_every`` batches the versions are compacted into
    a snapshot, so a reader never opens more batches than that. Data older than the last two snapshots
    is then deleted or marked as superseded.

    Args:
        lookup_by: Columns to bucket the stored rows by, using ``bucket_by_keys``.
        keep_first: Always retain batch 0, for callers that use it as a baseline.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        fold_every: int = 16,
        lookup_by: Sequence[str] = (),
        keep_first: bool = False,
    ) -> None:
        stored_schema = f"{schema}, batch_id bigint" + (
            ", bucket int" if lookup_by else ""
        )
        self._upserts = BatchLog(spark, f"{folder}/upserts", stored_schema)
        self._snapshots = BatchLog(spark, f"{folder}/snapshots", stored_schema)
        self._lookup_by = lookup_by
        self._keep_first = keep_first
        self._keys = keys
        self._version = (*version, "batch_id")
        self._fold_every = fold_every

    def next_id(self) -> int:
        """Return the ID following the last committed batch."""
        return max(self._upserts.next_id(), self._snapshots.next_id())

    def upsert(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Upsert a batch and read it back. The batch must have at most one row per key."""
        batch_df = rows.withColumn("batch_id", lit(batch_id).cast("bigint"))
        stored_df = self._upserts.write(batch_id, self._laid_out(batch_df))
        snapshot_ids, upserts = self._parts(before=batch_id)
        if len(upserts) + 1 >= self._fold_every:
            compacted_df = self._latest(self._union(snapshot_ids, [*upserts, batch_id]))
            self._snapshots.write_snapshot(batch_id, self._laid_out(compacted_df))
            obsolete_ids = self._upserts.batch_ids(
                before=max(snapshot_ids, default=-1) + 1
            )
            self._upserts.retire(obsolete_ids[1:] if self._keep_first else obsolete_ids)
        return stored_df.drop("batch_id", "bucket")

    def versions(
        self, before: float = math.inf, bucket_filter: Column | None = None
    ) -> DataFrame:
        """Read row versions, optionally filtered by bucket. Callers must filter out superseded versions."""
        stored_df = self._union(*self._parts(before))
        return within(
            stored_df, lit(True) if bucket_filter is None else bucket_filter
        ).drop("batch_id")

    def read(self, since: int = 0) -> DataFrame:
        """Read the current row of each key, keeping only rows written in batch ``since`` or later."""
        snapshot_ids, upserts = self._parts(math.inf)
        versions_df = self._union(snapshot_ids, upserts).drop("bucket")
        current_df = (
            self._latest(versions_df)
            if len(snapshot_ids + upserts) > 1
            else versions_df
        )
        return current_df.filter(col("batch_id") >= since).drop("batch_id")

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return bucket_by_keys(rows, self._lookup_by) if self._lookup_by else rows

    def _parts(self, before: float) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of the upsert batches after it."""
        snapshot_ids = self._snapshots.batch_ids(before)[-1:]
        last_compacted_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._upserts.batch_ids(before)
            if batch_id > last_compacted_id
        ]

    def _union(self, snapshot_ids: list[int], upserts: list[int]) -> DataFrame:
        upserts_df = self._upserts.read(upserts)
        return (
            upserts_df.unionByName(self._snapshots.read(snapshot_ids))
            if snapshot_ids
            else upserts_df
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self._keys, self._version)
