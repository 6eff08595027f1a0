"""Merge change feeds into persisted customer and product tables, avoiding a full reload.

The jobs write their tables under ``output_dir``, which defaults to a new shared folder. The first run writes
a full snapshot. Later runs write only their changes and merge them on read, until a run sets ``compact``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tierscope.changes.feeds import (
    CHANGE_ORDER,
    LOCATION_FEED,
    PRODUCT_FEED,
    ChangeFeed,
    is_applicable_update,
    arrival_batches,
)
from tierscope.operators.skew import balanced_join
from tierscope.operators.tiers import is_flagged
from tierscope.sources.schemas import CHANGE_TYPES, to_ddl
from tierscope.sources.tables import Tables
from tierscope.storage.batches import BatchLog, KeyedTable
from tierscope.storage.workspace import materialize, resolve_output_path, scratch_scope


class MergedTable:
    """A merge-on-read table: an initial snapshot plus all update batches applied so far.

    Each batch stores only the latest change per affected key, so its cost is independent of the
    table size. Deletes are retained as tombstones to detect stale, late-arriving upserts.
    ``compact`` rewrites the table with all changes applied, so subsequent reads are a plain scan.

    Args:
        keep: Optional filter condition that rows must satisfy to be included in the table.
    """

    def __init__(
        self,
        opening: DataFrame,
        feed: ChangeFeed,
        folder: str,
        keep: Column | None = None,
    ) -> None:
        spark = opening.sparkSession
        update_schema = to_ddl(CHANGE_TYPES | feed.types)
        self._opening = opening
        self._feed = feed
        self._keep = lit(True) if keep is None else keep
        self._changes = KeyedTable(
            spark, f"{folder}/changes", update_schema, feed.keys, CHANGE_ORDER
        )
        self._ignored = KeyedTable(
            spark, f"{folder}/quarantine", update_schema, ["update_id"]
        )
        # A snapshot's ID is the number of batches it includes.
        self._compacted = BatchLog(spark, f"{folder}/merged", to_ddl(feed.types))

    def apply(self, updates: DataFrame) -> None:
        """Apply one batch. Changes are written last, so an interrupted batch remains uncommitted."""
        batch_id = self._changes.next_id()
        self._ignored.upsert(
            batch_id, updates.filter(~is_applicable_update()).distinct()
        )
        self._changes.upsert(batch_id, self._feed.latest_changes(updates))

    def catch_up(self, updates: DataFrame, batches: int = 3) -> None:
        """Apply pending updates in arrival order. Nothing is stored if there are none."""
        if self._changes.next_id():
            updates = materialize(self._pending(updates), "pending-updates")
        for batch in arrival_batches(updates, batches):
            self.apply(batch)

    def is_stored(self) -> bool:
        """Return whether a compacted snapshot exists, in which case the initial rows are no longer needed."""
        return bool(self._compacted.batch_ids())

    def compact(self) -> None:
        """Write a snapshot of the merged rows and expire older snapshots, unless already compacted."""
        if not self._is_compact():
            self._compacted.write_snapshot(self._changes.next_id(), self.rows())

    def rows(self) -> DataFrame:
        """Return the current rows, reflecting all applied batches."""
        snapshot = self._compacted.last(opening=self._opening)
        if self._is_compact():
            return snapshot
        changes = self._changes.read(since=max(self._compacted.batch_ids(), default=0))
        return self._feed.replace_rows(snapshot, changes).filter(self._keep)

    def ignored_updates(self) -> DataFrame:
        """Return the deduplicated updates quarantined for an unknown change type or a missing customer."""
        return self._ignored.read()

    def _pending(self, updates: DataFrame) -> DataFrame:
        """Return updates newer than any stored change for their key, plus invalid ones not yet quarantined."""
        update_order = struct(*CHANGE_ORDER)
        stored_order = col("stored_order")
        latest = self._changes.read().select(
            *self._feed.keys, update_order.alias("stored_order")
        )
        joined = balanced_join(
            updates.filter(is_applicable_update()),
            latest,
            self._feed.keys,
            nulls_equal=True,
        )
        # Ignore rows quarantined by an uncommitted batch, since that batch will be rewritten.
        quarantined = self._ignored.versions(before=self._changes.next_id())
        new_invalid = balanced_join(
            updates.filter(~is_applicable_update()),
            quarantined,
            "update_id",
            "left_anti",
        )
        return (
            joined.filter(stored_order.isNull() | (update_order > stored_order))
            .drop("stored_order")
            .unionByName(new_invalid)
        )

    def _is_compact(self) -> bool:
        return self._changes.next_id() in self._compacted.batch_ids()


def merge_location_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Merge new customers, moves and closures, and return the flagged customers."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_path(spark, output_dir, "merged_customers")
    merged = MergedTable(tables.locations(), LOCATION_FEED, folder, keep=is_flagged())
    return _apply_pending_updates(merged, tables.location_updates(), compact).drop(
        "customer_flag"
    )


def merge_product_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Merge new, changed and withdrawn offers, and return the resulting products."""
    tables = Tables(spark, data_dir)
    merged = MergedTable(
        tables.products(),
        PRODUCT_FEED,
        resolve_output_path(spark, output_dir, "merged_products"),
    )
    return _apply_pending_updates(merged, tables.product_updates(), compact)


def _apply_pending_updates(
    merged: MergedTable, updates: DataFrame, compact: bool
) -> DataFrame:
    with scratch_scope():
        merged.catch_up(updates)
    if compact or not merged.is_stored():
        merged.compact()
    return merged.rows()
