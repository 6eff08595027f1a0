"""Incrementally refresh a persisted block report by recounting only the customers affected by updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tierscope.changes.impact import compute_count_deltas, get_affected_customers
from tierscope.domain import BLOCKS
from tierscope.operators.counts import (
    apply_count_deltas,
    attach_counts,
    count_columns,
    count_tiers,
)
from tierscope.operators.tiers import rank_customers
from tierscope.sources.schemas import to_ddl
from tierscope.sources.tables import Tables
from tierscope.storage.batches import KeyedTable
from tierscope.storage.workspace import resolve_output_path, scratch_scope

_SCHEMA = to_ddl(
    {
        "geoid": "string",
        **dict.fromkeys(count_columns(), "bigint"),
        "changed": "boolean",
    }
)


class StoredBlockReport:
    """Block report for one customer and product version, updated incrementally to match a full recompute.

    The constructor writes the baseline report (no updates applied) unless it already exists in ``folder``.
    """

    def __init__(
        self, customers: DataFrame, products: DataFrame, blocks: DataFrame, folder: str
    ) -> None:
        self._customers = customers
        self._products = products
        self._report = KeyedTable(
            customers.sparkSession, folder, _SCHEMA, ["geoid"], keep_first=True
        )
        if not self._report.next_id():
            baseline = attach_counts(
                blocks, count_tiers(rank_customers(customers, products), BLOCKS)
            )
            self._report.upsert(0, baseline.withColumn("changed", lit(False)))

    def refresh(self, location_updates: DataFrame, product_updates: DataFrame) -> None:
        """Upsert the changed blocks, given all updates since the baseline versions.

        Counts are always derived from the baseline report rather than a previous refresh, so the
        operation is idempotent.
        """
        with scratch_scope():
            affected_customers = get_affected_customers(
                self._products, location_updates, product_updates
            )
            deltas = compute_count_deltas(self._customers, affected_customers, BLOCKS)
            counts = struct(*count_columns())
            baseline = self._report.versions(before=1).withColumn("opening", counts)
            refreshed = (
                apply_count_deltas(baseline, deltas)
                .withColumn("changed", counts != col("opening"))
                .drop("opening")
            )
            self._report.upsert(
                self._report.next_id(),
                refreshed.join(self.rows(), refreshed.columns, "left_anti"),
            )

    def rows(self) -> DataFrame:
        """Return the counts per block, with a ``changed`` flag set where any differ from the baseline."""
        return self._report.read()


def refresh_coverage_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply both change feeds to the block report, stored under ``output_dir`` or a new shared folder."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_path(spark, output_dir, "block_report")
    report = StoredBlockReport(
        tables.customers(), tables.products(), tables.base(BLOCKS, "geoid"), folder
    )
    report.refresh(tables.location_updates(), tables.product_updates())
    return report.rows()
