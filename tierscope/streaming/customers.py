"""Streaming jobs that incrementally aggregate customers and location updates into stored reports."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, struct, when

from tierscope.changes.feeds import CHANGE_ORDER, is_applicable_update, is_upsert
from tierscope.domain import COUNTIES, MODEL_SCOPES, TRACTS
from tierscope.functions.geoids import geoid_at
from tierscope.operators.counts import (
    apply_count_deltas,
    attach_counts,
    count_columns,
    count_tiers,
    sum_columns,
)
from tierscope.operators.latest import latest_per_key
from tierscope.operators.skew import balanced_join
from tierscope.operators.tiers import (
    active_customers,
    attach_ranks,
    is_flagged,
    ranks_above_bronze,
)
from tierscope.sources.tables import Tables, TableStreams
from tierscope.storage.batches import BatchLog, KeyedTable
from tierscope.storage.lookups import build_bucket_filter, stage_bucketed_table, within
from tierscope.storage.workspace import resolve_output_path
from tierscope.streaming.job import StreamJob

_CUSTOMER_KEY = ["customer_id"]


class _IncrementalReport(StreamJob):
    """A report with one row per geography, snapshotted after applying each batch's count deltas."""

    def __init__(self, opening: DataFrame, folder: str) -> None:
        super().__init__(folder)
        self._opening = opening
        self._reports = BatchLog(
            opening.sparkSession,
            f"{folder}/report",
            opening.schema.toNullable().toDDL(),
        )

    @abstractmethod
    def shifts(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's count deltas per ``geoid``."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self._reports.last(before=batch_id, opening=self._opening)
        self._reports.write_snapshot(
            batch_id, apply_count_deltas(previous_df, self.shifts(batch_df, batch_id))
        )

    def rows(self) -> DataFrame:
        return self._reports.last(opening=self._opening)


class CountyCoverageJob(_IncrementalReport):
    """Maintains the county report from a stream of customer rows, using a fixed product version.

    Product ranks are computed and staged once, when the job is first initialized.
    """

    def __init__(self, products: DataFrame, counties: DataFrame, folder: str) -> None:
        zero_counts = dict.fromkeys(count_columns(MODEL_SCOPES), lit(0).cast("bigint"))
        super().__init__(counties.withColumns(zero_counts), folder)
        self._ranks = stage_bucketed_table(
            products.sparkSession,
            f"{folder}/ranks",
            _CUSTOMER_KEY,
            lambda: ranks_above_bronze(products, MODEL_SCOPES),
        )

    def prepare(self, locations_df: DataFrame) -> DataFrame:
        return active_customers(locations_df).select(
            "customer_id", geoid_at(COUNTIES).alias("geoid")
        )

    def shifts(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        ranks_df = within(self._ranks, build_bucket_filter(batch_df, _CUSTOMER_KEY))
        return count_tiers(attach_ranks(batch_df, ranks_df), COUNTIES, MODEL_SCOPES)


class TractTotalsJob(_IncrementalReport):
    """Maintains ``opening_customers`` and ``total_customers`` per tract from a stream of location updates.

    The latest update for each customer is stored. A newer update decrements the previous tract's count
    and increments the new tract's; a customer's first update subtracts all of their initial rows.
    Stale and duplicate updates have no effect.
    """

    def __init__(self, customers: DataFrame, tracts: DataFrame, folder: str) -> None:
        spark = customers.sparkSession
        initial_tracts_df = customers.select(
            "customer_id", geoid_at(TRACTS).alias("geoid")
        )
        self._homes = stage_bucketed_table(
            spark, f"{folder}/homes", _CUSTOMER_KEY, lambda: initial_tracts_df
        )
        counts_df = self._homes.groupBy("geoid").agg(
            count("*").alias("opening_customers"), count("*").alias("total_customers")
        )
        super().__init__(attach_counts(tracts, counts_df), folder)
        schema = (
            "customer_id string, changed_at timestamp, update_id bigint, geoid string"
        )
        self._moves = KeyedTable(
            spark,
            f"{folder}/moves",
            schema,
            _CUSTOMER_KEY,
            CHANGE_ORDER,
            lookup_by=_CUSTOMER_KEY,
        )

    def prepare(self, updates_df: DataFrame) -> DataFrame:
        tract_geoid = when(is_upsert() & is_flagged(), geoid_at(TRACTS))
        return updates_df.filter(is_applicable_update()).select(
            "customer_id", *CHANGE_ORDER, tract_geoid.alias("geoid")
        )

    def shifts(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        incoming_df = self._moves.upsert(
            batch_id, latest_per_key(batch_df, _CUSTOMER_KEY, CHANGE_ORDER)
        )
        bucket_filter = build_bucket_filter(incoming_df, _CUSTOMER_KEY)
        history_df = self._moves.versions(batch_id, bucket_filter).join(
            incoming_df, "customer_id", "left_semi"
        )
        update = struct(*CHANGE_ORDER, "geoid")
        joined_df = incoming_df.join(
            history_df.groupBy("customer_id").agg(F.max(update).alias("earlier")),
            "customer_id",
            "left",
        )
        is_first_update = col("earlier").isNull()
        deltas_df = joined_df.filter(
            is_first_update | (update > col("earlier"))
        ).select(
            stack(lit(2), "geoid", lit(1), "earlier.geoid", lit(-1)).alias(
                "geoid", "total_customers"
            )
        )
        replaced_df = balanced_join(
            within(self._homes, bucket_filter),
            joined_df.filter(is_first_update),
            "customer_id",
            "left_semi",
        )
        return (
            deltas_df.unionByName(
                replaced_df.select("geoid", lit(-1).alias("total_customers"))
            )
            .groupBy("geoid")
            .agg(*sum_columns(["total_customers"]))
        )


def stream_county_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Process all available customer rows and return the updated county report."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_path(spark, output_dir, "county_coverage")
    job = CountyCoverageJob(tables.products(), tables.base(COUNTIES, "geoid"), folder)
    return job.catch_up(TableStreams(spark, landing_dir or data_dir).locations())


def stream_tract_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Return customer counts per tract before and after applying all available location updates and deletes."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_path(spark, output_dir, "tract_totals")
    job = TractTotalsJob(tables.customers(), tables.base(TRACTS, "geoid"), folder)
    return job.catch_up(TableStreams(spark, landing_dir or data_dir).location_updates())
