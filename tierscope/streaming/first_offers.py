"""Time from a customer's creation or move to their first adequate offer, computed from both change feeds.

A stream-stream join would pair each of a customer's moves with every offer, and would require a
watermark that drops late updates. Instead, both feeds are unioned into one timeline per customer,
and each move is backfilled with the next offer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, unix_micros, when

from tierscope.changes.feeds import is_upsert
from tierscope.domain import STANDARDS
from tierscope.functions.quality import meets_standard
from tierscope.operators.skew import balanced_join
from tierscope.operators.tiers import is_flagged
from tierscope.operators.timelines import backward_fill
from tierscope.sources.tables import TableStreams
from tierscope.storage.batches import KeyedTable
from tierscope.storage.lookups import build_bucket_filter
from tierscope.storage.workspace import resolve_output_path
from tierscope.streaming.job import StreamJob

_EVENT_SCHEMA = "customer_id string, micros bigint, is_offer boolean, update_id bigint"
_EVENT_KEY = ["is_offer", "update_id"]
_MATCH_SCHEMA = "location_update_id bigint, customer_id string, product_update_id bigint, wait_seconds bigint"

# On timestamp ties, moves sort before offers so that a simultaneous offer can match.
_EVENT_ORDER = ("micros", "is_offer", "update_id")


class FirstOffersJob(StreamJob):
    """Matches each flagged location upsert to the earliest adequate product upsert within ``max_wait``.

    Each batch recomputes matches only for the customers and time ranges its events can affect, so a
    late-arriving offer can replace an existing match or fill in a missing one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_wait: dt.timedelta = dt.timedelta(hours=168),
    ) -> None:
        super().__init__(folder)
        self._within_micros = max_wait // dt.timedelta(microseconds=1)
        self._events = KeyedTable(
            spark,
            f"{folder}/events",
            _EVENT_SCHEMA,
            _EVENT_KEY,
            lookup_by=["customer_id"],
        )
        self._matches = KeyedTable(
            spark, f"{folder}/matches", _MATCH_SCHEMA, ["location_update_id"]
        )

    def prepare(
        self, location_updates: DataFrame, product_updates: DataFrame
    ) -> DataFrame:
        moves = _events(location_updates.filter(is_flagged()), is_offer=False)
        return moves.unionByName(
            _events(
                product_updates.filter(meets_standard(STANDARDS.bronze)), is_offer=True
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self._events.upsert(batch_id, batch_df.distinct())
        micros = col("micros")
        offer_window = when(col("is_offer"), self._within_micros).otherwise(0)
        # Per-customer time range of moves whose match may change; candidate offers can fall after it.
        time_ranges = new_events.groupBy("customer_id").agg(
            F.min(micros - offer_window).alias("since"), F.max(micros).alias("until")
        )
        stored_events = self._events.versions(
            batch_id + 1, build_bucket_filter(new_events, ["customer_id"])
        )
        affected_events = (
            balanced_join(stored_events, time_ranges, "customer_id", "inner")
            .filter(micros.between(col("since"), col("until") + offer_window))
            .select(*new_events.columns)
        )
        self._matches.upsert(batch_id, self._match(affected_events.distinct()))

    def rows(self) -> DataFrame:
        """Return each move with its first offer and the wait in whole seconds, or nulls if unmatched."""
        return self._matches.read()

    def _match(self, events: DataFrame) -> DataFrame:
        timeline = events.withColumn(
            "offer", when(col("is_offer"), struct("micros", "update_id"))
        )
        is_within_window = col("offer.micros") - col("micros") <= self._within_micros
        return (
            backward_fill(timeline, "customer_id", _EVENT_ORDER, "offer")
            .filter(~col("is_offer"))
            .select(
                col("update_id").alias("location_update_id"),
                "customer_id",
                when(is_within_window, col("offer.update_id")).alias(
                    "product_update_id"
                ),
                when(
                    is_within_window, expr("(offer.micros - micros) div 1000000")
                ).alias("wait_seconds"),
            )
        )


def _events(updates: DataFrame, is_offer: bool) -> DataFrame:
    return updates.filter(is_upsert() & col("customer_id").isNotNull()).select(
        "customer_id",
        unix_micros("changed_at").alias("micros"),
        lit(is_offer).alias("is_offer"),
        "update_id",
    )


def stream_first_offer_after_move(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available updates and return each new or moved customer's first adequate offer within a week."""
    feeds = TableStreams(spark, data_dir)
    job = FirstOffersJob(spark, resolve_output_path(spark, output_dir, "first_offers"))
    return job.catch_up(feeds.location_updates(), feeds.product_updates())
