"""Streaming jobs for products and their updates: strict file loads, current tiers, tier changes, daily counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    date_from_unix_date,
    floor,
    isnull,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from tierscope.changes.feeds import (
    CHANGE_ORDER,
    filed_offers,
    is_upsert,
    get_offer_changes,
)
from tierscope.domain import BRONZE, GOLD, MODEL_SCOPES, SILVER, STANDARDS, STATES
from tierscope.functions.geoids import geoid_at
from tierscope.functions.quality import meets_standard, tier_name
from tierscope.operators.counts import sum_columns
from tierscope.operators.latest import latest_per_key
from tierscope.operators.skew import balanced_join
from tierscope.operators.tiers import best_ranks, tier_names
from tierscope.plans.strict_loads import StrictProductLoader
from tierscope.sources.schemas import OFFER_KEY, PRODUCT_TYPES, to_ddl
from tierscope.sources.tables import Tables, TableStreams
from tierscope.storage.batches import BatchLog, KeyedTable
from tierscope.storage.lookups import build_bucket_filter, stage_bucketed_table, within
from tierscope.storage.workspace import materialize, resolve_output_path
from tierscope.streaming.job import StreamJob

_SECONDS_PER_DAY = 86_400
_CUSTOMER_KEY = ["customer_id"]
_OFFER_COUNT_RANKS = {"silver_offers": SILVER, "gold_offers": GOLD}


class ProductFileLoadJob(StreamJob):
    """Loads each incoming product file once, with strict validation. Invalid files do not stop the stream.

    Each input row is one line of a file, and all lines of a file must arrive in the same batch. Lines that
    arrive later are not staged, but are recorded in the loader's ``changed_files``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.loader = StrictProductLoader(spark, folder, whole_folders=False)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.loader.load(batch_df, batch_id)

    def rows(self) -> DataFrame:
        """Return the load status, loaded row count and qualifying row count for each processed file."""
        return self.loader.ledger().select(
            "folder", "file_name", "loaded", "loaded_rows", "qualifying_rows"
        )


class CurrentTiersJob(StreamJob):
    """Maintains the current tiers of each customer id from a stream of product rows. Tiers never decrease."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        columns = ["customer_id", *(scope.column("tier") for scope in MODEL_SCOPES)]
        schema = to_ddl(dict.fromkeys(columns, "string"))
        self._tiers = KeyedTable(
            spark, f"{folder}/tiers", schema, _CUSTOMER_KEY, lookup_by=_CUSTOMER_KEY
        )

    def prepare(self, products: DataFrame) -> DataFrame:
        return best_ranks(products, MODEL_SCOPES).select(
            "customer_id", *tier_names(MODEL_SCOPES)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id:
            batch_df = materialize(batch_df, "tiers")
            # Tiers never decrease, so a row that matches any stored version also matches the current one.
            stored_tiers = self._tiers.versions(
                batch_id, build_bucket_filter(batch_df, _CUSTOMER_KEY)
            )
            batch_df = batch_df.join(stored_tiers, batch_df.columns, "left_anti")
        self._tiers.upsert(batch_id, batch_df)

    def rows(self) -> DataFrame:
        """Return each customer id's tier, overall and per product model."""
        return self._tiers.read()


class TierChangesJob(StreamJob):
    """Tracks customers whose tier has changed as a result of streamed product updates.

    Tiers can decrease, so a running maximum would not work. Instead, the job counts each customer's Silver
    and Gold offers, and each update applies a delta for the single offer it affects. An update therefore
    costs no more for a bulk account than for any other customer.
    """

    def __init__(self, customers: DataFrame, products: DataFrame, folder: str) -> None:
        super().__init__(folder)
        spark = products.sparkSession
        filed_ranks = (
            filed_offers(products)
            .groupBy(*OFFER_KEY)
            .agg(F.max("rank").alias("filed_rank"))
        )
        self._filed = stage_bucketed_table(
            spark, f"{folder}/filed_offers", OFFER_KEY, lambda: filed_ranks
        )
        self._opening = stage_bucketed_table(
            spark, f"{folder}/opening", _CUSTOMER_KEY, lambda: self._tally(customers)
        )
        offer_key_schema = to_ddl({key: PRODUCT_TYPES[key] for key in OFFER_KEY})
        change_schema = (
            f"{offer_key_schema}, changed_at timestamp, update_id bigint, rank int"
        )
        self._changes = KeyedTable(
            spark,
            f"{folder}/changes",
            change_schema,
            OFFER_KEY,
            CHANGE_ORDER,
            lookup_by=OFFER_KEY,
        )
        counts_schema = "customer_id string, old_rank int, silver_offers bigint, gold_offers bigint, as_of bigint"
        self._tallies = KeyedTable(
            spark,
            f"{folder}/tallies",
            counts_schema,
            _CUSTOMER_KEY,
            lookup_by=_CUSTOMER_KEY,
        )

    def prepare(self, updates: DataFrame) -> DataFrame:
        return get_offer_changes(updates)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_changes = self._changes.upsert(
            batch_id, latest_per_key(batch_df, OFFER_KEY, CHANGE_ORDER)
        )
        deltas = materialize(self._shifts(new_changes, batch_id), "offer-shifts")
        bucket_filter = build_bucket_filter(deltas, _CUSTOMER_KEY)
        stored_counts = self._tallies.versions(batch_id, bucket_filter).unionByName(
            within(self._opening, bucket_filter)
        )
        updated_counts = latest_per_key(
            stored_counts.join(deltas, _CUSTOMER_KEY), _CUSTOMER_KEY, ["as_of"]
        ).withColumns(
            {name: col(name) + col(f"more_{name}") for name in _OFFER_COUNT_RANKS}
        )
        as_of = lit(batch_id).cast("bigint")
        self._tallies.upsert(
            batch_id,
            updated_counts.withColumn("as_of", as_of).select(*stored_counts.columns),
        )

    def rows(self) -> DataFrame:
        """Return customer ids whose current tier differs from their initial tier. Reverted changes are excluded."""
        return (
            self._tallies.read()
            .withColumn("new_rank", _rank_from_offer_counts())
            .filter(col("old_rank") != col("new_rank"))
            .select(
                "customer_id",
                tier_name("old_rank").alias("old_tier"),
                tier_name("new_rank").alias("new_tier"),
            )
        )

    def _tally(self, customers: DataFrame) -> DataFrame:
        """Compute each customer id's initial offer counts and rank, before any updates are applied."""
        offer_counts = self._filed.groupBy("customer_id").agg(
            *(
                count_if(col("filed_rank") == rank).alias(name)
                for name, rank in _OFFER_COUNT_RANKS.items()
            )
        )
        initial_counts = (
            customers.select("customer_id")
            .distinct()
            .join(offer_counts, _CUSTOMER_KEY, "left")
            .fillna(0)
        )
        return initial_counts.withColumns(
            {"old_rank": _rank_from_offer_counts(), "as_of": lit(-1).cast("bigint")}
        )

    def _shifts(self, new_changes: DataFrame, batch_id: int) -> DataFrame:
        """Compute offer count deltas per customer id from the changes that supersede the stored ones."""
        bucket_filter = build_bucket_filter(new_changes, OFFER_KEY)
        change_struct = struct(*CHANGE_ORDER, "rank")
        previous_changes = self._changes.versions(batch_id, bucket_filter).select(
            *OFFER_KEY, change_struct.alias("earlier")
        )
        history = previous_changes.unionByName(
            within(self._filed, bucket_filter), allowMissingColumns=True
        )
        transitions = (
            balanced_join(
                history, new_changes, OFFER_KEY, "left_semi", nulls_equal=True
            )
            .unionByName(
                new_changes.select(*OFFER_KEY, change_struct.alias("latest")),
                allowMissingColumns=True,
            )
            .groupBy(*OFFER_KEY)
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("filed_rank", "earlier", "latest")
                )
            )
            .filter(isnull("earlier") | (col("latest") > col("earlier")))
        )
        old_rank = coalesce("earlier.rank", "filed_rank")
        new_rank = col("latest.rank")
        deltas = {
            name: count_if(new_rank == rank) - count_if(old_rank == rank)
            for name, rank in _OFFER_COUNT_RANKS.items()
        }
        return transitions.groupBy("customer_id").agg(
            *(delta.alias(f"more_{name}") for name, delta in deltas.items())
        )


def _rank_from_offer_counts() -> Column:
    return (
        when(col("gold_offers") > 0, GOLD)
        .when(col("silver_offers") > 0, SILVER)
        .otherwise(BRONZE)
    )


class DailyProductChangesJob(StreamJob):
    """Counts streamed product updates per UTC day and filing state, counting each update id once.

    There is no watermark, because arbitrarily late updates must still correct their day's totals. The
    state store holds one row per update. Deduplication uses an aggregation rather than ``dropDuplicates``,
    which would shuffle every copy of a heavily duplicated update to a single task.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self._counts = list(_daily_conditions())
        schema = to_ddl(
            {
                "change_day": "date",
                "state_fips": "string",
                **dict.fromkeys(self._counts, "bigint"),
            }
        )
        self._days = BatchLog(spark, f"{folder}/days", schema)

    def prepare(self, updates: DataFrame) -> DataFrame:
        utc_day = date_from_unix_date(
            floor(unix_seconds("changed_at") / _SECONDS_PER_DAY).cast("int")
        )
        classified_updates = updates.select(
            "update_id",
            utc_day.alias("change_day"),
            geoid_at(STATES, "block_geoid").alias("state_fips"),
            *(condition.alias(name) for name, condition in _daily_conditions().items()),
        )
        # In a streaming query, current_timestamp() identifies the micro-batch and is stable across replays.
        return (
            classified_updates.withColumn("batch", current_timestamp())
            .groupBy(*classified_updates.columns)
            .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = ["change_day", "state_fips"]
        batch_counts = (
            batch_df.filter("is_new")
            .groupBy(*group_keys)
            .agg(*(count_if(name).alias(name) for name in self._counts))
        )
        totals = (
            batch_counts.unionByName(self._days.last(before=batch_id))
            .groupBy(*group_keys)
            .agg(*sum_columns(self._counts))
        )
        self._days.write_snapshot(batch_id, totals)

    def rows(self) -> DataFrame:
        """Return counts per day and state: upserts, deletes, other updates, Gold upserts, updates over a day late."""
        return self._days.last()


def _daily_conditions() -> dict[str, Column]:
    is_delete = col("change_kind") == "delete"
    delay_micros = unix_micros("received_at") - unix_micros("changed_at")
    return {
        "upserts": is_upsert(),
        "deletes": is_delete,
        "other_updates": ~(is_upsert() | is_delete).eqNullSafe(True),
        "gold_upserts": is_upsert() & meets_standard(STANDARDS.gold),
        "late_updates": delay_micros > _SECONDS_PER_DAY * 1_000_000,
    }


def stream_product_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate available product files, stage the valid ones and return each file's load status."""
    lines = TableStreams(spark, data_dir, bounded_batches=False).delivered_lines()
    return ProductFileLoadJob(
        spark, resolve_output_path(spark, output_dir, "product_file_loads")
    ).catch_up(lines)


def stream_customer_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available product rows and return the current tiers of each customer id."""
    job = CurrentTiersJob(
        spark, resolve_output_path(spark, output_dir, "current_tiers")
    )
    return job.catch_up(TableStreams(spark, data_dir).products())


def stream_tier_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Process available product updates and return the customers whose tier was upgraded or downgraded."""
    tables = Tables(spark, data_dir)
    job = TierChangesJob(
        tables.customers(),
        tables.products(),
        resolve_output_path(spark, output_dir, "tier_changes"),
    )
    return job.catch_up(TableStreams(spark, landing_dir or data_dir).product_updates())


def stream_daily_product_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available product updates and return their counts per day and state."""
    job = DailyProductChangesJob(
        spark, resolve_output_path(spark, output_dir, "daily_product_changes")
    )
    return job.catch_up(TableStreams(spark, data_dir).product_updates())
