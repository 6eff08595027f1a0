"""Change feed merge logic shared by the batch and streaming jobs.

An update applies if its kind is exactly 'upsert' or 'delete' and it has a customer ID. The latest
update by event time wins: an upsert replaces all rows for its key, and a delete removes them. The
result is therefore unaffected by arrival order or duplicate delivery.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, unix_micros, when

from tierscope.domain import BRONZE, STANDARDS
from tierscope.functions.quality import meets_standard, power_rank, product_rank
from tierscope.operators.latest import latest_per_key
from tierscope.operators.skew import balanced_join
from tierscope.sources.schemas import LOCATION_TYPES, OFFER_KEY, PRODUCT_TYPES
from tierscope.storage.workspace import materialize

CHANGE_ORDER = ("changed_at", "update_id")


@dataclass(frozen=True)
class ChangeFeed:
    """The target table schema and merge keys of a change feed."""

    types: Mapping[str, str]
    keys: tuple[str, ...]

    def latest_changes(self, updates: DataFrame) -> DataFrame:
        """Return the latest applicable update for each key."""
        return latest_per_key(
            updates.filter(is_applicable_update()), self.keys, CHANGE_ORDER
        )

    def replace_rows(self, target: DataFrame, latest_changes: DataFrame) -> DataFrame:
        """Return ``target`` with the latest changes merged in. The merge is idempotent."""
        unchanged = balanced_join(
            target,
            latest_changes.select(*self.keys),
            self.keys,
            "left_anti",
            nulls_equal=True,
        )
        return unchanged.select(*self.types).unionByName(
            latest_changes.filter(is_upsert()).select(*self.types)
        )


LOCATION_FEED = ChangeFeed(LOCATION_TYPES, ("customer_id",))
PRODUCT_FEED = ChangeFeed(PRODUCT_TYPES, OFFER_KEY)


def is_applicable_update() -> Column:
    """Return whether an update is an upsert or delete with a customer ID. Never null."""
    is_known_kind = col("change_kind").isNotNull() & col("change_kind").isin(
        "upsert", "delete"
    )
    return is_known_kind & col("customer_id").isNotNull()


def is_upsert() -> Column:
    """Return whether an update is an upsert."""
    return col("change_kind") == "upsert"


def arrival_batches(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split updates in one pass into equal ``received_at`` intervals, earliest first. Return ``[]`` for empty input."""
    min_us, max_us = updates.agg(
        unix_micros(F.min("received_at")), unix_micros(F.max("received_at"))
    ).first()
    if min_us is None:
        return []
    batch_index = expr(
        f"int((unix_micros(received_at) - {min_us}) div {(max_us - min_us) // num_batches + 1})"
    )
    partitioned = materialize(
        updates.withColumn("span", batch_index),
        "arrival-batches",
        partition_by=["span"],
    )
    return [
        partitioned.filter(col("span") == i).drop("span")
        for i in range(min(num_batches, max_us - min_us + 1))
    ]


def filed_offers(products: DataFrame) -> DataFrame:
    """Return the offer key and rank of each product row meeting the minimum standard; tiering needs nothing else."""
    qualifying = products.filter(
        meets_standard(STANDARDS.bronze) & col("customer_id").isNotNull()
    )
    return qualifying.select(*OFFER_KEY, power_rank().alias("rank"))


def get_offer_changes(updates: DataFrame) -> DataFrame:
    """Return the offer key, ordering columns and resulting rank of each applicable product update."""
    rank = when(is_upsert(), product_rank()).otherwise(BRONZE)
    return updates.filter(is_applicable_update()).select(
        *OFFER_KEY, *CHANGE_ORDER, rank.alias("rank")
    )


def compute_ranks_as_of(
    initial_offers: DataFrame, changes: DataFrame, cutoffs: Mapping[str, Column]
) -> DataFrame:
    """Compute each customer ID's rank at several points in time, in one pass over the offers.

    Args:
        initial_offers: Output of ``filed_offers``, before any changes.
        changes: Subsequent changes, from ``get_offer_changes``.
        cutoffs: Maps each output column name to a predicate selecting the changes in effect.
    """
    change = struct(*CHANGE_ORDER, "rank")
    latest_ranks = changes.groupBy(*OFFER_KEY).agg(
        *(
            F.max(when(in_effect, change))["rank"].alias(name)
            for name, in_effect in cutoffs.items()
        )
    )
    return (
        initial_offers.unionByName(latest_ranks, allowMissingColumns=True)
        .groupBy(*OFFER_KEY)
        .agg(*(F.max(name).alias(name) for name in ("rank", *cutoffs)))
        .groupBy("customer_id")
        .agg(
            *(
                F.max(coalesce(name, "rank", lit(BRONZE))).alias(name)
                for name in cutoffs
            )
        )
    )


def compute_old_and_new_ranks(
    initial_offers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute each customer ID's rank before (``old_rank``) and after (``new_rank``) all changes."""
    return compute_ranks_as_of(
        initial_offers, changes, {"old_rank": lit(False), "new_rank": lit(True)}
    )
