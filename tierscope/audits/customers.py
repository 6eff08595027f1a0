"""Audit and repair the IDs, block codes and coordinates in the customer file.

Jobs that write output use ``output_dir``, which defaults to a new shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    regexp_replace,
    struct,
    trim,
)

from tierscope.domain import BLOCKS, STATES
from tierscope.functions.geoids import geoid_at, is_block_code
from tierscope.functions.positions import degrees, great_circle_m, is_valid_position
from tierscope.operators.nearest import with_nearest_site
from tierscope.operators.skew import balanced_join
from tierscope.operators.tiers import active_customers, is_flagged
from tierscope.sources.tables import Tables
from tierscope.storage.columnar import write_split, write_table
from tierscope.storage.workspace import materialize, resolve_output_path

_BLOCK_POINT_COLUMNS = ("point_latitude", "point_longitude")


def validate_customers(locations: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return rows flagged as customers, checked for ``no_id``, ``bad_geoid``, ``unknown_block`` and ``bad_position``."""
    is_well_formed = coalesce(is_block_code(), lit(False))
    known_blocks = blocks.select("geoid", lit(True).alias("listed"))
    return balanced_join(locations.filter(is_flagged()), known_blocks, "geoid").select(
        "customer_id",
        "latitude",
        "longitude",
        "geoid",
        coalesce(trim("customer_id") == "", lit(True)).alias("no_id"),
        (~is_well_formed).alias("bad_geoid"),
        (is_well_formed & col("listed").isNull()).alias("unknown_block"),
        (~is_valid_position()).alias("bad_position"),
    )


def find_duplicate_ids(customers: DataFrame) -> DataFrame:
    """Return each duplicate ID with its row count and its distinct row, geoid and state counts.

    A plain count finds the duplicates first, so the three distinct counts run on only those few IDs.
    """
    duplicate_ids = (
        customers.groupBy("customer_id")
        .count()
        .filter(col("count") > 1)
        .select("customer_id")
    )
    return (
        balanced_join(customers, duplicate_ids, "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(
            count("*").alias("customer_rows"),
            count_distinct(struct("latitude", "longitude", "geoid")).alias(
                "distinct_rows"
            ),
            count_distinct("geoid").alias("distinct_geoids"),
            count_distinct(geoid_at(STATES)).alias("distinct_states"),
        )
    )


def apply_geoid_repairs(locations: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return all rows, repairing each malformed ``geoid`` if the result matches a known block.

    The repair trims spaces, strips a spreadsheet's trailing '.0', then restores a missing leading zero.
    ``raw_geoid`` holds the original value, and ``repaired_geoid`` is null for unchanged rows.
    Rows with a well-formed code (nearly all of them) bypass the join.
    """
    raw_locations = locations.withColumn("raw_geoid", col("geoid"))
    is_malformed = coalesce(~is_block_code(), lit(False))
    candidate = regexp_replace(
        regexp_replace(trim("geoid"), r"\.0\z", ""), r"\A([0-9]{14})\z", "0$1"
    )
    known_blocks = blocks.select(
        col("geoid").alias("candidate"), col("geoid").alias("repaired_geoid")
    )
    repaired = (
        balanced_join(
            raw_locations.filter(is_malformed).withColumn("candidate", candidate),
            known_blocks,
            "candidate",
        )
        .withColumn("geoid", coalesce("repaired_geoid", "raw_geoid"))
        .drop("candidate")
    )
    return raw_locations.filter(~is_malformed).unionByName(
        repaired, allowMissingColumns=True
    )


def find_misplaced(
    customers: DataFrame, blocks: DataFrame, threshold_m: float = 10_000
) -> DataFrame:
    """Return customer rows more than ``threshold_m`` metres from their block's reference point."""
    block_points = blocks.filter(is_valid_position(*_BLOCK_POINT_COLUMNS)).select(
        col("geoid").alias("block"),
        *(degrees(name).alias(name) for name in _BLOCK_POINT_COLUMNS),
    )
    customer_points = customers.withColumns(
        {
            "block": geoid_at(BLOCKS),
            "north": degrees("latitude"),
            "east": degrees("longitude"),
        }
    )
    distance = great_circle_m(*map(col, ("north", "east", *_BLOCK_POINT_COLUMNS)))
    return (
        balanced_join(customer_points, block_points, "block", "inner")
        .select(
            "customer_id",
            "geoid",
            "latitude",
            "longitude",
            distance.alias("distance_m"),
        )
        .filter(is_valid_position() & (col("distance_m") > threshold_m))
    )


def assign_nearest_blocks(
    customers: DataFrame, blocks: DataFrame, max_distance_m: float = 5_000
) -> DataFrame:
    """Return the nearest block for each customer row with valid coordinates but no known block.

    Ties go to the smallest geoid. Block and distance are null if no point is within ``max_distance_m``.
    """
    known_blocks = blocks.select(col("geoid").alias("block"))
    unmatched = balanced_join(
        customers.withColumn("block", geoid_at(BLOCKS)),
        known_blocks,
        "block",
        "left_anti",
    )
    customer_points = materialize(unmatched, "unplaced-customers").filter(
        is_valid_position()
    )
    block_points = blocks.filter(is_valid_position(*_BLOCK_POINT_COLUMNS)).select(
        "geoid", *_BLOCK_POINT_COLUMNS
    )
    sites = block_points.toDF("site", "latitude", "longitude")
    assigned = with_nearest_site(customer_points, sites, max_distance_m)
    return assigned.select(
        "customer_id",
        "geoid",
        "latitude",
        "longitude",
        col("site").alias("assigned_geoid"),
        "distance_m",
    )


def quarantine_customer_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rows flagged as customers to clean and quarantine tables, and return the quarantined rows."""
    tables = Tables(spark, data_dir)
    validated = validate_customers(tables.locations(), tables.base(BLOCKS, "geoid"))
    is_invalid = (
        col("no_id") | col("bad_geoid") | col("unknown_block") | col("bad_position")
    )
    path = resolve_output_path(spark, output_dir, "checked_customers")
    _, quarantined = write_split(validated, path, quarantine=is_invalid)
    return quarantined


def repeated_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer IDs that the reports count more than once."""
    return find_duplicate_ids(Tables(spark, data_dir).customers())


def repair_geoids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer table with repaired block codes and return each malformed code with its repair."""
    tables = Tables(spark, data_dir)
    path = resolve_output_path(spark, output_dir, "repaired_customers")
    repaired = write_table(
        apply_geoid_repairs(tables.locations(), tables.base(BLOCKS, "geoid")), path
    )
    return (
        active_customers(repaired)
        .filter(~is_block_code("raw_geoid"))
        .groupBy("raw_geoid", "repaired_geoid")
        .agg(count("*").alias("customers"))
    )


def misplaced_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers located more than 10 km from the block they are counted in."""
    tables = Tables(spark, data_dir)
    return find_misplaced(
        tables.customers(), tables.base(BLOCKS, "geoid", *_BLOCK_POINT_COLUMNS)
    )


def assign_missing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest block within 5 km for each customer dropped from the block report."""
    tables = Tables(spark, data_dir)
    return assign_nearest_blocks(
        tables.customers(), tables.base(BLOCKS, "geoid", *_BLOCK_POINT_COLUMNS)
    )
