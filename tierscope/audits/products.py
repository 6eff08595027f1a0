"""Audit product filings for data quality faults per business and consistency with the customer file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, when

from tierscope.domain import BLOCKS, LEVELS, MODEL_CODES, STATES
from tierscope.functions.geoids import geoid_at
from tierscope.operators.counts import sum_columns
from tierscope.operators.skew import balanced_join
from tierscope.sources.schemas import PRODUCT_TYPES
from tierscope.sources.tables import Tables
from tierscope.storage.workspace import materialize

# Ordered from best to worst match. A product's grade is the index of the first entry that applies.
_AGREEMENT_LEVELS = (
    *(level.name for level in LEVELS),
    "other_state",
    "no_geoid",
    "no_customer",
)


def score_filings(products: DataFrame, customers: DataFrame) -> DataFrame:
    """Count total rows, excess duplicates and rows failing each validation rule, per business."""
    known_ids = customers.select("customer_id").distinct()
    unmatched = balanced_join(
        products.select("customer_id", "business_id"),
        known_ids,
        "customer_id",
        "left_anti",
    )
    max_power = col("product_max_power")
    min_power = col("product_min_power")
    validation_rules = {
        "bad_power_rows": (max_power >= 0) & (min_power >= 0),
        "inverted_rows": max_power.isNull()
        | min_power.isNull()
        | (min_power <= max_power),
        "unmapped_model_rows": col("product_model").isin(*MODEL_CODES),
        "bad_warranty_rows": col("product_tier").isin(0, 1),
    }
    row_count = count("*")
    distinct_rows = products.groupBy(*PRODUCT_TYPES).agg(
        row_count.alias("product_rows"),
        (row_count - 1).alias("surplus_copies"),
        *(
            when(is_valid, 0).otherwise(row_count).alias(fault)
            for fault, is_valid in validation_rules.items()
        ),
    )
    metric_columns = [
        "product_rows",
        "surplus_copies",
        "unmatched_rows",
        *validation_rules,
    ]
    return (
        distinct_rows.unionByName(
            unmatched.withColumn("unmatched_rows", lit(1)), allowMissingColumns=True
        )
        .groupBy("business_id")
        .agg(*sum_columns(metric_columns))
        .fillna(0, metric_columns)
    )


def grade_block_agreement(products: DataFrame, customers: DataFrame) -> DataFrame:
    """Count product rows by filing state and the finest level at which they match their customer's geoid.

    An ID may have many addresses and many products, so this avoids a many-to-many join. The longest
    prefix match is adjacent in sort order, so the ID's minimum and maximum blocks are enough to grade
    any product not strictly between them. Only the remaining products need a lookup on their five prefixes.
    """
    addresses = customers.select("customer_id", geoid_at(BLOCKS).alias("block"))
    block_ranges = addresses.groupBy("customer_id").agg(
        F.min("block").alias("lowest"),
        F.max("block").alias("highest"),
        lit(True).alias("known"),
    )
    filings = products.select(
        "customer_id", geoid_at(BLOCKS, "block_geoid").alias("block")
    )
    block = col("block")
    needs_lookup = (block > col("lowest")) & (block < col("highest"))
    graded = materialize(
        balanced_join(filings, block_ranges, "customer_id")
        .groupBy(
            geoid_at(STATES, "block").alias("state_fips"),
            when(~needs_lookup.eqNullSafe(True), _grade_by_span()).alias("grade"),
            when(needs_lookup, col("customer_id")).alias("customer_id"),
            when(needs_lookup, block).alias("block"),
        )
        .agg(count("*").alias("product_rows")),
        "block-agreement",
    )
    graded_by_prefix = _grade_by_prefixes(
        graded.filter(col("grade").isNull()), addresses
    )
    return (
        graded.filter(col("grade").isNotNull())
        .unionByName(graded_by_prefix)
        .groupBy(
            "state_fips", lit(list(_AGREEMENT_LEVELS))[col("grade")].alias("agreement")
        )
        .agg(*sum_columns(["product_rows"]))
    )


def _grade_by_span() -> Column:
    grade = when(col("known").isNull(), _AGREEMENT_LEVELS.index("no_customer"))
    grade = grade.when(
        col("block").isNull() | col("lowest").isNull(),
        _AGREEMENT_LEVELS.index("no_geoid"),
    )
    for level in LEVELS:
        is_match = geoid_at(level, "block").isin(
            geoid_at(level, "lowest"), geoid_at(level, "highest")
        )
        grade = grade.when(is_match, _AGREEMENT_LEVELS.index(level.name))
    return grade.otherwise(_AGREEMENT_LEVELS.index("other_state"))


def _grade_by_prefixes(filings: DataFrame, addresses: DataFrame) -> DataFrame:
    prefixes = posexplode(array(*(geoid_at(level, "block") for level in LEVELS))).alias(
        "depth", "prefix"
    )
    candidates = balanced_join(
        addresses, filings.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    address_prefixes = (
        candidates.select("customer_id", prefixes)
        .distinct()
        .withColumn("shared_depth", col("depth"))
    )
    return (
        filings.drop("grade")
        .select("*", prefixes)
        .transform(balanced_join, address_prefixes, ["customer_id", "depth", "prefix"])
        .groupBy("state_fips", "customer_id", "block", "product_rows")
        .agg(
            coalesce(
                F.min("shared_depth"), lit(_AGREEMENT_LEVELS.index("other_state"))
            ).alias("grade")
        )
    )


def product_faults_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data quality scorecard for each business's product filing."""
    tables = Tables(spark, data_dir)
    return score_filings(tables.products(), tables.customers())


def product_block_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well filed blocks match customer blocks. Single-state runs drop 'other_state' rows."""
    tables = Tables(spark, data_dir)
    return grade_block_agreement(tables.products(), tables.customers())
