"""Base data for the four upper levels, derived from blocks and block groups so that all levels are consistent."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    nullif,
    try_divide,
    when,
)

from tierscope.config import Folders, RunConfig
from tierscope.domain import BLOCK_GROUPS, BLOCKS, LEVELS, Level
from tierscope.functions.geoids import geoid_at
from tierscope.functions.numbers import percentage, sum_if, whole_number
from tierscope.operators.counts import explode_levels, sum_columns
from tierscope.parallel import run_concurrently
from tierscope.sources.csv_records import CSV_FORMAT
from tierscope.sources.tables import Tables
from tierscope.storage.columnar import create_overwrite_writer
from tierscope.storage.workspace import materialize, resolve_output_path

_UPPER_LEVELS = LEVELS[1:]
_AREA_KEYS = ["geo_level", "geoid"]
_SIZE_COLUMNS = ["population", "housing_units", "land_area_m2"]
_MAX_DIGITS = 12

# The top-coded income label in the survey data, and the numeric value it maps to.
_TOP_INCOME_TEXT = "250,000+"
_TOP_INCOME = 250_000


def derive_base_data(blocks: DataFrame, block_groups: DataFrame) -> DataFrame:
    """Aggregate block counts, size totals and survey metrics for each upper-level geography in either table.

    ``median_income`` and the mean ``poverty_rate`` are weighted by each block group's own population.
    Non-numeric values are ignored. With no valid values, a sum is 0 and a survey metric is null.
    """
    block_group_totals = blocks.groupBy(geoid_at(BLOCK_GROUPS).alias("geoid")).agg(
        count("*").alias("blocks"),
        *(F.sum(whole_number(name, _MAX_DIGITS)).alias(name) for name in _SIZE_COLUMNS),
    )
    area_totals = (
        explode_levels(block_group_totals, _UPPER_LEVELS)
        .groupBy(*_AREA_KEYS)
        .agg(*sum_columns(["blocks", *_SIZE_COLUMNS]))
    )

    top_coded_income = when(col("median_income") == _TOP_INCOME_TEXT, _TOP_INCOME)
    surveys = block_groups.select(
        "geoid",
        nullif(whole_number("population", _MAX_DIGITS), lit(0)).alias("weight"),
        coalesce(top_coded_income, whole_number("median_income", _MAX_DIGITS)).alias(
            "income"
        ),
        percentage("poverty_rate").alias("rate"),
    )
    surveys = explode_levels(surveys, _UPPER_LEVELS)
    weighted_mean_rate = try_divide(
        F.sum(col("rate") * col("weight")), sum_if(isnotnull("rate"), "weight")
    )
    return (
        surveys.groupBy(*_AREA_KEYS)
        .agg(weighted_mean_rate.alias("poverty_rate"))
        .join(_median_incomes(surveys), _AREA_KEYS, "left")
        .join(area_totals, _AREA_KEYS, "full")
        .fillna(0, ["blocks", *_SIZE_COLUMNS])
        .select(*_AREA_KEYS, "blocks", *_SIZE_COLUMNS, "median_income", "poverty_rate")
    )


def _median_incomes(surveys: DataFrame) -> DataFrame:
    """Return each area's weighted median: the lowest income whose cumulative weight is at least half the total.

    Weights are pre-aggregated, so each window partition has one row per distinct income.
    """
    area_window = Window.partitionBy(*_AREA_KEYS)
    weight_sum = F.sum("weight")
    return (
        surveys.dropna(subset=["income", "weight"])
        .groupBy(*_AREA_KEYS, "income")
        .agg(weight_sum.alias("weight"))
        .withColumn(
            "reaches_half",
            2 * weight_sum.over(area_window.orderBy("income"))
            >= weight_sum.over(area_window),
        )
        .filter("reaches_half")
        .groupBy(*_AREA_KEYS)
        .agg(F.min("income").alias("median_income"))
    )


def generate_base_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive base data that is consistent across levels and write it as a run's base files under ``generated/base``."""
    tables = Tables(spark, data_dir)
    config = RunConfig(
        Folders.under(resolve_output_path(spark, output_dir, "generated"))
    )
    blocks = tables.base(BLOCKS, "geoid", *_SIZE_COLUMNS)
    block_groups = tables.base(
        BLOCK_GROUPS, "geoid", "population", "median_income", "poverty_rate"
    )
    base_data = materialize(derive_base_data(blocks, block_groups), "base-data")

    def write_level_csv(level: Level) -> None:
        level_df = (
            base_data.filter(col("geo_level") == level.name)
            .drop("geo_level")
            .withColumnRenamed("geoid", "GEOID")
        )
        create_overwrite_writer(level_df.repartition(1)).options(**CSV_FORMAT).csv(
            config.base_csv(level)
        )

    run_concurrently(
        spark, [partial(write_level_csv, level) for level in _UPPER_LEVELS]
    )
    return base_data
