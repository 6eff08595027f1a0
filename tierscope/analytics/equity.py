"""Coverage metrics joined to base-table demographics: rates, worst tracts, income, poverty and population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc,
    expr,
    floor,
    row_number,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tierscope.domain import BLOCK_GROUPS, BLOCKS, COUNTIES, STATES, TRACTS, Level
from tierscope.functions.geoids import geoid_at
from tierscope.functions.numbers import percentage, whole_number, zero_if_null
from tierscope.operators.counts import (
    attach_counts,
    count_columns,
    count_tiers,
    roll_up,
    share,
    sum_columns,
)
from tierscope.operators.tiers import rank_customers
from tierscope.sources.tables import Tables
from tierscope.storage.workspace import materialize

# Incomes have at most nine digits, so this bounds both the distinct incomes per bucket and the bucket count.
_INCOME_BUCKET_WIDTH = 32_768


def compute_tract_rates(tracts: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each tract's Bronze and Gold shares and customers per 1000 residents.

    The county and state Gold shares include all customers, even those in tracts missing from
    the base table. A share is null when there are no customers.
    """
    counts = materialize(counts, "tract-counts")
    enriched = attach_counts(tracts, counts)
    for level, name in ((COUNTIES, "county"), (STATES, "state")):
        parent_shares = roll_up(counts, level).select(
            col("geoid").alias(name), share("gold").alias(f"{name}_gold_share")
        )
        # Materializing gives Spark accurate size statistics, so it can broadcast the shares or split a skewed join.
        enriched = enriched.withColumn(name, geoid_at(level)).join(
            materialize(parent_shares, f"{name}-shares"), name, "left"
        )
    return enriched.select(
        "geoid",
        "total_customers",
        share("bronze").alias("bronze_share"),
        share("gold").alias("gold_share"),
        "county_gold_share",
        "state_gold_share",
        try_divide(1000 * col("total_customers"), whole_number("population")).alias(
            "customers_per_1000"
        ),
    )


def rank_worst_tracts(
    tracts: DataFrame, counts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each state's ``top_n`` tracts by Bronze customer count, breaking ties by fewest total customers.

    Spark applies the limit within each task before the shuffle, so large states add no extra cost.
    """
    rank_window = Window.partitionBy("state_fips").orderBy(
        desc("bronze_customers"), "total_customers", "geoid"
    )
    return (
        tracts.join(counts.filter(col("bronze_customers") > 0), "geoid")
        .withColumn("state_fips", geoid_at(STATES))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "state_fips",
            "place",
            "geoid",
            "geo_name",
            "bronze_customers",
            "total_customers",
        )
    )


def count_by_income_decile(block_groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Count block groups and customers per national income decile; missing incomes get a null decile."""
    incomes = block_groups.select(
        "geoid", whole_number("median_income").alias("income")
    )
    return (
        attach_counts(incomes, counts)
        .groupBy("income")
        .agg(count("*").alias("block_groups"), *sum_columns(count_columns()))
        .join(_income_deciles(incomes), "income", "left")
        .groupBy("income_decile")
        .agg(*sum_columns(["block_groups", *count_columns()]))
    )


def _income_deciles(incomes: DataFrame) -> DataFrame:
    """Compute the exact decile of each income from the number of rows with a strictly lower income.

    That number is a running sum within an income bucket plus a running sum across buckets, which
    avoids sorting all rows in a single task.
    """
    histogram = (
        incomes.filter(col("income").isNotNull())
        .groupBy(floor(col("income") / _INCOME_BUCKET_WIDTH).alias("band"), "income")
        .agg(count("*").alias("rows"))
    )
    buckets = (
        histogram.groupBy("band")
        .agg(*sum_columns(["rows"]))
        .select(
            "band",
            (F.sum("rows").over(Window.orderBy("band")) - col("rows")).alias(
                "in_lower_bands"
            ),
            F.sum("rows").over(Window.partitionBy()).alias("in_all_bands"),
        )
    )
    offset_in_bucket = F.sum("rows").over(
        Window.partitionBy("band").orderBy("income")
    ) - col("rows")
    return (
        histogram.join(buckets, "band")
        .withColumn("lower", col("in_lower_bands") + offset_in_bucket)
        .select(
            "income",
            expr("int(1 + 10 * lower div in_all_bands)").alias("income_decile"),
        )
    )


def correlate_poverty(tracts: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the correlation and regression slope of tract Bronze share on poverty rate, per state.

    Both are null with fewer than three tracts, or if either variable is constant.
    """
    observations = (
        tracts.join(counts, "geoid")
        .select(
            "geoid",
            percentage("poverty_rate").alias("poverty"),
            share("bronze").alias("bronze"),
        )
        .filter(col("poverty").isNotNull())
    )
    is_defined = (
        (count("*") >= 3)
        & (F.min("poverty") < F.max("poverty"))
        & (F.min("bronze") < F.max("bronze"))
    )
    covariance = when(is_defined, covar_pop("poverty", "bronze"))
    return observations.groupBy(geoid_at(STATES).alias("state_fips")).agg(
        count("*").alias("tracts"),
        try_divide(covariance, stddev_pop("poverty") * stddev_pop("bronze")).alias(
            "correlation"
        ),
        try_divide(covariance, var_pop("poverty")).alias("slope"),
    )


def sum_residents_by_coverage(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """Aggregate blocks, population and housing units by state, urban flag and block coverage.

    Coverage is 'no_customers' for blocks without customers, 'none' if all customers are Bronze,
    'full' if none are, and 'partial' otherwise.
    """
    total = col("total_customers")
    bronze = col("bronze_customers")
    coverage = (
        when(total == 0, "no_customers")
        .when(bronze == total, "none")
        .when(bronze == 0, "full")
        .otherwise("partial")
    )
    metrics = ("population", "housing_units")
    return (
        attach_counts(blocks, counts)
        .groupBy(
            geoid_at(STATES).alias("state_fips"),
            "urban_flag",
            coverage.alias("coverage"),
        )
        .agg(
            count("*").alias("blocks"),
            *(F.sum(whole_number(metric)).alias(metric) for metric in metrics),
        )
        .withColumns({metric: zero_if_null(metric) for metric in metrics})
    )


def tract_coverage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tract-level coverage rates for maps."""
    tables = Tables(spark, data_dir)
    return compute_tract_rates(
        tables.base(TRACTS, "geoid", "population"), _counts(tables, TRACTS)
    )


def least_covered_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's ten tracts with the most customers below the Bronze standard."""
    tables = Tables(spark, data_dir)
    return rank_worst_tracts(
        tables.base(TRACTS, "geoid", "geo_name"), _counts(tables, TRACTS)
    )


def coverage_by_income_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in each tier by block group income decile."""
    tables = Tables(spark, data_dir)
    block_groups = tables.base(BLOCK_GROUPS, "geoid", "median_income")
    return count_by_income_decile(block_groups, _counts(tables, BLOCK_GROUPS))


def poverty_coverage_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate poverty rate with the share of customers below the Bronze standard, per state."""
    tables = Tables(spark, data_dir)
    return correlate_poverty(
        tables.base(TRACTS, "geoid", "poverty_rate"), _counts(tables, TRACTS)
    )


def population_by_block_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum population and housing units in fully covered, partially covered and uncovered blocks."""
    tables = Tables(spark, data_dir)
    blocks = tables.base(BLOCKS, "geoid", "urban_flag", "population", "housing_units")
    return sum_residents_by_coverage(blocks, _counts(tables, BLOCKS))


def _counts(tables: Tables, level: Level) -> DataFrame:
    return count_tiers(rank_customers(tables.customers(), tables.products()), level)
