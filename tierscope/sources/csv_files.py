"""Readers for the customer, product and base CSV files of a coverage run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StringType, StructField, StructType

from tierscope.functions.numbers import lenient_float
from tierscope.operators.tiers import is_flagged
from tierscope.sources.csv_records import read_header, read_records
from tierscope.sources.schemas import PRODUCT_TYPES, to_ddl


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read every column in the header as a string. Missing fields are null and extra fields are dropped."""
    return read_records(
        spark,
        path,
        StructType(
            [StructField(name, StringType()) for name in read_header(spark, path)]
        ),
    )


def select_flagged_customers(locations: DataFrame, *leading_cols: str) -> DataFrame:
    """Select flagged customers with coordinates cast to float, placing any ``leading_cols`` first."""
    return locations.filter(is_flagged()).select(
        *leading_cols,
        col("customer_id").alias("customer_id"),
        lenient_float("latitude").alias("latitude"),
        lenient_float("longitude").alias("longitude"),
        col("geoid").alias("geoid"),
    )


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the flagged customers from a CSV file. Columns are matched by name, ignoring order and case."""
    return select_flagged_customers(read_csv_as_strings(spark, path))


def read_product_csv(spark: SparkSession, pattern: str) -> DataFrame:
    """Read all product files matching ``pattern`` with strict schema validation.

    Raises ``ValueError`` immediately if the header does not contain exactly the product columns.
    A malformed line or a header mismatch between files fails the job that reads it.
    """
    header = read_header(spark, pattern)
    if sorted(header) != sorted(PRODUCT_TYPES):
        unknown = [name for name in header if name not in PRODUCT_TYPES]
        missing = [name for name in PRODUCT_TYPES if name not in header]
        raise ValueError(
            f"bad product header in {pattern}: unknown columns {unknown}, missing {missing}"
        )
    schema = StructType.fromDDL(to_ddl({name: PRODUCT_TYPES[name] for name in header}))
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    products = read_records(spark, pattern, schema, **strict_options)
    # With column pruning, Spark only validates the fields a query needs. Observing every column
    # forces it to parse all fields of all lines, even with a downstream filter or projection.
    non_null_counts = [count(name).alias(name) for name in PRODUCT_TYPES]
    return products.observe(
        f"product_fields_{uuid.uuid4().hex}", *non_null_counts
    ).select(*PRODUCT_TYPES)
