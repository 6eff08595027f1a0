"""Promote a new product version for each business whose filing passes validation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from tierscope.operators.skew import balanced_join
from tierscope.sources.tables import CURRENT, PREVIOUS, Tables
from tierscope.storage.columnar import VersionedTable, write_table
from tierscope.storage.workspace import resolve_output_path


def validate_filings(products: DataFrame, max_invalid_percent: float) -> DataFrame:
    """Return ``rows`` and ``faulty_rows`` counts and a ``rejected`` flag for each business id, including null.

    A valid row has a customer id, power values with ``0 <= minimum <= maximum``, and a warranty code of 0 or 1.
    """
    is_valid = (
        isnotnull("customer_id")
        & col("product_min_power").between(0, col("product_max_power"))
        & col("product_tier").isin(0, 1)
    )
    return (
        products.groupBy("business_id")
        .agg(
            count("*").alias("rows"),
            count_if(~is_valid.eqNullSafe(True)).alias("faulty_rows"),
        )
        .withColumn(
            "rejected",
            100 * col("faulty_rows")
            > lit(Decimal(str(max_invalid_percent))) * col("rows"),
        )
    )


class ActiveProductTable:
    """The product table that reports should use. Each row records its ``source_version``.

    The table is initialized from ``opening``, unless one already exists in ``folder``.
    """

    def __init__(self, opening: DataFrame, opening_version: str, folder: str) -> None:
        self._folder = folder
        self._table = VersionedTable(opening.sparkSession, f"{folder}/in_use")
        if self._table.current() is None:
            self._table.replace(
                opening.withColumn("source_version", lit(opening_version))
            )

    def promote(
        self, candidate: DataFrame, version: str, max_invalid_percent: float
    ) -> None:
        """Replace the table with the candidate's filings, keeping the existing rows of rejected businesses.

        The ``decisions`` and the ``quarantine`` of rejected filings are written to a folder named after the version.
        The table is replaced atomically in the last step, so a failure leaves the previous one active.
        """
        decisions = write_table(
            validate_filings(candidate, max_invalid_percent),
            f"{self._folder}/{version}/decisions",
        )

        def join_rejected_businesses(df: DataFrame, how: str) -> DataFrame:
            return balanced_join(
                df, decisions.filter("rejected"), "business_id", how, nulls_equal=True
            )

        write_table(
            join_rejected_businesses(candidate, "left_semi"),
            f"{self._folder}/{version}/quarantine",
        )
        accepted = join_rejected_businesses(candidate, "left_anti").withColumn(
            "source_version", lit(version)
        )
        self._table.replace(
            accepted.unionByName(join_rejected_businesses(self.rows(), "left_semi"))
        )

    def rows(self) -> DataFrame:
        """Return the active product rows."""
        return self._table.current()


def promote_product_version(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_invalid_percent: float = 2.0,
) -> DataFrame:
    """Promote the current product version, skipping businesses with too many invalid rows, and return the active rows."""
    tables = Tables(spark, data_dir)
    active_table = ActiveProductTable(
        tables.previous_products(),
        PREVIOUS,
        resolve_output_path(spark, output_dir, "promoted_products"),
    )
    active_table.promote(tables.products(), CURRENT, max_invalid_percent)
    return active_table.rows()
