"""Batch and streaming readers for the input tables. Each table is a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierscope.domain import LEVELS, Level
from tierscope.operators.tiers import active_customers
from tierscope.sources.schemas import (
    CHANGE_TYPES,
    LINE_TYPES,
    LOCATION_TYPES,
    PRODUCT_TYPES,
    STATE_TYPES,
    to_ddl,
)

# Session config key for the approximate maximum bytes of new files read per micro-batch.
MAX_BYTES_PER_BATCH = "spark.tierscope.maxBytesPerBatch"
_DEFAULT_MAX_BYTES_PER_BATCH = 2**39

# Product versions stored in the products and products_previous tables.
CURRENT, PREVIOUS = "p3", "p2"

DELIVERED_LINES = "csv_lines"


def base_table_name(level: Level) -> str:
    """Return the name of a level's base table, such as ``base_block_groups``."""
    return "base_" + level.name.lower().replace(" ", "_")


@dataclass(frozen=True)
class Tables:
    """Batch readers for the tables in ``data_dir``. Passing known schemas avoids an inference job per scan."""

    spark: SparkSession
    data_dir: str

    def locations(self) -> DataFrame:
        """Read all customer locations, flagged or not, with string columns."""
        return self._scan("customer_locations", LOCATION_TYPES)

    def customers(self) -> DataFrame:
        """Read the active customers, which are the rows counted in reports."""
        return active_customers(self.locations())

    def products(self) -> DataFrame:
        """Read the current product version."""
        return self._scan("products", PRODUCT_TYPES)

    def previous_products(self) -> DataFrame:
        """Read the previous product version."""
        return self._scan("products_previous", PRODUCT_TYPES)

    def products_of(self, version: str) -> DataFrame:
        """Read the current or previous product version by name."""
        if version not in (CURRENT, PREVIOUS):
            raise ValueError(
                f"a data folder holds the product versions {CURRENT} and {PREVIOUS}, not {version!r}"
            )
        return self.products() if version == CURRENT else self.previous_products()

    def base(self, level: Level, *columns: str) -> DataFrame:
        """Read static attributes as strings, one row per geography. Read all columns if none are given."""
        return self._scan(base_table_name(level), dict.fromkeys(columns, "string"))

    def bases(self, *columns: str) -> dict[Level, DataFrame]:
        """Read the base table of every level."""
        return {level: self.base(level, *columns) for level in LEVELS}

    def state_codes(self) -> DataFrame:
        """Read the code, name and abbreviation of each state."""
        return self._scan("state_codes", STATE_TYPES)

    def delivered_lines(self) -> DataFrame:
        """Read the raw delivered files, with one row per unparsed line."""
        return self._scan(DELIVERED_LINES, LINE_TYPES)

    def location_updates(self) -> DataFrame:
        """Read the customer location change feed."""
        return self._scan("location_updates", CHANGE_TYPES | LOCATION_TYPES)

    def product_updates(self) -> DataFrame:
        """Read the product change feed."""
        return self._scan("product_updates", CHANGE_TYPES | PRODUCT_TYPES)

    def _scan(self, name: str, column_types: Mapping[str, str]) -> DataFrame:
        reader = (
            self.spark.read.schema(to_ddl(column_types))
            if column_types
            else self.spark.read
        )
        # Delivered lines are stored in one subdirectory per batch.
        return reader.parquet(
            f"{self.data_dir}/{name}.parquet",
            recursiveFileLookup=name == DELIVERED_LINES,
        )


@dataclass(frozen=True)
class TableStreams(Tables):
    """Streaming readers for the same tables. Each file that arrives in a table's directory is read once.

    Attributes:
        bounded_batches: Split a backlog into size-limited micro-batches. If False, files that arrived
            together are processed in the same batch.
    """

    bounded_batches: bool = True

    def _scan(self, name: str, column_types: Mapping[str, str]) -> DataFrame:
        # With the default maxFileAge, Spark would skip files more than a week older than the newest one.
        reader = self.spark.readStream.schema(to_ddl(column_types)).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.bounded_batches:
            max_bytes = self.spark.conf.get(
                MAX_BYTES_PER_BATCH, str(_DEFAULT_MAX_BYTES_PER_BATCH)
            )
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        # A glob pattern lets the path be a single file, a directory, or a directory that does not exist yet.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")
