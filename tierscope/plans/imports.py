"""Import a coverage run's CSV inputs into the data folder that all other jobs read."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from tierscope.config import RunConfig
from tierscope.parallel import run_concurrently
from tierscope.sources.csv_files import read_product_csv, read_csv_as_strings
from tierscope.sources.schemas import LOCATION_TYPES
from tierscope.sources.states import us_state_codes
from tierscope.sources.tables import base_table_name


def import_tables(
    spark: SparkSession,
    config: RunConfig,
    data_dir: str,
    previous_version: str | None = None,
) -> None:
    """Write the run's customers, products and base data, plus the state lookup, as new Parquet tables in ``data_dir``.

    Unlike staging, this keeps every customer row and its raw string values, since the audits need both. If
    ``previous_version`` is given, its products are imported too. Fails if a table already exists.
    """
    locations = read_csv_as_strings(spark, config.customer_csv())
    tables = {
        "customer_locations": locations.select(*LOCATION_TYPES).toDF(*LOCATION_TYPES),
        "products": read_product_csv(spark, config.product_csv_pattern()),
        "state_codes": us_state_codes(spark),
    }
    if previous_version:
        previous_config = replace(config, product_version=previous_version)
        tables["products_previous"] = read_product_csv(
            spark, previous_config.product_csv_pattern()
        )
    for level in config.levels:
        base_data = read_csv_as_strings(spark, config.base_csv(level))
        tables[base_table_name(level)] = base_data.withColumnRenamed("GEOID", "geoid")
    run_concurrently(
        spark,
        [
            partial(df.write.parquet, f"{data_dir}/{name}.parquet")
            for name, df in tables.items()
        ],
    )
