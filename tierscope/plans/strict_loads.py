"""Atomic loading of delivered product files, with a ledger that tracks each file's load status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, struct, when

from tierscope.domain import STANDARDS
from tierscope.functions.quality import meets_standard
from tierscope.operators.latest import latest_per_key
from tierscope.operators.skew import balanced_join
from tierscope.sources.deliveries import (
    FILE_KEY,
    check_column_order,
    parse_product_lines,
    product_files,
)
from tierscope.sources.schemas import PRODUCT_TYPES, to_ddl
from tierscope.storage.batches import BatchLog
from tierscope.storage.workspace import materialize, scratch_scope

_LEDGER_SCHEMA = (
    "folder string, file_name string, batch_id bigint, columns array<string>, loaded boolean, "
    "loaded_rows bigint, qualifying_rows bigint, faulty_file string, faulty_line bigint, reason string"
)
_CHANGED_SCHEMA = (
    "folder string, file_name string, loaded_rows bigint, data_lines bigint"
)


class StrictProductLoader:
    """Loads product files into a staged table. Each load unit is atomic and is loaded at most once.

    With ``whole_folders``, a unit is all new files in a delivery folder. Their column order must match the
    files already loaded from that folder, or the first file if there are none. Otherwise a unit is a single
    file. A rejected unit is recorded with its first error and is revalidated if it is submitted again.
    """

    def __init__(self, spark: SparkSession, folder: str, whole_folders: bool) -> None:
        self._ledger = BatchLog(spark, f"{folder}/ledger", _LEDGER_SCHEMA)
        self._changed = BatchLog(spark, f"{folder}/changed_files", _CHANGED_SCHEMA)
        self._staged = BatchLog(
            spark, f"{folder}/products", f"folder string, {to_ddl(PRODUCT_TYPES)}"
        )
        self._whole_folders = whole_folders

    def load(self, lines: DataFrame, batch_id: int | None = None) -> None:
        """Validate the files in ``lines`` that have not been loaded yet, and stage the valid units.

        The staged rows are written last and commit the batch, so an interrupted batch is
        retried with the same batch ID.
        """
        batch_id = self._staged.next_id() if batch_id is None else batch_id
        loaded_files = self._ledger.read(
            self._staged.batch_ids(before=batch_id)
        ).filter("loaded")
        with scratch_scope():
            files = product_files(lines).join(
                loaded_files.select(*FILE_KEY, "loaded_rows"), FILE_KEY, "left"
            )
            files = materialize(files, "product-files")
            is_new = isnull("loaded_rows")
            if batch_id:
                changed_files = files.filter(~is_new).filter(
                    "header_text IS NULL OR data_lines != loaded_rows"
                )
                self._changed.write(
                    batch_id,
                    changed_files.select(*FILE_KEY, "loaded_rows", "data_lines"),
                )
            new_files = files.filter(is_new).drop("loaded_rows")
            parsed_lines = materialize(
                parse_product_lines(lines, new_files).drop("line_text"), "product-lines"
            )
            validated = _validate_files(parsed_lines, new_files)
            entries = _build_ledger_entries(
                _validate_folders(validated, loaded_files)
                if self._whole_folders
                else validated
            )
            ledger = self._ledger.write(
                batch_id, entries.withColumn("batch_id", lit(batch_id).cast("bigint"))
            )
            products = balanced_join(
                parsed_lines, ledger.filter("loaded"), FILE_KEY, "left_semi"
            )
            self._staged.write(batch_id, products.select("folder", *PRODUCT_TYPES))

    def changed_files(self) -> DataFrame:
        """Return loaded files that reappeared with extra lines or a different line count. Changes are not staged."""
        return self._changed.read().distinct()

    def products(self) -> DataFrame:
        """Return all typed product rows loaded so far, each with its delivery folder."""
        return self._staged.read()

    def ledger(self) -> DataFrame:
        """Return the latest entry per file. Rejected entries include the error's file, line and reason."""
        entries = self._ledger.read(self._staged.batch_ids()).drop("columns")
        return latest_per_key(entries, FILE_KEY, ["batch_id"])


def _validate_files(parsed_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add each file's first error, if any, as ``fault``, and its count of ``qualifying`` products."""
    line_error = when(
        col("reason").isNotNull(), struct("file_name", "line_no", "reason")
    )
    # Group by reason first so that the full scan of the lines uses a plain hash aggregate.
    file_stats = (
        parsed_lines.groupBy(*FILE_KEY, "reason")
        .agg(
            F.min("line_no").alias("line_no"),
            count_if(meets_standard(STANDARDS.bronze)).alias("qualifying"),
        )
        .groupBy(*FILE_KEY)
        .agg(
            F.min(line_error).alias("line_fault"),
            F.sum("qualifying").alias("qualifying"),
        )
    )
    return files.join(file_stats, FILE_KEY, "left").withColumn(
        "fault", coalesce(_header_error(), "line_fault")
    )


def _validate_folders(validated: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Treat column order mismatches as errors and propagate each folder's first error to all its files."""
    validated = materialize(validated, "product-file-faults")
    first_error = F.min(coalesce(_header_error(), "fault")).alias("fault")
    folder_errors = (
        check_column_order(validated, loaded_files).groupBy("folder").agg(first_error)
    )
    return balanced_join(validated.drop("fault"), folder_errors, "folder")


def _header_error() -> Column:
    status = col("header_status")
    return when(
        status != "ok",
        struct("file_name", lit(1).alias("line_no"), status.alias("reason")),
    )


def _build_ledger_entries(validated: DataFrame) -> DataFrame:
    is_valid = col("fault").isNull()
    return validated.select(
        *FILE_KEY,
        "columns",
        is_valid.alias("loaded"),
        when(is_valid, col("data_lines")).otherwise(0).alias("loaded_rows"),
        coalesce(when(is_valid, col("qualifying")), lit(0)).alias("qualifying_rows"),
        col("fault.file_name").alias("faulty_file"),
        col("fault.line_no").alias("faulty_line"),
        "fault.reason",
    )
