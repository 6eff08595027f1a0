"""Columnar tables that are treated as missing until committed, and a staging layer built on them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, when

from tierscope.storage import files

PARQUET = "parquet"


def is_write_complete(
    spark: SparkSession, path: str, table_format: str = PARQUET
) -> bool:
    """Return whether a write to ``path`` committed. An interrupted write leaves files but no commit marker."""
    if table_format == "delta":
        return bool(files.glob(spark, f"{path}/_delta_log/*.json"))
    return files.exists(spark, f"{path}/_SUCCESS")


def create_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that overwrites the whole target and adds a success marker, regardless of cluster defaults."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def write_table(
    rows: DataFrame,
    path: str,
    table_format: str = PARQUET,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    create_overwrite_writer(rows).format(table_format).partitionBy(*partition_by).save(
        path
    )
    reader = rows.sparkSession.read.format(table_format)
    return (reader if table_format == "delta" else reader.schema(rows.schema)).load(
        path
    )


def write_split(
    rows: DataFrame, path: str, quarantine: Column
) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` to the ``status=clean`` and ``status=quarantined`` partitions under ``path``.

    Both are written in a single pass and commit, so every row ends up in exactly one of them. The
    partitions are read back and returned as ``(clean_df, quarantined_df)``.
    """
    status = when(quarantine, "quarantined").otherwise("clean")
    stored_df = write_table(
        rows.withColumn("status", status), path, partition_by=["status"]
    )
    clean_df, quarantined_df = (
        stored_df.filter(col("status") == name) for name in ("clean", "quarantined")
    )
    return clean_df.drop("status"), quarantined_df.drop("status")


@dataclass(frozen=True)
class VersionedTable:
    """A table that is replaced atomically, so readers never find it missing or partially written.

    The first version is stored at ``path`` and later ones at ``path.2``, ``path.3`` and so on. The latest
    committed version is the current one. Earlier versions are retained, since jobs may still be reading them.
    """

    spark: SparkSession
    path: str
    table_format: str = PARQUET

    def current(self) -> DataFrame | None:
        """Read the latest committed version, or return None if there is none."""
        versions = self._finished()
        return (
            self.spark.read.format(self.table_format).load(self._path_of(versions[-1]))
            if versions
            else None
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write the next version and read it back. A failed write leaves the table unchanged."""
        return write_table(
            rows, self._path_of(max(self._finished(), default=0) + 1), self.table_format
        )

    def superseded(self) -> list[str]:
        """Return the paths of earlier versions, which their owner may delete."""
        return [self._path_of(version) for version in self._finished()[:-1]]

    def _finished(self) -> list[int]:
        suffixes = (
            folder.rpartition(".")[2]
            for folder in files.glob(self.spark, f"{files.escape_glob(self.path)}.*")
        )
        versions = [1, *sorted(int(suffix) for suffix in suffixes if suffix.isdigit())]
        return [
            version
            for version in versions
            if is_write_complete(self.spark, self._path_of(version), self.table_format)
        ]

    def _path_of(self, version: int) -> str:
        return self.path if version == 1 else f"{self.path}.{version}"


@dataclass(frozen=True)
class Staging:
    """Settings for staging parsed inputs as columnar tables that later runs can reuse.

    Attributes:
        enabled: Stage parsed inputs. If False, existing staged tables are still read but none are written.
        refresh: Reparse even if a staged table exists. The old table stays in use until the new one commits.
        table_format: Any columnar format available on the cluster, such as 'parquet', 'orc' or 'delta'.
        clustered: Cluster staged customers and products by block. This costs one shuffle and lets
            later single-state runs skip the data of all other states.
    """

    enabled: bool = True
    refresh: bool = False
    table_format: str = PARQUET
    clustered: bool = True

    def read_through(
        self, spark: SparkSession, path: str, parse: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the staged table at ``path``, or call ``parse`` and stage its result if staging is enabled.

        Unless ``refresh`` is set, only a missing or uncommitted table falls back to ``parse``. A committed
        table that cannot be read raises an error, so that corruption is not silently masked.
        """
        table = VersionedTable(spark, path, self.table_format)
        if not self.refresh and (staged_df := table.current()) is not None:
            return staged_df
        return table.replace(parse()) if self.enabled else parse()
