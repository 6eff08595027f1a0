"""Work folders that every executor can reach, inside the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tierscope.session import is_local
from tierscope.storage import files
from tierscope.storage.columnar import write_table

# Cleanup callbacks for each open scratch scope, outermost first.
_open_scopes: ContextVar[tuple[list, ...]] = ContextVar("open_scopes", default=())


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only a local session may fall back to a temporary one."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tierscope-"))
    return spark_context.getCheckpointDir()


def make_unique_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/tierscope/{purpose}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for output ``name``: under ``output_dir`` if given, otherwise a unique shared path."""
    return (
        f"{output_dir}/{name}" if output_dir else make_unique_folder_path(spark, name)
    )


def materialize(
    rows: DataFrame,
    purpose: str,
    outlives_scope: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``rows`` once, write them to a temporary Parquet table in shared storage and read it back.

    Unlike a cache, the table survives executor loss. It also has accurate size statistics, which Spark
    uses to decide whether to broadcast it. It is deleted when the enclosing ``scratch_scope`` exits, or
    on application exit if there is no scope. With ``outlives_scope``, cleanup is deferred to the parent
    scope, so the table can be returned from the current one.
    """
    scratch_path = make_unique_folder_path(rows.sparkSession, f"scratch/{purpose}")
    stored_df = write_table(rows, scratch_path, partition_by=partition_by)
    file_system, hadoop_path = files.resolve_hadoop_path(
        rows.sparkSession, scratch_path
    )
    scopes = _open_scopes.get()[:-1] if outlives_scope else _open_scopes.get()
    if scopes:
        scopes[-1].append(lambda: file_system.delete(hadoop_path, True))
    else:
        file_system.deleteOnExit(hadoop_path)
    return stored_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's ``materialize`` tables on exit, so they do not accumulate in long-running streams."""
    cleanup_callbacks = []
    token = _open_scopes.set((*_open_scopes.get(), cleanup_callbacks))
    try:
        yield
    finally:
        _open_scopes.reset(token)
        for cleanup in cleanup_callbacks:
            cleanup()
