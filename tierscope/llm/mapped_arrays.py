"""Broadcast large arrays as memory-mapped files, with one copy per executor.

A broadcast variable is stored on the executor's heap and unpickled again by every Python worker. Here Spark
distributes a file to each executor instead, and all its workers memory-map the same pages.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tierscope.storage import files
from tierscope.storage.workspace import make_unique_folder_path


@dataclass(frozen=True)
class MappedArray:
    """Handle to an array file available on every executor, including executors that start later."""

    file_name: str
    dtype: type

    def open(self) -> np.ndarray:
        """Memory-map the array read-only. Call this from within a task."""
        path = Path(SparkFiles.get(self.file_name))
        if not path.exists():
            # An isolated session has its own subdirectory, but application files are in the parent directory.
            path = path.parents[1] / self.file_name
        return np.frombuffer(pa.memory_map(str(path)).read_buffer(), self.dtype)


def broadcast_array(
    spark: SparkSession, chunks: Iterable[bytes | np.ndarray], dtype: type
) -> MappedArray:
    """Concatenate the chunks into a file and distribute it to all executors. The caller must check their size first."""
    scratch_path = make_unique_folder_path(spark, "scratch/array")
    uri = files.to_qualified_uri(spark, scratch_path)
    file_system, path = fs.FileSystem.from_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(path) as file:
        for chunk in chunks:
            file.write(chunk)
    hadoop_file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_path)
    hadoop_file_system.deleteOnExit(hadoop_path)
    spark.sparkContext.addFile(uri)
    return MappedArray(hadoop_path.getName(), dtype)
