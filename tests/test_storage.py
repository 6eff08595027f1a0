"""Tests for scratch folders and tables written incrementally in batches."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import assert_rows_equal
from tierscope.sources.literals import create_local_dataframe
from tierscope.storage.batches import BatchLog, KeyedTable
from tierscope.storage.workspace import materialize, scratch_scope, get_shared_folder


def get_input_folders(df):
    return {Path(urlparse(file).path).parent for file in df.inputFiles()}


def test_scratch_scope_uses_shared_folder_and_cleans_up_only_its_own_data(spark):
    (outer_dir,) = get_input_folders(materialize(spark.range(3), "outer"))
    with scratch_scope():
        (inner_dir,) = get_input_folders(materialize(spark.range(3), "inner"))
        (result_dir,) = get_input_folders(
            materialize(spark.range(3), "result", outlives_scope=True)
        )
        assert inner_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and result_dir.exists() and not inner_dir.exists()


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_keyed_table_keeps_latest_version_and_compacts_batches(spark, tmp_path):
    schema = "key string, version int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["version"], fold_every=3)
    batches = [
        [("a", 5, "newest"), (None, 1, "old")],
        [("b", 1, "only")],
        [(None, 2, "new")],
        [("c", 1, "first try")],
        [("a", 4, "late")],
    ]
    for batch_id, rows in zip([0, 1, 2, 3, 3], batches):
        table.upsert(batch_id, create_local_dataframe(spark, rows, schema))
    assert_rows_equal(
        table.read(), [("a", 5, "newest"), ("b", 1, "only"), (None, 2, "new")]
    )
    assert len(get_input_folders(table.read())) == 2
    assert table.next_id() == 4


def test_folder_count_is_bounded_and_last_batch_can_be_replayed(spark, tmp_path):
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], fold_every=4)
    for batch_id in [*range(40), 39]:
        table.upsert(
            batch_id, create_local_dataframe(spark, [(batch_id % 30, batch_id)], schema)
        )
        assert len(list(tmp_path.glob("*/batch-*"))) <= 2 + 2 * 4
    assert_rows_equal(table.read(), [(value % 30, value) for value in range(10, 40)])


def test_batch_from_previous_run_is_marked_superseded_but_not_deleted(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/batch-00000000")
    log = BatchLog(spark, str(tmp_path), "id bigint")
    for batch_id in (1, 2, 3):
        log.write_snapshot(batch_id, spark.range(1))
    assert log.batch_ids() == [0, 2, 3]
    assert [marker.parent.name for marker in tmp_path.glob("*/_SUPERSEDED")] == [
        "batch-00000000"
    ]
