from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.tables import create_df
from tillworks.sources import store
from tillworks.sources.formats import FORMAT_OPTIONS, export_table, read_export
from tillworks.sources.store import StoredTable, UpsertTable
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize_with_count,
    get_shared_dir,
)


def create_key_value_df(spark, *rows):
    return create_df(spark, "key INT, value INT", list(rows))


def test_appends_and_metadata_persist_across_runs(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by=["key"])
    assert not table.exists
    table.replace(create_key_value_df(spark, (9, 9)), step=1, owner="a")
    table.replace(create_key_value_df(spark, (1, 1), (None, 2)))
    table.append(create_key_value_df(spark))
    table.append(create_key_value_df(spark, (1, 3)), step=2)

    reopened = StoredTable(spark, str(tmp_path))
    assert_same_rows(reopened.read(), [(1, 1), (None, 2), (1, 3)])
    assert reopened.notes == {"step": 2, "owner": "a"}


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(create_key_value_df(spark, (1, 1), (2, 0)))
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("value", 1 / F.col("value")))
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), [(1, 1), (2, 0)])


def test_stale_writer_cannot_commit(spark, tmp_path):
    writer = StoredTable(spark, str(tmp_path))
    stale_writer = StoredTable(spark, str(tmp_path))
    writer.replace(create_key_value_df(spark, (1, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.replace(create_key_value_df(spark, (2, 2)))


def test_purge_removes_only_stale_segments_from_current_run(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(create_key_value_df(spark, (1, 1)))
    [previous_run_segment] = (tmp_path / "data").iterdir()
    table = StoredTable(spark, str(tmp_path))
    table.replace(create_key_value_df(spark, (2, 2)))
    table.replace(create_key_value_df(spark, (3, 3)))
    assert table.purge() == [str(previous_run_segment)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/data").drop("segment"), [(1, 1), (3, 3)]
    )


def test_upsert_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_SEGMENTS", 2)
    table = UpsertTable(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("key").agg(F.max("value").alias("value")),
    )
    table.upsert(create_key_value_df(spark, (1, 1), (1, 5)))
    table.upsert(create_key_value_df(spark, (1, 2), (2, 2)))
    assert_same_rows(table.read(), [(1, 5), (2, 2)])
    table.upsert(create_key_value_df(spark, (2, 3)), step=3)
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), [(1, 5), (2, 3)])
    assert table.notes == {"step": 3}
    assert len(table.folders()) == 1


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
@pytest.mark.parametrize("name", ["products", "shop_events"])
def test_export_round_trip_is_lossless(spark, odd_dir, tmp_path, name, file_format):
    df = read_table(spark, odd_dir, name)
    export_table(df, f"{tmp_path}/export", file_format)
    assert_same_rows(
        read_export(spark, f"{tmp_path}/export", file_format, df.schema), df
    )


def test_materialize_writes_to_shared_dir(spark):
    df, n_rows = materialize_with_count(spark.range(5))
    assert n_rows == 5
    assert all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
