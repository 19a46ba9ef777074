from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, assert_true, col, lit, repeat, struct

from reelmill.runtime.scratch import (
    Checkpoint,
    checkpoint_and_clean_up,
    clear_scratch,
    materialize,
    measure,
    scratch_folder,
)
from reelmill.sinks import tables
from reelmill.sinks.tables import StoredTable
from tests.support import (
    NO_COALESCE_SETTINGS,
    as_multiset,
    frame,
    largest_task_share,
    list_scratch_tables,
    session_settings,
)

SCHEMA = "key string, value int"


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for ``scratch_folder``, since tests cannot start a cluster."""
    context = SimpleNamespace(master=master, applicationId="app", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda checkpoint_dir: setattr(
        context, "folder", checkpoint_dir
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session, "table").startswith("hdfs:///shared/reelmill-app-")


def test_scratch_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert (
        Path(scratch_folder(make_stub_session("local[2]", {}), "table"))
        .parents[1]
        .is_dir()
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session("yarn", {}), "table")


def test_clear_scratch_preserves_other_runs_in_checkpoint_dir(spark, tmp_path):
    (tmp_path / "reelmill-another-run").mkdir()
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialize(spark.range(3))
            assert len(list(tmp_path.iterdir())) == 2
            clear_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["reelmill-another-run"]


def test_checkpoint_measures_nested_strings_and_truncates_lineage(spark):
    df = spark.range(10).select(
        "id", array(struct(repeat(lit("é"), 500).alias("text"))).alias("nested")
    )
    checkpoint = Checkpoint(df, largest=F.max("id"))
    assert (checkpoint.rows, checkpoint.metrics) == (10, {"largest": 9})
    assert 10_000 < checkpoint.size_bytes == measure(df).size_bytes < 11_000
    assert checkpoint.frame.inputFiles()
    assert sorted(checkpoint.frame.collect()) == df.collect()


def test_checkpoint_and_clean_up_removes_intermediate_tables(spark):
    existing_df = materialize(spark.range(3))
    tables_before = list_scratch_tables(spark)
    result = checkpoint_and_clean_up(
        lambda: materialize(
            checkpoint_and_clean_up(lambda: materialize(existing_df)).frame
        )
    )
    assert len(list_scratch_tables(spark) ^ tables_before) == 1
    assert as_multiset(result.frame) == as_multiset(existing_df)


def test_tagged_append_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    for tag, value in [
        ("batch0", 1),
        ("batch0", 1),
        ("batch1", 2),
        (None, 3),
        (None, 3),
    ]:
        table.append(frame(spark, SCHEMA, [("a", value)]), tag)
    assert sorted(row.value for row in table.read().collect()) == [1, 2, 3, 3]


def test_failed_write_is_not_visible_and_existing_files_are_preserved(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(100).filter(
                assert_true(col("id") < 99, "disk on fire").isNull()
            )
        )
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert table.read().count() == 5
    assert files_before <= set(tmp_path.rglob("*"))


def test_upsert_replaces_all_rows_for_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_MAX_PARTIAL_WRITES", 2)
    table = StoredTable(spark, str(tmp_path), SCHEMA, key="key")
    table.replace(
        frame(spark, SCHEMA, [("a", 0), ("a", 0), ("kept", 0), ("kept", 0), (None, 0)])
    )
    for batch_id, key in enumerate("abacb", 1):
        for _attempt in range(2):
            table.upsert(frame(spark, SCHEMA, [(key, batch_id)]), f"batch{batch_id}")
    reader = StoredTable(spark, str(tmp_path))
    assert as_multiset(reader.read()) == as_multiset(
        [("a", 3), ("b", 5), ("c", 4), ("kept", 0), ("kept", 0), (None, 0)]
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


@pytest.mark.usefixtures("large_table_limits")
def test_upsert_merge_distributes_hot_key_across_tasks(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, key="key")
    ids_df = spark.range(6000, numPartitions=8)
    table.replace(
        ids_df.selectExpr(
            "if(id % 3 = 0, string(id), 'hot') AS key", "int(id) AS value"
        )
    )
    table.upsert(frame(spark, SCHEMA, [("3", 0)]))
    with session_settings(
        spark, {**NO_COALESCE_SETTINGS, "spark.sql.files.minPartitionNum": 8}
    ):
        assert table.read().count() == 6000
        assert largest_task_share(table.read()) < 0.2
