"""Test per-file overhead when processing many small files. All file contents are synthetic."""

from datetime import datetime

from reelmill.sources.csv_files import read_columns, stream_records
from reelmill.sources.deliveries import unpack_deliveries
from reelmill.streaming import job
from tests.support import as_multiset, frame


def test_unpack_deliveries_writes_exactly_one_file_per_delivery(spark, tmp_path):
    contents_by_id = {1: "id\r\né", 2: "", -3: 'id\n"a\nb"\n'}
    rows = [
        (file_id, datetime(2024, 1, 31, 9, 15), text)
        for file_id, text in contents_by_id.items()
    ]
    unpack_deliveries(frame(spark, "title_files", rows), str(tmp_path / "new landing"))
    files = [
        (file.parent.name, file.read_bytes().decode())
        for file in tmp_path.rglob("*")
        if file.is_file()
    ]
    assert as_multiset(files) == as_multiset(
        (f"delivery=2024-01-31T09_15_00@{file_id}", text + "\n")
        for file_id, text in contents_by_id.items()
    )


def test_stream_on_cluster_lists_files_with_one_task_per_core(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(job, "is_single_machine", lambda _: False)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.csv").write_text("id\n1\n")
    observed_parallelism = []

    def record_parallelism(batch_df, _):
        observed_parallelism.append(
            int(
                batch_df.sparkSession.conf.get(
                    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
                )
            )
        )

    lines_df = stream_records(spark, str(tmp_path / "in"), ["id"], 1).lines
    job.StreamJob(
        lines_df, "append", str(tmp_path / "out"), record_parallelism, lambda: None
    ).catch_up()
    assert observed_parallelism == [spark.sparkContext.defaultParallelism]


def test_small_files_are_read_with_at_most_two_partitions_per_core(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for i in range(100 * num_cores):
        (tmp_path / f"{i}.csv").write_text(f'id,text\n{i},"a\nb"\n')
    records_df = read_columns(spark, str(tmp_path), ["id", "text"])
    assert records_df.rdd.getNumPartitions() <= 2 * num_cores
    assert as_multiset(records_df) == as_multiset(
        (str(i), "a\nb") for i in range(100 * num_cores)
    )
