"""Tests for output tables and working storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from demandlens.parallel import run_in_parallel
from demandlens.sources import workspace
from demandlens.sources.folding import (
    COMPACTION_THRESHOLD,
    MergeSpec,
    count_folders_to_compact,
)
from demandlens.sources.stores import DocumentStore, Served, open_monthly_table
from demandlens.sources.table import Table, among, no_partition
from tests.builders import frame, month, values


def make_monthly_df(spark, *rows):
    return frame(
        spark, "month date, amount int", [(month(offset), x) for offset, x in rows]
    )


@pytest.fixture
def table(spark, tmp_path):
    monthly_table = open_monthly_table(spark, str(tmp_path))
    monthly_table.overwrite(
        make_monthly_df(spark, (-3, 1), (-2, 2), (-1, 3)), marks={"step": 1}
    )
    return monthly_table


def reopen_table(table):
    return open_monthly_table(table.spark, table.location.path)


def test_replace_affects_only_target_partitions(spark, table):
    table.replace(make_monthly_df(spark, (-1, 30)), also=among([(str(month(-2)),)]))
    assert values(reopen_table(table).read(), "month", "amount") == [
        (month(-3), 1),
        (month(-1), 30),
    ]
    assert len(table.superseded_folders()) == 2


def test_superseded_folders_exclude_live_data_when_opened_without_partition_spec(
    spark, table
):
    table.replace(make_monthly_df(spark, (-1, 30)))
    (superseded,) = Table(spark, table.location.path).superseded_folders()
    assert not any(superseded in file_uri for file_uri in table.read().inputFiles())


def test_write_with_mismatched_partitioning_is_rejected(spark, table):
    with pytest.raises(ValueError, match="partitioned by"):
        Table(spark, table.location.path).append(make_monthly_df(spark, (0, 4)))
    assert values(reopen_table(table).read(), "amount") == [1, 2, 3]


def test_reader_keeps_its_snapshot_after_overwrite(spark, table):
    old_df = table.read()
    table.overwrite(old_df.withColumn("amount", F.col("amount") * 10))
    assert (values(old_df, "amount"), values(table.read(), "amount")) == (
        [1, 2, 3],
        [10, 20, 30],
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "amount", F.raise_error(F.lit("lost")).cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df, marks={"step": 2})
    assert values(reopen_table(table).read(), "amount") == [1, 2, 3]
    assert reopen_table(table).marks == {"step": 1}


def test_conflicting_write_is_rejected(spark, table):
    reopen_table(table).append(make_monthly_df(spark, (0, 4)))
    with pytest.raises(FileExistsError):
        table.append(make_monthly_df(spark, (0, 5)))
    assert values(reopen_table(table).read(), "amount") == [1, 2, 3, 4]


def test_old_files_are_read_with_the_widened_schema(spark, table):
    table.append(
        frame(spark, "month date, amount double, note string", [(month(0), 0.5, "new")])
    )
    assert values(reopen_table(table).read(), "amount", "note")[:2] == [
        (0.5, "new"),
        (1.0, None),
    ]


def test_add_merges_into_matching_partitions_including_null(spark, tmp_path):
    table = open_monthly_table(spark, str(tmp_path))
    merge_spec = MergeSpec(["amount"])
    table.add(make_monthly_df(spark, (-3, 1), (-2, 2), (-1, 3)), merge_spec)
    original_files = set(table.read().inputFiles())
    for _ in range(2):
        table.add(
            frame(spark, "month date, amount int", [(month(-1), 10), (None, 7)]),
            merge_spec,
        )
    assert values(table.read(), "amount") == [1, 2, 14, 23]
    assert original_files <= set(table.read().inputFiles())


def test_empty_table_preserves_schema(spark, tmp_path, table):
    for empty_table in (
        open_monthly_table(spark, f"{tmp_path}/a b"),
        Table(spark, f"{tmp_path}/plain"),
    ):
        assert not empty_table.exists
        empty_table.overwrite(make_monthly_df(spark))
        assert (empty_table.read().columns, empty_table.read().count()) == (
            ["month", "amount"],
            0,
        )
    assert table.read(no_partition).count() == 0


def test_reading_an_unwritten_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_deltas_are_merged_and_compacted_without_rewriting_large_base(spark, tmp_path):
    table = open_monthly_table(spark, str(tmp_path))
    merge_spec = MergeSpec(["amount"], {"twice": "2 * amount"})

    def add_rows(num_keys: int) -> None:
        df = spark.range(num_keys).select(F.lit(month(0)), F.md5(F.bin("id")), F.lit(1))
        table.add(df.toDF("month", "key", "amount"), merge_spec)

    add_rows(5000)
    base_files = set(table.read().inputFiles())
    for _ in range(COMPACTION_THRESHOLD):
        add_rows(1)
    files = set(reopen_table(table).read().inputFiles())
    assert base_files < files and len(files - base_files) == 1
    assert values(reopen_table(table).read(), "twice") == [2] * 4999 + [
        2 * (COMPACTION_THRESHOLD + 1)
    ]


def test_compaction_keeps_folder_count_and_write_amplification_logarithmic():
    sizes, rewritten_size = [], 0
    for _ in range(10_000):
        sizes.append(1)
        if count := count_folders_to_compact(sizes):
            sizes[-count:] = [sum(sizes[-count:])]
            rewritten_size += sizes[-1]
        assert len(sizes) <= COMPACTION_THRESHOLD + 14
    assert rewritten_size <= 14 * 10_000


def test_publish_upserts_documents_and_lookup_prunes_buckets(spark, tmp_path):
    def publish(ids, text):
        documents_df = frame(
            spark, "portfolio_id long, document string", [(n, text) for n in ids]
        )
        DocumentStore(spark, str(tmp_path)).publish(
            documents_df, Served.of(documents_df)
        )

    publish([1], "alone")
    publish(range(-100, 100), "first")
    publish([-7], "second")
    store = DocumentStore(spark, str(tmp_path))
    assert values(store.read(), "document") == ["first"] * 199 + ["second"]
    assert values(store.document(-7), "document") == ["second"]
    assert len(store.document(-7).inputFiles()) < len(store.read().inputFiles())


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file_uri,) = workspace.materialize(
        make_monthly_df(spark, (0, 1)), "copy"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_uri


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(
        workspace, "SHARED_FOLDER_SETTING", "spark.demandlens.unsetForThisTest"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert workspace.new_shared_path(spark, "work").startswith("file://")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.new_shared_path(spark, "work")


def test_scratch_space_removes_only_files_created_in_its_scope(spark):
    def materialize_sample() -> Path:
        (file_uri,) = workspace.materialize(
            make_monthly_df(spark, (0, 1)), "copy"
        ).inputFiles()
        return Path(file_uri.removeprefix("file://"))

    existing_path = materialize_sample()
    with workspace.scratch_space(spark):
        scratch_paths = [
            materialize_sample(),
            *run_in_parallel(spark, materialize_sample),
        ]
    assert existing_path.exists() and materialize_sample().exists()
    assert not any(path.exists() for path in scratch_paths)
