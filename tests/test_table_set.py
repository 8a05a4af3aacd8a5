"""Tests for atomic multi-table commits with TableSet."""

import shutil
from pathlib import Path

import pytest

from faturix.sources.table_set import COMPACTION_INTERVAL, TableSet, publish_table
from tests.support.build import list_stored_files


def ids(df):
    return sorted(row.id for row in df.collect())


def test_changes_are_visible_only_after_publish_with_snapshot_isolation(
    spark, tmp_path
):
    location = str(tmp_path)
    snapshot_df = publish_table(spark.range(2), location, "numbers")

    writer = TableSet(spark, location)
    writer.replace("numbers", spark.range(5, 6))
    writer.append("others", spark.range(1))
    assert ids(TableSet(spark, location).read("numbers")) == [0, 1]
    with pytest.raises(FileNotFoundError):
        TableSet(spark, location).read("others")

    writer.publish()
    assert ids(TableSet(spark, location).read("numbers")) == [5]
    assert ids(snapshot_df) == [0, 1]
    assert [Path(folder).name for folder in writer.unused_folders()] == [
        Path(snapshot_df.inputFiles()[0]).parent.name
    ]


def test_second_concurrent_writer_fails_to_publish(spark, tmp_path):
    writers = [TableSet(spark, str(tmp_path)) for _ in range(2)]
    for row_count, writer in enumerate(writers, start=1):
        writer.append("numbers", spark.range(row_count))
    writers[0].publish()
    with pytest.raises(FileExistsError):
        writers[1].publish()
    assert ids(TableSet(spark, str(tmp_path)).read("numbers")) == [0]


def test_rewrites_only_folders_with_matching_rows_and_retains_old_files(
    spark, tmp_path
):
    tables = TableSet(spark, str(tmp_path / "a b+[c]"))
    tables.append("numbers", spark.range(0, 3))
    tables.append("numbers", spark.range(3, 6))
    (unmatched_path, matched_path), files_before = tables.paths(
        "numbers"
    ), list_stored_files(tables.location)

    tables.rewrite_without("numbers", spark.range(3, 5))
    assert ids(tables.read("numbers")) == [0, 1, 2, 5]
    retained_path, new_path = tables.paths("numbers")
    assert (
        retained_path == unmatched_path
        and new_path != matched_path
        and Path(new_path.removeprefix("file:")).is_dir()
    )
    assert files_before < list_stored_files(tables.location)


def test_small_batches_are_compacted_periodically(spark, tmp_path):
    version_count = COMPACTION_INTERVAL + 2
    for index in range(version_count):
        tables = TableSet(spark, str(tmp_path))
        tables.append("numbers", spark.range(index, index + 1, numPartitions=1))
        tables.publish()

    tables = TableSet(spark, str(tmp_path))
    assert (tables.version, len(tables.paths("numbers"))) == (version_count, 3)
    assert ids(tables.read("numbers")) == list(range(version_count))


def test_copied_table_set_reads_from_new_location(spark, tmp_path):
    publish_table(spark.range(2), str(tmp_path / "here"), "numbers")
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    copied_df = TableSet(spark, str(tmp_path / "there")).read("numbers")
    assert ids(copied_df) == [0, 1]
    assert all("/there/" in path for path in copied_df.inputFiles())
