"""Tests for cleanup of scratch table data files and shuffle files."""

import time
from pathlib import Path
from urllib.parse import urlsplit

from cupel.sources.scratch import releasing_shuffles, scratch_table, temporary_table


def test_shuffle_files_are_deleted_after_table_write(spark):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*")
        }

    initial_files = list_shuffle_files()
    with releasing_shuffles(spark):
        scratch_df = scratch_table(spark.range(1000).repartition(4, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert scratch_df.count() == 1000


def test_temporary_table_deletes_only_its_own_directory(spark):
    with temporary_table(spark.range(10)) as temp_df:
        temp_dir = Path(urlsplit(temp_df.inputFiles()[0]).path).parent
        scratch_df = scratch_table(temp_df)
        assert temp_dir.exists()
    assert not temp_dir.exists()
    assert scratch_df.count() == 10
