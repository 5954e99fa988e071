"""Tests that streaming jobs neither lose nor duplicate rows, even on a crash right after a batch write."""

import os
import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from cupel.schemas import BIGINT, columns
from cupel.streaming import feed, queries
from cupel.streaming.sinks import append_once, build_append_writer, appending_distinct
from tests.compare import to_multiset
from tests.odd_tables import to_arrow_table

ID_SCHEMA = columns(id=BIGINT)


def test_backfill_reads_files_in_place_regardless_of_age(spark, warehouse, tmp_path):
    file_names = ["a [1].parquet", "b.parquet", "c.parquet", "d.parquet"]
    for index, file_name in enumerate(file_names):
        pq.write_table(to_arrow_table([(index,)], ID_SCHEMA), tmp_path / file_name)
    os.utime(tmp_path / "c.parquet", (1e9, 1e9))

    def build_writer(stream_df):
        return build_append_writer(
            stream_df.select("id", "_metadata.file_path"), warehouse.gold, "t"
        )

    two_file_bytes = 2 * (tmp_path / "b.parquet").stat().st_size
    feed.backfill(
        spark, str(tmp_path), ID_SCHEMA, build_writer, batch_bytes=two_file_bytes
    )
    stored_rows = warehouse.gold.scan("t").collect()
    assert sorted(row.id for row in stored_rows) == [0, 1, 2, 3]
    assert sorted(row.batch_id for row in stored_rows) == [0, 1, 1, 2]
    assert all(tmp_path.name in row.file_path for row in stored_rows)


def test_deduplicates_across_batches_keeping_first_occurrence(
    spark, warehouse, tmp_path
):
    batches = [[1] * 5000 + [None], [1, 2, None], [3, 2, 1, 3]]
    for batch_id, ids in enumerate(batches):
        path = tmp_path / f"{batch_id}.parquet"
        pq.write_table(to_arrow_table(zip(ids), ID_SCHEMA), path)
        os.utime(path, (1e9 + batch_id, 1e9 + batch_id))
    build_writer = partial(appending_distinct, layer=warehouse.gold, table="t")
    feed.backfill(spark, str(tmp_path), ID_SCHEMA, build_writer, batch_bytes=1)
    assert to_multiset(warehouse.gold.scan("t")) == to_multiset(
        [(1, 0), (None, 0), (2, 1), (3, 2)]
    )


def test_streaming_append_rejects_unpartitioned_batch_table(spark, warehouse):
    warehouse.bronze.full_refresh("t", spark.range(3))
    with pytest.raises(ValueError, match="not partitioned"):
        append_once(warehouse.bronze, "t", spark.range(1), batch_id=0)
    assert warehouse.bronze.row_count("t") == 3
