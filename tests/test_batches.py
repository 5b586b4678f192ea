"""Tests for batch storage: history, open rows, uncommitted batches and concurrent writers."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from runledger.plans.chunks import ChunkIndex
from runledger.schemas import BIGINT, CHUNK_MESSAGES, STRING, columns
from runledger.sources import files
from runledger.sources.batches import BatchFolder, TableSpec
from runledger.sources.tables import Tables
from tests.support.compare import collect_tuples
from tests.support.rows import chunk, create_df, write_tables
from tests.support.settings import configured
from tests.support.work import work_done

ROW_SCHEMA = columns(id=BIGINT, value=STRING)


@pytest.fixture
def store(spark, output):
    def make_seed_df():
        return create_df(spark, ROW_SCHEMA, [(1, "outside")])

    tables = {
        "state": TableSpec(ROW_SCHEMA, ("id",), initial=make_seed_df),
        "log": TableSpec(ROW_SCHEMA, earlier=make_seed_df),
    }
    return BatchFolder(spark, output, tables)


def write(store, *rows):
    with store.batch() as batch:
        df = create_df(store.spark, ROW_SCHEMA, rows)
        batch.write("log", df)
        batch.write("state", df.withColumn("open", F.col("value") == "open"))


def test_keyed_tables_upsert_and_unkeyed_tables_append(spark, store):
    assert (
        collect_tuples(store.read("state"))
        == collect_tuples(store.read("log"))
        == [(1, "outside")]
    )
    write(store, (2, "a"), (3, "a"))
    old_snapshot = store.snapshot()
    write(store, (3, "b"))

    new_snapshot = BatchFolder(spark, store.root, store.tables).snapshot()
    assert collect_tuples(new_snapshot.read("state")) == [(2, "a"), (3, "b")]
    keys_df = create_df(spark, "id bigint", [(1,), (3,), (3,), (4,)])
    assert collect_tuples(new_snapshot.read("state", keys_df)) == [(3, "b")]
    assert collect_tuples(new_snapshot.read("log", keys_df)) == [
        (1, "outside"),
        (3, "a"),
        (3, "b"),
    ]
    assert collect_tuples(old_snapshot.read("state")) == [(2, "a"), (3, "a")]


def test_each_batch_overwrites_open_rows(store):
    write(store, (2, "open"), (3, "open"), (4, "closed"))
    write(store, (2, "closed"), (3, "open"), (4, "open"))
    snapshot = store.snapshot()
    assert collect_tuples(snapshot.open_rows("state")) == [(3, "open"), (4, "open")]
    assert collect_tuples(snapshot.read("state")) == [
        (2, "closed"),
        (3, "open"),
        (4, "open"),
    ]
    write(store)
    assert collect_tuples(store.snapshot().open_rows("state")) == []


def test_partially_written_batch_is_not_committed(spark, store):
    with pytest.raises(OSError), store.batch() as batch:
        batch.write("log", create_df(spark, ROW_SCHEMA, [(9, "lost")]))
        batch.notes["lost"] = True
        raise OSError
    write(store, (2, "kept"))
    assert collect_tuples(store.read("log")) == [(1, "outside"), (2, "kept")]
    assert store.snapshot().notes == {}


def test_write_casts_rows_to_declared_schema(spark, store):
    with store.batch() as batch:
        batch.write("state", spark.sql("SELECT NULL AS value, 1 AS id"))
    assert collect_tuples(store.read("state")) == [(1, None)]


def test_replayed_micro_batch_is_skipped(spark, tmp_path, output):
    index = ChunkIndex(Tables(spark, write_tables(tmp_path)), output)
    for seq, batch_name, expected_count in [
        (1, "stream:0", 1),
        (2, "stream:0", None),
        (3, "other:0", 1),
    ]:
        chunks_df = create_df(spark, CHUNK_MESSAGES, [chunk(seq, seq)])
        assert index.apply_prepared(chunks_df, batch_name) == expected_count


def test_commit_fails_if_concurrent_writer_commits_first(spark, store):
    with pytest.raises(FileExistsError), store.batch() as batch:
        batch.write("state", create_df(spark, ROW_SCHEMA, [(2, "mine")]))
        write(BatchFolder(spark, store.root, store.tables), (2, "rival"))
    assert collect_tuples(store.read("state")) == [(2, "rival")]


def test_point_lookup_avoids_full_history_scan(spark, store):
    with store.batch() as batch:
        batch.write(
            "state",
            spark.range(400_000, numPartitions=1).withColumn("value", F.lit("a")),
        )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        with work_done(spark) as metrics:
            actual = collect_tuples(
                store.snapshot().read(
                    "state", create_df(spark, "id bigint", [(123_456,)])
                )
            )
    assert actual == [(123_456, "a")] and metrics.rows_read < 40_000


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    scratch_dir = files.create_scratch_dir(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(checkpoint_dir) and files.exists(spark, scratch_dir)


def test_atomic_create_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note")
    files.create_file_atomically(spark, path, b"first")
    with pytest.raises(FileExistsError):
        files.create_file_atomically(spark, path, b"second")
    assert Path(path).read_text() == files.read_text(spark, path) == "first"
