"""Test run-partitioned tables and versioned tables."""

from __future__ import annotations

import pyarrow as pa
import pytest

from fumetrace import schemas
from fumetrace.distributed.joins import RUN_BLOCK_BITS
from fumetrace.sources import revisions
from fumetrace.sources.revisions import AppendOnlyTable, KeyedTable
from fumetrace.sources.run_tables import RunRanges, read_by_run, write_by_run
from tests.support import collect_sorted_tuples

NOTES_SCHEMA = schemas.table(run_id=schemas.LONG, note=schemas.TEXT)
DISTANT_BLOCK_RUN_ID = 5 << RUN_BLOCK_BITS


def make_notes_df(spark, *rows):
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(NOTES_SCHEMA.names)
    }
    return spark.createDataFrame(pa.table(columns), NOTES_SCHEMA)


def collect_notes(df):
    return collect_sorted_tuples(df, "run_id", "note")


def test_read_by_run_prunes_other_partitions(spark, tmp_path):
    path = tmp_path / "table"
    write_by_run(
        make_notes_df(
            spark, (-1, "a"), (1, "b"), (2, "c"), (DISTANT_BLOCK_RUN_ID, "d")
        ),
        str(path),
    )
    for file in (path / "run_block=5").glob("*.parquet"):
        file.write_text("Overwritten on purpose: opening this file would fail.")
    assert collect_notes(
        read_by_run(spark, str(path), NOTES_SCHEMA, RunRanges.of(-1, 2))
    ) == [(-1, "a"), (2, "c")]


def test_ranges_exclude_gap_between_old_run_and_latest_runs(spark):
    runs_df = spark.range(90_000, 90_500).union(spark.range(100, 101)).toDF("run_id")
    assert RunRanges.covering(runs_df).ranges == ((100, 100), (90_000, 90_499))


@pytest.mark.parametrize("count", [0, 40, 9000])
def test_bounded_number_of_ranges_covers_scattered_runs(spark, count):
    runs_df = spark.range(count).selectExpr(
        "if(id = 0, -9223372036854775808, xxhash64(id)) AS run_id"
    )
    run_ranges = RunRanges.covering(runs_df)
    assert len(run_ranges.ranges) <= 16
    assert run_ranges.select(runs_df).count() == count


def test_revision_replaces_and_deletes_only_matching_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["run_id"])
    assert collect_notes(table.read()) == []
    table.replace(
        make_notes_df(spark, (1, "a"), (1, "b"), (2, "c"), (DISTANT_BLOCK_RUN_ID, "d"))
    )
    table.replace(make_notes_df(spark, (1, "e")))
    table.replace(make_notes_df(spark), keys=make_notes_df(spark, (2, "")))
    assert collect_notes(table.read()) == [(1, "e"), (DISTANT_BLOCK_RUN_ID, "d")]
    assert collect_notes(table.read(RunRanges.of(1, 2), before=2)) == [
        (1, "e"),
        (2, "c"),
    ]


def test_committed_revision_is_not_rewritten(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), NOTES_SCHEMA)
    for revision, note in ((0, "a"), (0, "again"), (1, "b")):
        table.append(make_notes_df(spark, (1, note)), revision)
    assert collect_notes(table.read()) == [(1, "a"), (1, "b")]


def test_uncommitted_write_is_never_read(spark, tmp_path, monkeypatch):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    table = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["run_id"])
    table.replace(make_notes_df(spark, (1, "a"), (2, "b")))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(revisions, "touch", raise_interrupt)
        table.replace(make_notes_df(spark, (1, "half"), (2, "half")))
    table.replace(make_notes_df(spark, (1, "c")))
    assert collect_notes(table.read()) == [(1, "c"), (2, "b")]


def test_compaction_changes_input_files_but_preserves_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["run_id"])
    table.replace(make_notes_df(spark, (1, "a"), (2, "b"), (3, "c")))
    table.replace(make_notes_df(spark, (1, "d")))
    table.compact()
    table.replace(make_notes_df(spark, (2, "e")))
    assert collect_notes(table.read()) == [(1, "d"), (2, "e"), (3, "c")]
    assert not any("attempt=0-" in file for file in table.read().inputFiles())
    assert collect_notes(table.read(before=1)) == [(1, "a"), (2, "b"), (3, "c")]
