"""Test upstream and downstream lineage lookups against a hand-calculated run."""

from __future__ import annotations

import pytest

from fumetrace import Archive, Calculation
from fumetrace.cli import main
from fumetrace.jobs.lineage import Lineage
from fumetrace.rules import WIPE
from tests.support import (
    export,
    login,
    reading,
    register,
    collect_sorted_tuples,
    write_archive,
)

LINES = export(
    1,
    reading("HIGH5", 5, nominal=5),
    # This standard fails and counts as 10, which still sets the calibration ceiling.
    reading("HIGH50", 30, nominal=50),
    reading("QCB-PVC", 1),
    reading("QCB-PVC", 2),
    reading("QC1-PVC", 101, nominal=100),
    reading("QC2-PVC", 50, nominal=100),
    # No passing spike uses this blank.
    reading("QCB-WIPE", 0),
    reading("1-001", 90, 1, 10),
    reading("1-001", 9, 10, 10),
    reading("1-002", 1, 1, 10),
    reading("1-003", 0.2, 1, 10),
    reading("1-004", 0.1, 1, 10),
    reading("2-001", 1, 1, 10),
    reading("2-002", 0, 1, 10),
    # Without a field blank, this sample has no result.
    reading("3-001", 1, 1, 10),
)
LOGINS = register(
    1,
    *(login(f"1-00{number}", is_blank=int(number > 2)) for number in (1, 2, 3, 4)),
    *(login(f"2-00{number}", 2, int(number > 1), WIPE) for number in (1, 2)),
    login("3-001", 3),
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    archive_dir = write_archive(
        tmp_path_factory.mktemp("lineage"), readings=LINES * 2, sample_logins=LOGINS * 2
    )
    assert main(["lineage", "--archive", archive_dir, "--output", archive_dir]) == 0
    return archive_dir


def test_usage_counts_dependent_results_per_reading(spark, folder, tmp_path):
    large_run_lineage = Lineage.store(
        Calculation(Archive(spark, folder), max_gathered_lines=1), str(tmp_path)
    )
    for lineage in (Lineage(spark, folder), large_run_lineage):
        assert collect_sorted_tuples(
            lineage.usage(),
            "row_seq",
            "used_as",
            "sample_id",
            "n_results",
            "n_orders",
            "n_above",
        ) == [
            (2, "ceiling", "HIGH50", 3, 2, 1),
            (3, "qc_blank", "QCB-PVC", 2, 1, 1),
            (5, "spike", "QC1-PVC", 2, 1, 1),
            (9, "reading", "1-001", 1, 1, 1),
            (10, "reading", "1-002", 1, 1, 0),
            (12, "field_blank", "1-004", 2, 1, 1),
            (13, "reading", "2-001", 1, 1, 0),
            (14, "field_blank", "2-002", 1, 1, 0),
        ]


def test_traces_order_to_source_readings_and_readings_to_affected_results(
    spark, folder, tmp_path
):
    (tmp_path / "doubted.csv").write_text("run_id,row_seq\n1,5\n1,5\n1,8\n1,14\n2,5\n")
    command = f"lineage --archive {folder} --output {folder} --order 2 --lines {tmp_path}/doubted.csv"
    assert main(command.split()) == 0
    upstream_df, downstream_df = (
        spark.read.parquet(f"{folder}/{name}")
        for name in ("lines_behind_2", "affected_results")
    )
    expected = [(2, "ceiling", "30"), (13, "reading", "1"), (14, "field_blank", "0")]
    assert (
        collect_sorted_tuples(upstream_df, "row_seq", "used_as", "conc_calib")
        == expected
    )
    expected = [
        (5, "spike", "1-001", 8.99),
        (5, "spike", "1-002", 0.09),
        (14, "field_blank", "2-001", 10),
    ]
    assert (
        collect_sorted_tuples(
            downstream_df, "row_seq", "used_as", "sample_number", "result"
        )
        == expected
    )
    assert (
        Lineage(spark, folder)
        .lines_behind(3, Archive(spark, folder)["readings"])
        .collect()
        == []
    )
