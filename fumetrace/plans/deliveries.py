"""Queries that ingest files, export files or maintain stored tables."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fumetrace.calculation import Calculation
from fumetrace.distributed.scratch import create_scratch_dir
from fumetrace.jobs.amendments import AmendedRegister, AmendedReport
from fumetrace.jobs.audit_trail import write_versions
from fumetrace.jobs.backfill import Backfill
from fumetrace.jobs.certificates import flatten_certificates, issue_certificates
from fumetrace.jobs.data_release import release_results
from fumetrace.jobs.files import (
    catalog_limits,
    explode_extra_cells,
    load_files,
    load_pairs,
    report_folder,
)
from fumetrace.jobs.reanalysis import plan_reanalysis
from fumetrace.jobs.report import deliver_report, store_qc_tables, store_report
from fumetrace.jobs.retirement import Retirement, init_live_archive
from fumetrace.schemas import REPORT, REPORT_KEY
from fumetrace.sources import folders, inbox
from fumetrace.sources.archive import Archive
from fumetrace.sources.config_files import write_configuration
from fumetrace.sources.results_csv import read_results

REPORT_DATE = date(2026, 1, 15)
BACKFILL_BATCHES = 3
IDLE_CUTOFF = datetime(2025, 7, 1)


def _stage_input_files(spark: SparkSession, folder: str) -> str:
    """Return a scratch directory with the current inbox files in `input` and the configuration CSVs in `config`."""
    archive = Archive(spark, folder)
    work_dir = create_scratch_dir(spark)
    folders.unpack_inbox(archive["inbox_files"], f"{work_dir}/input")
    write_configuration(archive, f"{work_dir}/config")
    return work_dir


def _load_archive(spark: SparkSession, folder: str) -> Archive:
    work_dir = _stage_input_files(spark, folder)
    return load_pairs(
        spark, f"{work_dir}/input", f"{work_dir}/config", f"{work_dir}/archive"
    )


def inbox_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each submitted run's current export and register files, and whether the run can be processed."""
    return inbox.pair_files(inbox.validate_files(Archive(spark, folder)["inbox_files"]))


def scan_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a directory of runs and return the status and record count of each current export and register file."""
    input_dir = f"{create_scratch_dir(spark)}/input"
    folders.unpack_inbox(Archive(spark, folder)["inbox_files"], input_dir)
    return inbox.count_records(
        inbox.read_records(inbox.validate_files(folders.scan_runs(spark, input_dir)))
    )


def load_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw readings from the current export files, regardless of layout, numbered in file order."""
    return load_files(
        Archive(spark, folder)["inbox_files"], inbox.EXPORT, create_scratch_dir(spark)
    ).drop("export_extras")


def load_register_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the current register files as typed rows, preserving free-text fields."""
    return load_files(
        Archive(spark, folder)["inbox_files"], inbox.REGISTER, create_scratch_dir(spark)
    ).drop("register_extras")


def limits_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return every reportable element and compound with its limits, as read from the configuration files."""
    work_dir = create_scratch_dir(spark)
    write_configuration(Archive(spark, folder), f"{work_dir}/config")
    return catalog_limits(spark, f"{work_dir}/config", f"{work_dir}/output")


def exposure_report_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline from CSV input to dated results for the runs in the inbox."""
    work_dir = _stage_input_files(spark, folder)
    report = report_folder(
        spark,
        f"{work_dir}/input",
        f"{work_dir}/config",
        f"{work_dir}/output",
        REPORT_DATE,
    )
    columns = """order_id sample_number customer_sample_number is_blank matrix total_ug recovery qc_passed blank_ug
        loq_per_sample not_detected result units tlv_ratio""".split()
    return report.selectExpr(*REPORT_KEY, *columns)


def qc_tables_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the submitted runs into an archive and union their ceilings, spike recoveries and best low standards."""
    archive = _load_archive(spark, folder)
    stat_columns = "recovery sd_recovery qc_uncertainty qc_passed".split()
    columns_by_table = {
        "calibration_ceilings": ["n_standards AS n_checked", "n_passed", "ceiling"],
        "qc_recovery_stats": [
            "n_spikes AS n_checked",
            "matrix",
            "n_passed",
            *stat_columns,
        ],
        "best_low_standards": [
            "n_acceptable AS n_passed",
            "recovery",
            "row_seq",
            "nominal",
            "loq",
        ],
    }
    qc_tables = (
        df.selectExpr(
            "run_id", f"'{name}' AS qc_table", "analyte", *columns_by_table[name]
        )
        for name, df in store_qc_tables(archive, archive.folder).items()
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), qc_tables
    )
    key_columns = ["run_id", "qc_table", "analyte", "matrix"]
    return combined.selectExpr(*key_columns, f"* EXCEPT ({', '.join(key_columns)})")


def archive_extra_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values of unrecognised export and register columns from a loaded archive's stored report."""
    return explode_extra_cells(
        store_report(_load_archive(spark, folder), create_scratch_dir(spark))
    )


def results_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the archive's report as dated, gzip-compressed CSV files and read them back."""
    work_dir = create_scratch_dir(spark)
    deliver_report(Archive(spark, folder), work_dir, REPORT_DATE, gzip=True)
    string_columns = """sample_number customer_sample_number requested_test is_blank dilution qc_passed not_detected
        blank_failed units ceiling total_ug result tlv_ratio""".split()
    key_exprs = (
        f"cast({name} AS {REPORT[name].dataType.simpleString()})" for name in REPORT_KEY
    )
    return read_results(spark, work_dir, REPORT_DATE).selectExpr(
        *key_exprs, *string_columns
    )


def archive_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the report in batches, stopping and resuming before the last batch, and return the manifest."""
    archive = Archive(spark, folder)
    work_dir = create_scratch_dir(spark)
    Backfill(archive, work_dir).run(BACKFILL_BATCHES, stop_after=BACKFILL_BATCHES - 1)
    return Backfill(archive, work_dir).run(BACKFILL_BATCHES)


def merge_register_amendments(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late, duplicate and out-of-order amendments into the stored register and return it."""
    archive = Archive(spark, folder)
    register = AmendedRegister(archive, create_scratch_dir(spark))
    register.merge(archive["login_amendments"])
    return register.read()


def reissue_amended_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results that must be reissued to customers because the register was amended."""
    archive = Archive(spark, folder)
    return AmendedReport(archive, create_scratch_dir(spark)).reissue(
        archive["login_amendments"]
    )


def register_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of each register row, with validity periods and changes."""
    return write_versions(Archive(spark, folder), create_scratch_dir(spark))


def order_certificates(spark: SparkSession, folder: str) -> DataFrame:
    """Issue one certificate per order and return the entries read back from the documents."""
    return flatten_certificates(
        issue_certificates(Archive(spark, folder), create_scratch_dir(spark))
    )


def reanalysis_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch samples whose requested results have no passing spike into new runs, grouped by order with their blanks."""
    return plan_reanalysis(Calculation.over(spark, folder), create_scratch_dir(spark))


def archive_retirement(spark: SparkSession, folder: str) -> DataFrame:
    """Move idle runs to a cold archive and return the location of each run's rows.

    The job is interrupted after the runs are deleted from the first live table, then restarted.
    """
    live_dir = create_scratch_dir(spark)
    cold_dir = create_scratch_dir(spark)
    init_live_archive(Archive(spark, folder), live_dir)
    Retirement(spark, live_dir, cold_dir).run(IDLE_CUTOFF, stop_after=4)
    restarted_job = Retirement(spark, live_dir, cold_dir)
    restarted_job.run(IDLE_CUTOFF)
    return restarted_job.outcome()


def exposure_data_release(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current results for research, de-identified and in groups of at least five orders."""
    return release_results(Archive(spark, folder), create_scratch_dir(spark))
