"""Ingest submitted CSV files into tables, or generate reports directly from the files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fumetrace import schemas
from fumetrace.calculation import Calculation
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.cells import null_if_missing_token
from fumetrace.operators.compounds import find_unmatched_conversions, list_limits
from fumetrace.operators.limits import compute_solution_loq
from fumetrace.rules import USUAL, Rules
from fumetrace.sources import inbox
from fumetrace.sources.archive import Archive, get_loaded_lines_table
from fumetrace.sources.config_files import read_configuration
from fumetrace.sources.filesystem import publish
from fumetrace.sources.folders import scan_file_pair, scan_runs
from fumetrace.sources.results_csv import write_results_file, write_results_with_extras
from fumetrace.sources.revisions import KeyedTable
from fumetrace.sources.run_tables import publish_by_run

_LINE_PARSERS = {inbox.EXPORT: inbox.export_lines, inbox.REGISTER: inbox.register_lines}
_CONFIGURATION_TABLES = ("element_settings", "compound_conversions")


def _parse_current_files(files: DataFrame) -> DataFrame:
    """Parse the current files into records, materialized so that each file is parsed only once."""
    return materialize(
        inbox.read_records(inbox.validate_files(inbox.repartition_current_files(files)))
    )


def _overwrite_run_lines(
    records: DataFrame, usable_records: DataFrame, kind: str, folder: str
) -> KeyedTable:
    """Overwrite the lines of each run in `records` with those from `usable_records`, and quarantine invalid records."""
    spark = records.sparkSession
    kind_records = records.filter(F.col("kind") == kind)
    quarantine_table = KeyedTable(
        spark,
        f"{folder}/{kind}_quarantine",
        inbox.QUARANTINE_SCHEMA,
        ["run_id", "file_id"],
    )
    quarantine_table.replace(
        inbox.get_quarantined_records(kind_records), keys=kind_records
    )
    lines_table = get_loaded_lines_table(spark, folder, kind)
    lines_table.replace(_LINE_PARSERS[kind](usable_records), keys=records)
    return lines_table


def load_files(files: DataFrame, kind: str, output_folder: str) -> DataFrame:
    """Load each run's current file of the given kind into `<kind>_lines`, and return the full table.

    Reloading a run removes its existing lines, even if the new file is rejected. Rejected files and
    malformed records are written to `<kind>_quarantine`. The folder can be opened with `Archive`.
    """
    records = _parse_current_files(files.filter(F.col("kind") == kind))
    return _overwrite_run_lines(records, records, kind, output_folder).read()


def write_configuration(configuration: Archive, archive_folder: str) -> None:
    """Write both configuration tables to an archive folder, overwriting existing versions."""
    for name in _CONFIGURATION_TABLES:
        publish(
            configuration.spark,
            archive_folder,
            f"{name}.parquet",
            configuration[name].write.parquet,
        )


def load_pairs(
    spark: SparkSession, input_folder: str, config_folder: str, archive_folder: str
) -> Archive:
    """Load the configuration and all runs with both a usable export and a usable register, and return the archive.

    Extra columns are preserved. Existing lines are removed for every run in the input; other runs are unchanged.
    """
    write_configuration(read_configuration(spark, config_folder), archive_folder)
    records = _parse_current_files(scan_runs(spark, input_folder))
    for kind in inbox.HEADERS_BY_KIND:
        _overwrite_run_lines(
            records, inbox.filter_ready_runs(records), kind, archive_folder
        )
    return Archive(spark, archive_folder)


def build_report_from_records(
    records: DataFrame, configuration: Archive, rules: Rules = USUAL
) -> DataFrame:
    """Build the report for runs with both record kinds, keeping extra cells in the `inbox.EXTRAS_COLUMN_BY_KIND` columns."""
    archive = configuration.replacing(
        readings=inbox.export_lines(records),
        sample_logins=inbox.register_lines(records),
    )
    return Calculation(archive, rules).report.selectExpr(
        *schemas.get_report_schema(rules).names, *inbox.EXTRAS_COLUMN_BY_KIND.values()
    )


def explode_extra_cells(report: DataFrame) -> DataFrame:
    """Return one row per report row and extra source column, with `file_kind`, `header` and `cell`."""
    cell_expr = null_if_missing_token("extra.cell")
    array_exprs = (
        f"transform({column}, extra -> struct('{kind}' AS file_kind, extra.header AS header, {cell_expr} AS cell))"
        for kind, column in inbox.EXTRAS_COLUMN_BY_KIND.items()
    )
    return report.selectExpr(*schemas.REPORT_KEY, f"inline({' || '.join(array_exprs)})")


def _report_and_quarantine(
    files: DataFrame,
    configuration: Archive,
    output_folder: str,
    report_date: date,
    rules: Rules,
) -> DataFrame:
    records = _parse_current_files(files)
    publish_by_run(
        inbox.get_quarantined_records(records),
        output_folder,
        f"Quarantine-{report_date:%Y%m%d}",
    )
    return materialize(build_report_from_records(records, configuration, rules))


def report_files(
    files: DataFrame,
    configuration: Archive,
    output_folder: str,
    report_date: date,
    rules: Rules = USUAL,
) -> DataFrame:
    """Write `Results-YYYYMMDD` for the runs whose current files are both usable, and return the unrounded report.

    Rejected files and malformed records are written to `Quarantine-YYYYMMDD`. A rerun overwrites both outputs.
    """
    report = _report_and_quarantine(
        files, configuration, output_folder, report_date, rules
    )
    write_results_with_extras(
        report, inbox.EXTRAS_COLUMN_BY_KIND, output_folder, report_date
    )
    return report


def report_pair(
    export_file: str,
    register_file: str,
    configuration: Archive,
    output_folder: str,
    report_date: date,
    rules: Rules = USUAL,
) -> DataFrame:
    """Report on one export and one register, like `report_files`, but write a single `Results-YYYYMMDD.csv` file."""
    files = scan_file_pair(configuration.spark, export_file, register_file)
    report = _report_and_quarantine(
        files, configuration, output_folder, report_date, rules
    )
    write_results_file(report, inbox.EXTRAS_COLUMN_BY_KIND, output_folder, report_date)
    return report


def report_folder(
    spark: SparkSession,
    input_folder: str,
    config_folder: str,
    output_folder: str,
    report_date: date,
    rules: Rules = USUAL,
) -> DataFrame:
    """Call `report_files` on the runs in `input_folder`, using the two configuration files in `config_folder`."""
    configuration = read_configuration(spark, config_folder)
    return report_files(
        scan_runs(spark, input_folder), configuration, output_folder, report_date, rules
    )


def catalog_limits(
    spark: SparkSession, config_folder: str, output_folder: str, rules: Rules = USUAL
) -> DataFrame:
    """Validate a configuration folder, write its `unmatched_conversions`, and return the limits of all reportable analytes."""
    configuration = read_configuration(spark, config_folder)
    settings = configuration["element_settings"]
    conversions = configuration["compound_conversions"]
    unmatched = find_unmatched_conversions(conversions, settings)
    publish(spark, output_folder, "unmatched_conversions", unmatched.write.parquet)
    return list_limits(compute_solution_loq(settings, rules), conversions)
