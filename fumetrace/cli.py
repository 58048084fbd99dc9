"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import secrets
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fumetrace.calculation import Calculation
from fumetrace.jobs.amendments import AmendedReport
from fumetrace.jobs.audit_trail import register_as_of, write_versions
from fumetrace.jobs.backfill import Backfill
from fumetrace.jobs.certificates import issue_certificates
from fumetrace.jobs.data_release import release_results
from fumetrace.jobs.files import (
    catalog_limits,
    load_files,
    load_pairs,
    report_folder,
    report_pair,
    write_configuration,
)
from fumetrace.jobs.lineage import Lineage
from fumetrace.jobs.reanalysis import plan_reanalysis
from fumetrace.jobs.report import (
    deliver_report,
    store_qc_tables,
    store_report,
    validate_runs,
)
from fumetrace.jobs.retirement import Retirement, init_live_archive
from fumetrace.models.dilution_need import score_registers
from fumetrace.models.over_range import estimate_masses, over_range_readings
from fumetrace.operators.limits import ConfigurationError
from fumetrace.plans import (
    auditing,
    deliveries,
    live,
    modelling,
    reporting,
    summaries,
    worksheets,
)
from fumetrace.rules import SAFER_RULES, USUAL, Rules
from fumetrace.session import build_session
from fumetrace.sources.archive import Archive
from fumetrace.sources.config_files import read_configuration
from fumetrace.sources.filesystem import publish
from fumetrace.sources.folders import scan_runs
from fumetrace.sources.inbox import HEADERS_BY_KIND
from fumetrace.sources.run_tables import publish_by_run
from fumetrace.streaming.inbox import InboxReports
from fumetrace.streaming.ingest import ReadingIngest
from fumetrace.streaming.instruments import InstrumentSessions, StandardFailureRates
from fumetrace.streaming.pending import PendingSamples
from fumetrace.streaming.restatement import (
    DilutionWorklist,
    ExceedanceAlerts,
    LiveRecoveries,
    LiveReport,
)

STREAMING_JOBS = {
    "ingest": ReadingIngest,
    "report": LiveReport,
    "inbox": InboxReports,
    "worklist": DilutionWorklist,
    "recoveries": LiveRecoveries,
    "alerts": ExceedanceAlerts,
    "pending": PendingSamples,
    "failure-rates": StandardFailureRates,
    "sessions": InstrumentSessions,
}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        reporting,
        auditing,
        summaries,
        modelling,
        deliveries,
        live,
        worksheets,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_ARGUMENTS = {
    "--archive": {"required": True, "help": "folder with the archive's Parquet tables"},
    "--input": {
        "required": True,
        "help": "folder with one folder of CSV files per run",
    },
    "--config": {
        "required": True,
        "help": "folder with element_settings.csv and compound_conversions.csv",
    },
    "--export": {"required": True, "help": "the instrument export, a CSV file"},
    "--register": {"required": True, "help": "the sample register, a CSV file"},
    "--landing": {
        "required": True,
        "help": "folder in which new Parquet files appear, one subfolder per table",
    },
    "--model": {
        "required": True,
        "help": "folder in which the query that trained it has kept its model",
    },
    "--with-config": {
        "help": "also store the configuration of this folder, which most queries need"
    },
    "--extra-columns": {
        "action": "store_true",
        "help": "carry unknown columns of the Parquet tables along",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "also write the register as it stood at this time",
    },
    "--order": {
        "type": int,
        "help": "write the export lines behind this order's results",
    },
    "--lines": {
        "help": "a CSV file with the headers run_id and row_seq; write the results that rest on these lines"
    },
    "--live": {"required": True, "help": "folder of the live archive"},
    "--start-from": {
        "help": "an archive of Parquet tables with which to start the live archive"
    },
    "--cutoff": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "runs idle since before this time move",
    },
    "--min-orders": {
        "type": int,
        "default": 5,
        "help": "orders that each published group must cover",
    },
    "--capacity": {"type": int, "default": 100, "help": "samples per new run"},
    "--date": {
        "type": date.fromisoformat,
        "help": "report date as YYYY-MM-DD; today by default",
    },
    "--rule": {
        "action": "append",
        "default": [],
        "choices": SAFER_RULES,
        "help": "switch a safer rule on",
    },
    "--portions": {
        "type": int,
        "default": 100,
        "help": "portions for the whole archive",
    },
    "--stop-after": {"type": int, "help": "portions to do in this call"},
    "--every": {
        "help": "keep running, with a micro-batch at this interval, such as '1 minute'"
    },
    "--max-files": {"type": int, "help": "files per micro-batch"},
    "--compact": {"action": "store_true", "help": "compact the stored tables first"},
    "job": {"choices": sorted(STREAMING_JOBS)},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}


def _get_rules(args: argparse.Namespace) -> Rules:
    return replace(USUAL, **dict.fromkeys(args.rule, True))


def _get_report_date(args: argparse.Namespace) -> date:
    return args.date or date.today()


def _pair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a dated CSV report for one export and one register."""
    configuration = read_configuration(spark, args.config)
    report_pair(
        args.export,
        args.register,
        configuration,
        args.output,
        _get_report_date(args),
        _get_rules(args),
    )


def _folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a dated CSV report for a folder of runs."""
    report_folder(
        spark,
        args.input,
        args.config,
        args.output,
        _get_report_date(args),
        _get_rules(args),
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the exports and registers of a folder of runs, paired or not, into an archive."""
    if args.with_config:
        write_configuration(read_configuration(spark, args.with_config), args.output)
    files = scan_runs(spark, args.input)
    for kind in HEADERS_BY_KIND:
        load_files(files, kind, args.output)


def _qc_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the complete runs of a folder into an archive, and write its ceilings, recoveries and low standards."""
    store_qc_tables(
        load_pairs(spark, args.input, args.config, args.output), args.output
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Use a saved model to predict which samples in new registers need dilution."""
    settings = read_configuration(spark, args.config)["element_settings"]
    score_registers(scan_runs(spark, args.input), settings, args.model, args.output)


def _limits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the configuration and list the reportable elements and compounds."""
    publish(
        spark,
        args.output,
        "limits_catalog",
        catalog_limits(spark, args.config, args.output).write.parquet,
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine the archive's invalid lines and count the validation errors per run."""
    validation_counts = validate_runs(Archive(spark, args.archive), args.output)
    publish(spark, args.output, "run_validation", validation_counts.write.parquet)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the archive's report as a table that can be read by run."""
    store_report(
        Archive(spark, args.archive, extra_columns=args.extra_columns),
        args.output,
        _get_rules(args),
    )


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a dated CSV report for the archive."""
    archive = Archive(spark, args.archive, extra_columns=args.extra_columns)
    deliver_report(archive, args.output, _get_report_date(args), _get_rules(args))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the archive's report in batches, resuming where the last invocation stopped."""
    Backfill(Archive(spark, args.archive), args.output, _get_rules(args)).run(
        args.portions, args.stop_after
    )


def _reissue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the register's amendments, update the stored report and list the changed results."""
    archive = Archive(spark, args.archive)
    changes = AmendedReport(archive, args.output, _get_rules(args)).reissue(
        archive["login_amendments"]
    )
    publish(spark, args.output, "changed_results", changes.write.parquet)


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the version history of every register line."""
    write_versions(Archive(spark, args.archive), args.output)
    if args.as_of:
        publish(
            spark,
            args.output,
            "register_as_of",
            register_as_of(spark, args.output, args.as_of).write.parquet,
        )


def _certify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Issue one JSON certificate per order."""
    issue_certificates(Archive(spark, args.archive), args.output, _get_rules(args))


def _replan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Plan reanalysis runs for samples whose results have no passing spike."""
    plan_reanalysis(Calculation.over(spark, args.archive), args.output, args.capacity)


def _lineage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the lineage from export lines to results. With --order or --lines, query the stored lineage instead."""
    archive = Archive(spark, args.archive)
    lineage = Lineage(spark, args.output)
    if args.order is None and not args.lines:
        Lineage.store(Calculation(archive, _get_rules(args)), args.output)
    if args.order is not None:
        publish_by_run(
            lineage.lines_behind(args.order, archive["readings"]),
            args.output,
            f"lines_behind_{args.order}",
        )
    if args.lines:
        line_keys = spark.read.csv(args.lines, header=True).selectExpr(
            "bigint(run_id)", "bigint(row_seq)"
        )
        publish_by_run(
            lineage.results_resting_on(line_keys), args.output, "affected_results"
        )


def _retire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move idle runs from the live archive to the cold archive in the output folder, resuming if interrupted."""
    if args.start_from:
        init_live_archive(Archive(spark, args.start_from), args.live)
    Retirement(spark, args.live, args.output).run(args.cutoff, args.portions)


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a de-identified copy of the current results for research."""
    release_results(
        Archive(spark, args.archive),
        args.output,
        args.min_orders,
        secrets.token_hex(),
        _get_rules(args),
    )


def _estimate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Use a saved model to estimate a provisional mass for each over-range reading."""
    readings = Calculation.over(spark, args.archive).within_exports(over_range_readings)
    publish_by_run(
        estimate_masses(readings, args.model), args.output, "provisional_masses"
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over a landing folder."""
    job = STREAMING_JOBS[args.job](
        Archive(spark, args.archive), args.output, _get_rules(args)
    )
    if args.compact:
        job.compact()
    job.start(args.landing, args.every, args.max_files).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the result of a predefined query as Parquet. Any model it saves is written to models/NAME."""
    query = QUERIES[args.name]
    model_path_args = (
        [f"{args.output}/models/{args.name}"]
        if "keep_in" in inspect.signature(query).parameters
        else []
    )
    publish(
        spark,
        args.output,
        args.name,
        query(spark, args.archive, *model_path_args).write.parquet,
    )


_COMMANDS = {
    "pair": (_pair, "--export --register --config --date --rule"),
    "folder": (_folder, "--input --config --date --rule"),
    "load": (_load, "--input --with-config"),
    "qc-tables": (_qc_tables, "--input --config"),
    "score": (_score, "--model --input --config"),
    "limits": (_limits, "--config"),
    "validate": (_validate, "--archive"),
    "report": (_report, "--archive --rule --extra-columns"),
    "deliver": (_deliver, "--archive --date --rule --extra-columns"),
    "backfill": (_backfill, "--archive --portions --stop-after --rule"),
    "reissue": (_reissue, "--archive --rule"),
    "history": (_history, "--archive --as-of"),
    "certify": (_certify, "--archive --rule"),
    "replan": (_replan, "--archive --capacity"),
    "lineage": (_lineage, "--archive --order --lines --rule"),
    "retire": (_retire, "--live --start-from --cutoff --portions"),
    "release": (_release, "--archive --min-orders --rule"),
    "estimate": (_estimate, "--model --archive"),
    "watch": (_watch, "job --archive --landing --every --max-files --compact --rule"),
    "query": (_query, "name --archive"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fumetrace",
        description="Metal exposure reports from spectrometer exports.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--output", required=True, help="folder for all that the job writes"
        )
        subparser.set_defaults(handler=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.handler(build_session(), args)
    except ConfigurationError as error:
        print(f"fumetrace: {error}", file=sys.stderr)
        return 2
    return 0
