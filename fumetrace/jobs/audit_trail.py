"""Version history (SCD Type 2) of every register line, supporting point-in-time queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fumetrace import schemas
from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.series import RunningAggregate, scan_series
from fumetrace.functions.formulas import with_columns
from fumetrace.jobs.amendments import AMENDMENT_REJECTION_REASON
from fumetrace.schemas import LONG, TEXT, TIME
from fumetrace.sources.archive import Archive
from fumetrace.sources.run_tables import publish_by_run, read_by_run

VERSIONS_TABLE = "register_versions"
_LINE_KEY = ["run_id", "line_no"]
_CONTENT_COLUMNS = list(schemas.REGISTER_HEADERS)
VERSIONS_SCHEMA = schemas.table(
    schemas.select_fields(schemas.SAMPLE_LOGINS, *_LINE_KEY),
    schemas.table(
        version_no=LONG,
        change_kind=TEXT,
        amendment_id=LONG,
        valid_from=TIME,
        valid_to=TIME,
        changed_columns=TEXT,
    ),
    schemas.select_fields(schemas.SAMPLE_LOGINS, *_CONTENT_COLUMNS),
)


def build_line_versions(logins: DataFrame, amendments: DataFrame) -> DataFrame:
    """Return one `VERSIONS_SCHEMA` row per original line and per valid amendment that changes a line.

    An amendment replaces a line's entire content, so change detection only needs the previous
    event. Lines without amendments skip that comparison.
    """
    original_lines = logins.select(*schemas.SAMPLE_LOGINS.names).distinct()
    valid_amendments = amendments.filter(
        f"{AMENDMENT_REJECTION_REASON} IS NULL"
    ).distinct()
    amended_keys = valid_amendments.select(*_LINE_KEY).distinct()
    events = valid_amendments.unionByName(
        spread_join(original_lines, amended_keys, _LINE_KEY, "left_semi"),
        allowMissingColumns=True,
    )
    states = events.selectExpr(
        *_LINE_KEY,
        "amendment_id",
        "amended_at AS valid_from",
        f"if(change_type <=> 'delete', NULL, struct({', '.join(_CONTENT_COLUMNS)})) AS content",
    )
    # Original lines have a null timestamp and amendment ID, so they sort first.
    order = ["valid_from", "amendment_id"]
    lagged_df = scan_series(
        states,
        _LINE_KEY,
        order,
        before=RunningAggregate("max", f"struct({', '.join(order)}, content)"),
    )
    changes = lagged_df.filter("NOT content <=> before.content")
    numbered_df = scan_series(
        changes,
        _LINE_KEY,
        order,
        n_earlier=RunningAggregate("sum", "1"),
        valid_to=RunningAggregate("min", "valid_from", "after"),
    )
    changed_col_exprs = ", ".join(
        f"if(content.{name} <=> before.content.{name}, NULL, '{name}')"
        for name in sorted(_CONTENT_COLUMNS)
    )
    amended_versions = with_columns(
        numbered_df,
        version_no="nvl(n_earlier, 0) + 1",
        change_kind="""CASE
            WHEN amendment_id IS NULL THEN 'original'
            WHEN content IS NULL THEN 'deleted'
            WHEN before.content IS NULL THEN 'added'
            ELSE 'changed' END""",
        changed_columns=f"if(change_kind = 'changed', concat_ws(',', {changed_col_exprs}), NULL)",
    )
    unamended_versions = with_columns(
        spread_join(original_lines, amended_keys, _LINE_KEY, "left_anti"),
        version_no="1L",
        change_kind="'original'",
    )
    return (
        amended_versions.select("*", "content.*")
        .to(VERSIONS_SCHEMA)
        .union(unamended_versions.to(VERSIONS_SCHEMA))
    )


def write_versions(archive: Archive, output_dir: str) -> DataFrame:
    """Write the register's version history as a table that can be read by run, and return it."""
    versions = build_line_versions(
        archive["sample_logins"], archive["login_amendments"]
    )
    return publish_by_run(versions, output_dir, VERSIONS_TABLE)


def register_as_of(
    spark: SparkSession, output_dir: str, timestamp: datetime
) -> DataFrame:
    """Reconstruct the register from its stored history, with all amendments up to and including `timestamp`."""
    timestamp_literal = f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
    is_active = f"(valid_from > {timestamp_literal}) IS NOT TRUE AND (valid_to <= {timestamp_literal}) IS NOT TRUE AND change_kind != 'deleted'"
    versions = read_by_run(spark, f"{output_dir}/{VERSIONS_TABLE}", VERSIONS_SCHEMA)
    return versions.filter(is_active).select(*schemas.SAMPLE_LOGINS.names)
