"""Select, validate and parse submitted export and register files.

The input is a DataFrame of whole files with the `schemas.INBOX_FILES` schema, or of file splits
read from a directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace import schemas
from fumetrace.distributed.joins import last_per_group, spread_join
from fumetrace.distributed.layout import repartition_without_coalescing
from fumetrace.functions import csv_text
from fumetrace.functions.cells import (
    parse_decimal,
    null_if_not_finite,
    has_value,
    null_if_missing_token,
    parse_integer,
)
from fumetrace.functions.formulas import with_columns, aggregate_by, texts
from fumetrace.schemas import BOOLEAN, EXTRA_CELLS, LONG, TEXT

EXPORT, REGISTER = "export", "register"
HEADERS_BY_KIND = {EXPORT: schemas.EXPORT_HEADERS, REGISTER: schemas.REGISTER_HEADERS}
IS_KNOWN_KIND = f"kind IN ({texts(HEADERS_BY_KIND)})"

_FILE_METADATA_SCHEMA = schemas.select_fields(
    schemas.INBOX_FILES, "run_id", "file_id", "kind", "file_name"
)
QUARANTINE_SCHEMA = schemas.table(
    _FILE_METADATA_SCHEMA, record_no=LONG, reason=TEXT, text=TEXT
)
RECORDS_SCHEMA = schemas.table(
    QUARANTINE_SCHEMA,
    arrived_at=schemas.TIME,
    status=TEXT,
    **dict.fromkeys([*schemas.EXPORT_HEADERS, *schemas.REGISTER_HEADERS], TEXT),
    extras=EXTRA_CELLS,
    extra_cells_filled=BOOLEAN,
)
LOADED_EXPORT_SCHEMA = schemas.table(
    schemas.EXPORT_LINES, extra_cells_filled=BOOLEAN, export_extras=EXTRA_CELLS
)
LOADED_REGISTER_SCHEMA = schemas.table(
    schemas.SAMPLE_LOGINS, register_extras=EXTRA_CELLS
)
LOADED_SCHEMAS_BY_KIND = {
    EXPORT: LOADED_EXPORT_SCHEMA,
    REGISTER: LOADED_REGISTER_SCHEMA,
}
EXTRAS_COLUMN_BY_KIND = {EXPORT: "export_extras", REGISTER: "register_extras"}


def _has_split_columns(files: DataFrame) -> bool:
    """Return whether the rows are splits of current files, which were already partitioned before being read.

    Most files are a single split. A later split follows `n_before` records and has the first split's text in `head`.
    """
    return {"head", "n_before"} <= set(files.columns)


def validate_files(files: DataFrame) -> DataFrame:
    """Add `header`, the `required` column names, and `status` (`empty`, `bad_header`, `ok`, or null for unknown kinds)."""
    required_cases = " ".join(
        f"WHEN '{kind}' THEN array({texts(headers.values())})"
        for kind, headers in HEADERS_BY_KIND.items()
    )
    head_expr = (
        "if(n_before > 0, head, content)" if _has_split_columns(files) else "content"
    )
    return with_columns(
        files,
        required=f"CASE kind {required_cases} END",
        header=f"if({IS_KNOWN_KIND}, {csv_text.cells(csv_text.header_record(head_expr))}, NULL)",
        status=f"""CASE
            WHEN required IS NULL THEN NULL
            WHEN {csv_text.is_empty_file(head_expr)} THEN 'empty'
            WHEN array_distinct(header) != header OR size(array_except(required, header)) > 0 THEN 'bad_header'
            ELSE 'ok' END""",
    )


def get_current_files(files: DataFrame) -> DataFrame:
    """Return the latest file per run and kind. There is no fallback to an older file if the latest is invalid."""
    return last_per_group(files, ["run_id", "kind"], ["arrived_at", "file_id"])


def repartition_current_files(files: DataFrame) -> DataFrame:
    """Return the current files, evenly repartitioned because they cost far more to process than their size suggests."""
    if _has_split_columns(files):
        return files
    current_files = get_current_files(
        files.selectExpr("run_id", "kind", "arrived_at", "file_id")
    )
    return repartition_without_coalescing(
        files.join(current_files, "file_id", "left_semi"), ["file_id"]
    )


def pair_files(validated_files: DataFrame) -> DataFrame:
    """Return each run's current export and register with their statuses, and whether both are valid (`ready`)."""
    current_files = get_current_files(
        validated_files.selectExpr("run_id", "kind", "arrived_at", "file_id", "status")
    )
    aggs = {}
    for kind in HEADERS_BY_KIND:
        aggs[f"{kind}_file_id"] = f"max(file_id) FILTER (WHERE kind = '{kind}')"
        aggs[f"{kind}_status"] = (
            f"coalesce(max(status) FILTER (WHERE kind = '{kind}'), 'absent')"
        )
    return aggregate_by(
        current_files,
        ["run_id"],
        **aggs,
        ready=f"count_if(status = 'ok') = {len(HEADERS_BY_KIND)}",
    )


def read_records(validated_files: DataFrame) -> DataFrame:
    """Parse files into `RECORDS_SCHEMA` rows, mapping cells to columns using each file's own header.

    Record 0 represents the file itself; the rest are numbered in file order. Rejected files and records
    with too few or too many cells have a `reason` and retain their raw `text`. If a rejected file has
    several splits, each is kept under the number of its first record. Empty cells become null.
    """
    with_positions = with_columns(
        (
            validated_files
            if _has_split_columns(validated_files)
            else with_columns(validated_files, n_before="0L")
        ),
        width="size(header)",
        places="transform(required, name -> int(array_position(header, name)) - 1)",
        further="""filter(transform(header, (name, place) -> named_struct('header', name, 'place', place)),
            entry -> NOT array_contains(required, entry.header))""",
    )
    # A byte order mark is only valid at the start of a file. Prefix later splits with a newline so it is kept as data.
    records_expr = csv_text.records(r"if(n_before > 0, '\n' || content, content)")
    exploded = with_positions.selectExpr(
        "* EXCEPT (content, header, required)",
        f"posexplode(if(status = 'ok', {records_expr}, array(content))) AS (serial, text)",
    )
    validated_records = with_columns(
        exploded,
        record_no="n_before + serial",
        cells=f"if(status = 'ok' AND record_no > 0, {csv_text.cells('text')}, NULL)",
        reason="""CASE
            WHEN cells IS NULL THEN nullif(status, 'ok')
            WHEN size(cells) < width THEN 'too_few_cells'
            WHEN size(cells) > width THEN 'too_many_cells' END""",
    )
    column_exprs = {
        name: f"if(kind = '{kind}', nullif(get(cells, places[{index}]), ''), NULL)"
        for kind, headers in HEADERS_BY_KIND.items()
        for index, name in enumerate(headers)
    }
    return with_columns(
        validated_records,
        text="if(reason IS NULL, NULL, text)",
        **column_exprs,
        extras="transform(further, entry -> named_struct('header', entry.header, 'cell', get(cells, entry.place)))",
        extra_cells_filled=f"forall(extras, extra -> {has_value('extra.cell')})",
    ).selectExpr(*RECORDS_SCHEMA.names)


def count_records(records: DataFrame) -> DataFrame:
    """Return each file's status and record count, excluding the header. Rejected files have a count of zero."""
    max_record_no = "max(if(status = 'ok', record_no, 0))"
    return aggregate_by(
        records, ["run_id", "file_id", "kind", "status"], n_records=max_record_no
    ).drop("file_id")


def filter_ready_runs(records: DataFrame) -> DataFrame:
    """Keep the records of runs that have both a valid export and a valid register in `records`."""
    valid_kind_counts = aggregate_by(
        records.filter("record_no = 0 AND status = 'ok'"),
        ["run_id"],
        n_kinds="count(DISTINCT kind)",
    )
    return spread_join(
        records,
        valid_kind_counts.filter(f"n_kinds = {len(HEADERS_BY_KIND)}"),
        ["run_id"],
        "left_semi",
    )


def _filter_valid_records(records: DataFrame, kind: str) -> DataFrame:
    return records.filter(f"kind = '{kind}' AND record_no > 0 AND reason IS NULL")


def export_lines(records: DataFrame) -> DataFrame:
    """Return valid export records as raw readings (`LOADED_EXPORT_SCHEMA`)."""
    return _filter_valid_records(records, EXPORT).selectExpr(
        "run_id",
        "record_no AS row_seq",
        *schemas.EXPORT_HEADERS,
        "extra_cells_filled",
        "extras AS export_extras",
    )


def register_lines(records: DataFrame) -> DataFrame:
    """Return valid register records as typed sample logins (`LOADED_REGISTER_SCHEMA`). Free text is kept verbatim."""
    column_exprs = {
        name: null_if_missing_token(name) for name in schemas.REGISTER_HEADERS
    } | {
        "order_id": parse_integer("order_id", "BIGINT"),
        "is_blank": parse_integer("is_blank", "INT"),
        "volume": null_if_not_finite(parse_decimal("volume")),
        "sampling_time": null_if_not_finite(parse_decimal("sampling_time")),
    }
    return _filter_valid_records(records, REGISTER).selectExpr(
        "run_id",
        "record_no AS line_no",
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
        "extras AS register_extras",
    )


def get_quarantined_records(records: DataFrame) -> DataFrame:
    """Return rejected files and malformed records with their rejection reason (`QUARANTINE_SCHEMA`)."""
    return records.filter("reason IS NOT NULL").selectExpr(*QUARANTINE_SCHEMA.names)
