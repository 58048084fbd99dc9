"""Tests for inbox file ingestion, configuration files and CSV output. The malformed files are synthetic."""

from __future__ import annotations

import gzip
import os
import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from fumetrace import Calculation, schemas
from fumetrace.jobs.files import catalog_limits, load_files, report_files, report_folder
from fumetrace.operators.limits import ConfigurationError
from fumetrace.plans.deliveries import qc_tables_from_files, results_csv_export
from fumetrace.rules import PVC_FILTER
from fumetrace.schemas import EXPORT_HEADERS, REGISTER_HEADERS
from fumetrace.sources import inbox
from fumetrace.sources.config_files import read_configuration
from fumetrace.sources.folders import scan_runs, unpack_inbox
from tests.odd_archive import generate_edge_case_tables
from tests.support import (
    CONVERSIONS,
    SETTINGS,
    make_archive,
    lines_to_csv,
    records_to_csv,
    read_delivered_records,
    export,
    make_table_df,
    make_inbox_file,
    collect_by_key,
    login,
    reading,
    register,
    collect_sorted_tuples,
    write_archive,
    write_config,
)

DAY = date(2026, 1, 15)
HEADER = lines_to_csv(EXPORT_HEADERS, [])
SPECIAL_CHAR_TEXTS = [
    " a ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
]
SPECIAL_CHAR_TEXTS += ["溶接 µ", "#x", "NA"]


def parse_inbox_records(spark, *files):
    return inbox.read_records(
        inbox.validate_files(make_table_df(spark, "inbox_files", files))
    )


def test_random_csv_files_round_trip(spark):
    rng, files, expected = random.Random(5), [], []
    for run_id in range(30):
        columns = rng.sample(list(EXPORT_HEADERS), len(EXPORT_HEADERS))
        values = [*SPECIAL_CHAR_TEXTS, None, "plain", '",\r\n' * 3000]
        rows = [
            {name: rng.choice(values) for name in columns}
            for _ in range(rng.randrange(6))
        ]
        csv_text = lines_to_csv(
            {name: EXPORT_HEADERS[name] for name in columns},
            rows,
            rng.choice(["\r\n", "\r\n\n"]),
        )
        csv_text = (
            rng.choice(["", "\N{BYTE ORDER MARK}", "\N{BYTE ORDER MARK}\n"]) + csv_text
        )
        files.append(
            make_inbox_file(
                run_id,
                run_id,
                "export",
                rng.choice([csv_text, csv_text.rstrip("\r\n")]),
            )
        )
        expected += [
            (run_id, row_seq, *(row[name] for name in EXPORT_HEADERS))
            for row_seq, row in enumerate(rows, 1)
        ]
    assert (
        collect_sorted_tuples(
            inbox.export_lines(parse_inbox_records(spark, *files)),
            *schemas.EXPORT_LINES.names,
        )
        == expected
    )


def test_latest_file_is_selected_even_if_invalid(spark):
    versions_by_run = {
        1: [(HEADER, 1), (None, 2)],
        2: [(HEADER.replace(",", ";"), 1), (HEADER, 1)],
        3: [(HEADER.replace("\n", ",Wavelength\n"), 1)],
        4: [("\N{BYTE ORDER MARK} \r\n", 1)],
    }
    export_files = [
        (run_id, "export", *version)
        for run_id, versions in versions_by_run.items()
        for version in versions
    ]
    other_files = [
        (2, "register", lines_to_csv(REGISTER_HEADERS, []), 1),
        (5, "Export", HEADER, 1),
    ]
    files = [
        make_inbox_file(file_id, *file)
        for file_id, file in enumerate(export_files + other_files)
    ]
    status_df = inbox.pair_files(
        inbox.validate_files(make_table_df(spark, "inbox_files", files))
    )
    assert collect_sorted_tuples(
        status_df, "run_id", "export_status", "register_status", "ready"
    ) == [
        (1, "empty", "absent", False),
        (2, "ok", "ok", True),
        (3, "bad_header", "absent", False),
        (4, "empty", "absent", False),
        (5, "absent", "absent", False),
    ]


def test_malformed_records_are_quarantined_without_renumbering_valid_rows(spark):
    csv_text = (
        HEADER + "1,2\n\n" + "a,b,c,d,e,f,g\n" + "a,b,c,d,e,f,g,h\n" + 'a,"cut sho'
    )
    records_df = parse_inbox_records(
        spark,
        make_inbox_file(1, 1, "export", csv_text),
        make_inbox_file(2, 2, "export", "x;y"),
    )
    assert collect_sorted_tuples(
        inbox.export_lines(records_df), "run_id", "row_seq"
    ) == [(1, 2)]
    assert collect_sorted_tuples(
        inbox.get_quarantined_records(records_df),
        "file_id",
        "record_no",
        "reason",
        "text",
    ) == [
        (1, 1, "too_few_cells", "1,2"),
        (1, 3, "too_many_cells", "a,b,c,d,e,f,g,h"),
        (1, 4, "too_few_cells", 'a,"cut sho'),
        (2, 0, "bad_header", "x;y"),
    ]


def test_register_numbers_invalid_for_their_type_become_null(spark):
    logins = [
        login("007", " +12 ", "1", volume="1e2"),
        login("N/A", "1.0", "4294967296", volume="1,5"),
    ]
    records_df = parse_inbox_records(
        spark, make_inbox_file(1, 1, "register", lines_to_csv(REGISTER_HEADERS, logins))
    )
    assert collect_sorted_tuples(
        inbox.register_lines(records_df),
        "line_no",
        "sample_number",
        "order_id",
        "is_blank",
        "volume",
    ) == [
        (1, "007", 12, 1, 100.0),
        (2, None, None, None, None),
    ]


def test_reloading_a_run_overwrites_only_that_run(spark, tmp_path):
    def load_exports(*files):
        return load_files(
            make_table_df(spark, "inbox_files", files), "export", str(tmp_path)
        )

    def make_export_csv(*sample_ids):
        return lines_to_csv(
            EXPORT_HEADERS | {"rsd": "RSD"},
            [reading(sample_id, 1, rsd="2.5") for sample_id in sample_ids],
        )

    load_exports(
        *(
            make_inbox_file(run_id, run_id, "export", make_export_csv("a", "b"))
            for run_id in (1, 2, 3)
        )
    )
    loaded_df = load_exports(
        make_inbox_file(4, 1, "export", make_export_csv("c")),
        make_inbox_file(5, 3, "export", ""),
    )
    assert collect_sorted_tuples(loaded_df, "run_id", "sample_id") == [
        (1, "c"),
        (2, "a"),
        (2, "b"),
    ]
    assert loaded_df.first().export_extras == [("RSD", "2.5")]


def test_scan_runs_infers_run_and_kind_from_file_paths(spark, tmp_path):
    files = {
        "1/export.csv": HEADER,
        "1/export (2).csv": "broken",
        "1/register.csv": lines_to_csv(REGISTER_HEADERS, []),
        "run_id=2/kind=export/part-0.txt": HEADER,
        "run_id=2/printout.pdf": "x",
        "notes/export.csv": HEADER,
        "_superseded/4/export.csv": HEADER,
        "3/export.csv": HEADER,
        "3/export again.csv": "",
    }
    for mtime_offset, (path, content) in enumerate(files.items()):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(content, "utf-8")
        os.utime(tmp_path / path, (1e9 + mtime_offset, 1e9 + mtime_offset))
    status_df = inbox.pair_files(inbox.validate_files(scan_runs(spark, str(tmp_path))))
    assert collect_sorted_tuples(
        status_df, "run_id", "export_status", "register_status"
    ) == [
        (1, "bad_header", "ok"),
        (2, "ok", "absent"),
        (3, "empty", "absent"),
    ]


def test_report_folder_passes_through_extra_columns(spark, tmp_path):
    readings = [
        reading("1-001", 9, 1, 10, rsd="N/A"),
        reading("1-001", 2.5, 2, 10, rsd="1.5"),
        reading("1-002", 0, rsd="9"),
    ]
    logins = [login("1-001", site="north, 2"), login("1-002", is_blank=1)]
    for run, export_csv in (
        ("1", lines_to_csv(EXPORT_HEADERS | {"rsd": "RSD (%)"}, readings)),
        ("2", "broken"),
    ):
        run_dir = tmp_path / "in" / run
        run_dir.mkdir(parents=True)
        (run_dir / "export.csv").write_text(export_csv, "utf-8")
        (run_dir / "register.csv").write_text(
            lines_to_csv(REGISTER_HEADERS | {"site": "Result"}, logins), "utf-8"
        )

    report_folder(
        spark,
        str(tmp_path / "in"),
        write_config(tmp_path / "config"),
        str(tmp_path / "out"),
        DAY,
    )
    records = {
        (row["sample_number"], row["test_name"]): row
        for row in read_delivered_records(tmp_path / "out/Results-20260115")
    }
    iron_record = records["1-001", "Iron"]
    assert len(records) == 4
    assert list(iron_record) == [*schemas.REPORT.names, "RSD (%)", "register Result"]
    checked_columns = (
        "result",
        "dilution",
        "not_detected",
        "qc_bias",
        "RSD (%)",
        "register Result",
    )
    assert [iron_record[name] for name in checked_columns] == [
        "0.500000",
        "2",
        "False",
        "",
        "1.5",
        "north, 2",
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/Quarantine-20260115"))
    assert collect_sorted_tuples(quarantine_df, "run_id", "reason") == [
        (2, "bad_header")
    ]


def make_run_files(run_id: int, conc: float = 5, **extras: str) -> list[dict]:
    readings = [reading("1-001", conc, **extras), reading("1-002", 0, **extras)]
    export_csv = lines_to_csv(EXPORT_HEADERS | dict(zip(extras, extras)), readings)
    register_csv = lines_to_csv(
        REGISTER_HEADERS, [login("1-001"), login("1-002", is_blank=1)]
    )
    return [
        make_inbox_file(2 * run_id, run_id, "export", export_csv),
        make_inbox_file(2 * run_id + 1, run_id, "register", register_csv),
    ]


def test_run_output_columns_are_independent_of_other_runs_headers(spark, tmp_path):
    wide_extras = {f"Channel {number}": str(number) for number in range(300)}
    extras_by_run = {
        1: {"RSD": "2.5"},
        2: wide_extras,
        3: {"Units": 'a "b",\nc'},
        4: {},
        5: {"RSD": "7"},
        6: {"x": "1", "X": "2"},
    }
    files_df = make_table_df(
        spark,
        "inbox_files",
        [
            file
            for run, extras in extras_by_run.items()
            for file in make_run_files(run, **extras)
        ],
    )
    report_files(files_df, make_archive(spark), str(tmp_path), DAY)
    extras_by_run |= {
        3: {"export Units": extras_by_run[3]["Units"]},
        6: {"x": "1", "export X": "2"},
    }
    records = read_delivered_records(tmp_path / "Results-20260115")
    assert len(records) == 4 * len(extras_by_run)
    for record in records:
        assert list(record.items())[len(schemas.REPORT) :] == list(
            extras_by_run[int(record["run_id"])].items()
        )


def test_csv_output_is_header_only_without_valid_runs(spark, tmp_path):
    report_files(
        make_table_df(spark, "inbox_files", make_run_files(1)[:1]),
        make_archive(spark),
        str(tmp_path),
        DAY,
    )
    (file,) = tmp_path.glob("Results-20260115/*.csv")
    assert file.read_text("utf-8") == ",".join(schemas.REPORT.names) + "\n"


def test_qc_tables_from_files_match_hand_calculated_values(spark, tmp_path):
    def make_reading(*args, rsd="1.0", **kwargs):
        return reading(*args, rsd=rsd, **kwargs)

    readings = [
        make_reading("HIGH20", 21, nominal=20, rsd=None),
        make_reading("HIGH50", 40, nominal=50),
        make_reading("QCB-PVC", 1, rsd=None),
    ]
    readings += [
        make_reading(f"QC{i}-PVC", conc, nominal=100, rsd=None)
        for i, conc in enumerate([96, 102, 50])
    ]
    # Iron's LOQ is 0.3. The highest of the low standards has no RSD value, and the lowest has an out-of-range recovery.
    readings += [
        make_reading("LSD-1", 0.3, nominal=0.3, rsd="N/A"),
        make_reading("LSD-2", 0.22, nominal=0.2),
    ]
    readings += [
        make_reading("LSD-3", 0.1, nominal=0.1),
        make_reading("LSD-4", 0.1, nominal=0.05),
    ]
    export_csv = lines_to_csv(EXPORT_HEADERS | {"rsd": "RSD"}, readings)
    files = [
        make_inbox_file(1, 7, "export", export_csv),
        make_run_files(7)[1],
        make_inbox_file(2, 8, "export", export_csv),
    ]
    rows_by_table = collect_by_key(
        qc_tables_from_files(spark, write_archive(tmp_path, inbox_files=files)),
        "qc_table",
    )
    stddev = 0.06 / 2**0.5
    assert {name: (row.run_id, *row[2:]) for name, row in rows_by_table.items()} == {
        "calibration_ceilings": (7, "Fe", None, 2, 1, 20, *[None] * 7),
        "qc_recovery_stats": approx(
            (
                7,
                "Fe",
                PVC_FILTER,
                3,
                2,
                None,
                0.98,
                stddev,
                stddev / 0.49,
                True,
                *[None] * 3,
            )
        ),
        "best_low_standards": approx(
            (7, "Fe", None, None, 2, None, 1.1, None, None, None, 8, 0.2, 0.3)
        ),
    }


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"settings": [*SETTINGS, SETTINGS[0]]}, "element 'Fe' is listed 2 times"),
        (
            {"conversions": [*CONVERSIONS, CONVERSIONS[0]]},
            "compound 'Iron Oxide' is listed 2 times",
        ),
        ({"settings": [SETTINGS[0] | {"element": None}]}, "element without a name"),
        ({"settings": [SETTINGS[0] | {"tlv_filter": "0,5"}]}, "no number"),
    ],
)
def test_invalid_configuration_is_rejected(spark, tmp_path, changes, complaint):
    with pytest.raises(ConfigurationError, match=complaint):
        read_configuration(spark, write_config(tmp_path / "config", **changes))


def test_configuration_file_with_missing_columns_is_rejected(spark, tmp_path):
    config_dir = write_config(tmp_path / "config")
    (tmp_path / "config/element_settings.csv").write_text(
        records_to_csv([["Test", "Element"], ["Iron", "Fe"]]), "utf-8"
    )
    with pytest.raises(ConfigurationError, match="lacks the columns LOQ_filter"):
        read_configuration(spark, config_dir)


def test_catalog_limits_reports_unmatched_conversions(spark, tmp_path):
    unmatched_conversion = {
        "to_analyte": "Rust",
        "from_analyte": "iron",
        "multiplier": 2.0,
    }
    catalog_df = catalog_limits(
        spark,
        write_config(tmp_path / "config", conversions=[unmatched_conversion]),
        str(tmp_path),
    )
    assert collect_sorted_tuples(catalog_df, "list_position", "analyte") == [
        (1, "Ca"),
        (2, "Cr"),
        (3, "Fe"),
        (4, "Na"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "unmatched_conversions")), "to_analyte"
    ) == [("Rust",)]


def test_results_csv_export_matches_report(spark, tmp_path):
    archive_dir = write_archive(tmp_path, **generate_edge_case_tables())
    csv_df = results_csv_export(spark, archive_dir)
    report_rows = collect_by_key(
        Calculation.over(spark, archive_dir).report.select(*csv_df.columns),
        *schemas.REPORT_KEY,
    )
    csv_rows = collect_by_key(csv_df, *schemas.REPORT_KEY)
    assert csv_rows.keys() == report_rows.keys()
    for key, row in report_rows.items():
        for value, csv_value in zip(row[len(key) :], csv_rows[key][len(key) :]):
            if isinstance(value, float):
                assert float(csv_value) == approx(value, abs=5.1e-7, rel=1e-12)
            else:
                assert csv_value == (None if value is None else str(value))
