"""Test the built-in queries on small archives against hand-calculated results.

Unless a test says otherwise, a sample is 100 L of air on a PVC filter, measured for iron in 1 mL.
Iron has a quantitation limit of 0.3 µg/mL and an exposure limit of 5 mg/m³; chromium 0.125 and 0.4.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import exp, log, sqrt

import pytest
from pytest import approx

from fumetrace.cli import QUERIES
from fumetrace.rules import AIR_UNITS, MCE_FILTER, PVC_FILTER, WIPE, WIPE_UNITS
from tests.support import (
    START,
    export,
    login,
    timestamp_at_minute,
    reading,
    register,
    collect_sorted_tuples,
    write_archive,
)

BLANK = reading("0", 0)
LISTED_BLANK = login("0", is_blank=1)
PANELS = [
    {"panel": name, "element": symbol}
    for name in ("Weld", "iron")
    for symbol in ("Fe", "Cr", "Cr", None)
]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on the given tables and collects sorted rows, with floats wrapped in approx."""

    def run_query(query: str, columns: str = "*", **tables) -> list[tuple]:
        result_df = QUERIES[query](
            spark, write_archive(tmp_path, **{"compound_conversions": []} | tables)
        )
        rows = collect_sorted_tuples(result_df, *columns.split())
        return [
            tuple(
                approx(value, abs=1e-9) if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        ]

    return run_query


def spike(micrograms, **others) -> dict:
    return reading("QC1-PVC", micrograms, nominal=100, **others)


def make_spike_run(run_id: int, *spikes: dict) -> list[dict]:
    return export(run_id, reading("QCB-PVC", 0), *spikes)


def make_iron_chromium_readings(masses: dict[str, tuple]) -> list[dict]:
    pairs = masses.items()
    return [
        reading(name, mass, label=label)
        for name, pair in pairs
        for label, mass in zip(("Fe", "Cr"), pair)
    ]


def make_logins_for_runs(run_ids: list[int], *logins: dict) -> list[dict]:
    return [row for run_id in run_ids for row in register(run_id, *logins)]


def make_instrument_runs(*run_ids: int) -> list[dict]:
    return [{"run_id": run_id, "instrument_id": 7} for run_id in run_ids] + [
        {"run_id": 99}
    ]


def timestamp_at_day(days: float) -> datetime:
    return START + timedelta(days=days)


LOW_STANDARDS = 2 * export(
    1,
    reading("LSD-1", 0.1625, nominal=0.25),
    reading("LSD-1", 0.3375, 10, 10, nominal=0.25),
    reading("LSD-1", 0.3376, nominal=0.25),
    reading("LSD-2", 0.5, nominal=0.5),
    reading("LSD-3", 0.3, nominal=0.3, wavelength=None),
    reading("LSD-4", 0.1, nominal=0),
    reading("LSD-5", 0.125, nominal=0.125, label="Cr"),
    reading("LSD-6", 0.1, nominal=0.1, label="Cr"),
    reading("LSD-7", 0.1, nominal=0.1, label="Zz"),
    reading("LSD-8", 0.1, nominal=0.1, label=None),
    reading("lsd-9", 0.1, nominal=0.1),
)


def test_low_standard_scores(answer):
    assert answer(
        "low_standard_scores", "row_seq loq recovery acceptable", readings=LOW_STANDARDS
    ) == [
        (1, 0.3, 0.65, True),
        (2, 0.3, 1.35, True),
        (3, 0.3, 1.3504, False),
        (4, 0.3, 1, False),
        (5, 0.3, 1, False),
        (6, 0.3, None, False),
        (7, 0.125, 1, True),
        (8, 0.125, 1, True),
        (9, None, 1, False),
    ]


def test_best_low_standards(answer):
    assert answer("best_low_standards", readings=LOW_STANDARDS) == [
        (1, "Cr", 7, "LSD-5", 0.125, 0.125, 0.125, 1, 2),
        (1, "Fe", 1, "LSD-1", 0.25, 0.1625, 0.3, 0.65, 2),
    ]


def test_qc_blank_matrix(answer):
    readings = export(
        1,
        *(reading("QCB-PVC", conc, 2, 10) for conc in (-0.5, 3)),
        *(reading("QCB-MCE", conc) for conc in (None, 4)),
        reading("QCB-pvc", 5),
        reading("QCB-WIPE", 6, label="Cr"),
        spike(7),
    )
    expected = [(1, "Cr", None, None, 6, 1, 0), (1, "Fe", -10, None, None, 5, 1)]
    assert answer("qc_blank_matrix", readings=readings * 2) == expected


def test_verification_drift(answer):
    readings = export(
        1, *map(reading, ["ICV1", "ICV1", "CCVF", "CCV2", "CCVF"], [8, 12, 11, 1, None])
    )
    readings += export(2, reading("ICV1", 10), reading("CCVF", 8.9)) + export(
        3, reading("ICV1", 0), reading("CCVF", 1)
    )
    assert answer(
        "verification_drift",
        readings=readings + readings[:1] + export(4, reading("CCVF", 1)),
    ) == [
        (1, "Fe", 2, 10, 1, 11, 1.1, True),
        (2, "Fe", 1, 10, 1, 8.9, 0.89, False),
        (3, "Fe", 1, 0, 1, 1, None, False),
        (4, "Fe", 0, None, 1, 1, None, False),
    ]


REQUEST_TABLES = {
    "readings": export(
        1,
        BLANK,
        *(reading(name, 1, label=label) for name in "12345" for label in ("Fe", "Cr")),
    ),
    "sample_logins": register(
        1,
        *(
            login(name, test=test)
            for name, test in zip("123", [" IRON ", "iron oxide", "weld"])
        ),
        *(login(name, test=test) for name, test in zip("456", ["Gold", None, "Iron"])),
        LISTED_BLANK,
    ),
    "compound_conversions": [
        {"to_analyte": "Iron Oxide", "from_analyte": "Iron", "multiplier": 1.5}
    ],
    "test_panels": PANELS,
}


def test_requested_test_results(answer):
    assert answer(
        "requested_test_results",
        "line_no test_name matched_as result",
        **REQUEST_TABLES,
    ) == [
        (1, "Iron", "element", 0.01),
        (2, "Iron Oxide", "compound", 0.015),
        (3, "Chromium", "panel", None),
        (3, "Iron", "panel", 0.01),
        (7, "Iron", "element", 0.0003),
    ]


def test_unfulfilled_tests(answer):
    expected = [(3, 2, 1), (4, None, 0), (5, None, 0), (6, 1, 0)]
    assert (
        answer("unfulfilled_tests", "line_no n_ordered n_delivered", **REQUEST_TABLES)
        == expected
    )


def test_reading_dispositions(answer):
    readings = export(
        1,
        *(
            reading("1", conc, dilution)
            for conc, dilution in [(None, 1), (20, 1), (10, 2), (9, 2)]
        ),
        reading("2", 50),
        reading("3", 1),
        *(reading("4", 50, dilution) for dilution in (1, 2)),
        reading("Rinse", 0),
    )
    logins = register(1, *map(login, "1124")) + register(2, login("3"))
    columns = "row_seq disposition chosen_row_seq"
    assert answer(
        "reading_dispositions", columns, readings=readings * 2, sample_logins=logins
    ) == [
        (1, "incomplete", 3),
        (2, "over_range", 3),
        (3, "reported", 3),
        (4, "superseded", 3),
        (5, "reported", 5),
        (6, "unregistered", 6),
        (7, "over_range", None),
        (8, "over_range", None),
    ]


def test_frequent_ignored_ids(answer):
    sample_ids = (
        ["Rinse"] * 2996 + ["High5"] * 3 + ["rinse", "HIGH5", "1-001", None, "N/A"]
    )
    readings = export(1, *(reading(sample_id, 0) for sample_id in sample_ids))
    assert answer("frequent_ignored_ids", readings=readings * 2) == [
        ("High5", 3, 3000),
        ("Rinse", 2996, 3000),
    ]


def test_register_reconciliation(answer):
    readings = export(
        1,
        *(
            reading(name, 1)
            for name in ["1-001", "1-002", "1-002", "1_003", "--", "2-001", "Rinse"]
        ),
    )
    logins = register(
        1, *map(login, ["1-001", "1-002", "1-002", "10-03", "1-003", "?", None])
    )
    logins += register(2, login("2-001"))
    assert answer(
        "register_reconciliation", readings=readings * 2, sample_logins=logins * 2
    ) == [
        (1, "--", "not_registered", 0, 1, None),
        (1, "1-002", "registered_again", 2, 2, None),
        (1, "1-003", "not_measured", 1, 0, None),
        (1, "10-03", "not_measured", 1, 0, None),
        (1, "1_003", "not_registered", 0, 1, "1-003"),
        (1, "2-001", "not_registered", 0, 1, None),
        (1, "?", "not_measured", 1, 0, None),
        (2, "2-001", "not_measured", 1, 0, None),
    ]


def test_orders_without_blank(answer):
    readings = export(
        1,
        BLANK,
        *(reading(name, 1, label=label) for name in "12345" for label in ("Fe", "Cr")),
    )
    order_logins = [
        login(name, order_id) for name, order_id in zip("12345", [1, 2, 3, 3, None])
    ]
    logins = register(
        1, *order_logins, LISTED_BLANK, login("9", 2, is_blank=1, matrix=WIPE)
    )
    assert answer("orders_without_blank", readings=readings, sample_logins=logins) == [
        (1, 1, PVC_FILTER, 1, 1, 1, "not_measured"),
        (1, 2, PVC_FILTER, 2, 1, 2, "other_medium"),
        (1, 3, PVC_FILTER, 4, 2, 2, "not_submitted"),
    ]


def test_verification_brackets(answer):
    readings = export(
        1,
        reading("1", 1),
        reading("ICV1", 10),
        reading("2", 1),
        reading("CCV2", None),
        reading("CCV2", 5, wavelength="259.9"),
        reading("CCV3", 9),
        reading("3", 1),
        reading("CCVF", 8),
        reading("4", 1),
    )
    assert answer("verification_brackets", readings=readings * 2) == [
        (1, 1, "1", "Fe", None, None, 2, 10, False),
        (1, 3, "2", "Fe", 2, 10, 6, 9, True),
        (1, 7, "3", "Fe", 6, 9, 8, 8, False),
        (1, 9, "4", "Fe", 8, 8, None, None, False),
    ]


def test_carryover_suspects(answer):
    samples = [
        ("1", 50),
        ("Rinse", None),
        ("2", 0.5),
        ("3", 50),
        ("4", 0.51),
        ("5", 10),
        ("6", 0.01),
        ("7", 50),
    ]
    samples += [("7", 0.1), (None, 50), ("8", 0.1), ("9", 50), ("10", 0)]
    readings = export(1, *(reading(*sample) for sample in samples))
    expected = [
        (1, 3, "2", "Fe", 0.5, 1, "1", 50),
        (1, 11, "8", "Fe", 0.1, 10, None, 50),
    ]
    assert answer("carryover_suspects", readings=readings * 2) == expected


def test_dilution_agreement(answer):
    samples = [
        ("1", 10, 1),
        ("1", 1, 10),
        ("1", 5.5, 2),
        ("1", 4, 2),
        ("2", 4, 1),
        ("2", 0.29, 5),
        ("2", 0.3, 10),
    ]
    samples += [("3", 1, 1), ("3", 1, 1), ("4", -1, 1), ("4", 1, 2)]
    readings = export(
        1,
        *(reading(*sample) for sample in samples),
        reading("3", 0.5, 2, wavelength="259.9"),
    )
    expected = [
        (1, "1", "Fe", 1, 10, 3, 11, 1.1, True),
        (1, "2", "Fe", 5, 4, 7, 3, 0.75, False),
    ]
    assert answer("dilution_agreement", readings=readings * 2) == expected


def test_spectral_line_agreement(answer):
    conc_pairs = {"1": (4, 5), "2": (0.15, 0.3), "3": (0.1, 0.2), "4": (-2, 0)}
    paired = [
        reading(name, conc, wavelength=wavelength, measured_at=START)
        for name, concs in conc_pairs.items()
        for wavelength, conc in zip(("238.2", "259.9"), concs)
    ]
    unpaired = [reading("5", conc, measured_at=START) for conc in (1, 9)] + [
        reading("1", 99)
    ]
    columns = "sample_number n_lines min_conc max_conc relative_spread disagrees"
    assert answer(
        "spectral_line_agreement", columns, readings=export(1, *paired, *unpaired) * 2
    ) == [
        ("1", 2, 4, 5, 0.2, False),
        ("2", 2, 0.15, 0.3, 0.5, True),
        ("3", 2, 0.1, 0.2, 0.5, False),
        ("4", 2, -2, 0, None, False),
    ]


def test_replicate_precision(answer):
    replicates = {
        "1": (4, 5, 6),
        "2": (1, 3),
        "too low": (0.1, 0.2),
        "4": (50, 90),
        "5": (10, 11),
    }
    rows = [
        reading(f"#{name}", conc)
        for name, concs in replicates.items()
        for conc in concs
    ] + [reading("#1", 1, 5)]
    readings = export(1, *rows) * 2 + export(99, *rows)
    expected = [(7, "Fe", 2, 3, sqrt((2 * 0.2**2 + 0.5) / 3), sqrt(0.5))]
    assert (
        answer(
            "replicate_precision",
            readings=readings,
            instrument_runs=make_instrument_runs(1),
        )
        == expected
    )


def test_run_qc_scorecard(answer):
    spike_run = make_spike_run(
        1,
        *map(spike, (90, 89, 111)),
        *(reading("HIGH5", conc, nominal=5) for conc in (5, 4)),
        *(reading("LSD-1", conc, nominal=0.25) for conc in (0.25, 0.25, 1, None)),
        reading("0", 0.91),
        *(reading(name, 0.5) for name in "123"),
    )
    logins = register(
        1, LISTED_BLANK, login("1"), login("2", matrix=WIPE), login("3", is_blank=1)
    )
    logins += register(3, login("1"))
    readings = spike_run * 2 + export(2, reading("Rinse", 0))
    assert answer(
        "run_qc_scorecard",
        readings=readings,
        sample_logins=logins,
        instrument_runs=make_instrument_runs(1),
    ) == [
        (1, 7, 2, 1, 4, 2, 3, 1, 2, 1, 2, 1, 1),
        (2, None, *[0] * 11),
    ]


def test_unverified_non_detects(answer):
    standards = {
        1: [],
        2: [(0.5, 0.5), (0.1, None)],
        3: [(0.5, 0.5), (0.1, 0.3)],
        4: [(0.1, 0.3), (0.3, 0.3)],
    }
    readings, logins = [], []
    for run_id, levels in standards.items():
        low_standards = (
            reading("LSD-1", conc, nominal=nominal) for conc, nominal in levels
        )
        readings += export(
            run_id, reading("1", 0.29), reading("2", 0.3), BLANK, *low_standards
        )
        logins += register(run_id, login("1"), login("2"), LISTED_BLANK)
    assert answer(
        "unverified_non_detects", readings=readings * 2, sample_logins=logins
    ) == [
        (1, 1, "Fe", "1", 0.3, 0, "none_measured"),
        (2, 1, "Fe", "1", 0.3, 2, "none_low_enough"),
        (3, 1, "Fe", "1", 0.3, 2, "failed"),
    ]


def test_correction_dependent_verdicts(answer):
    # In 10 mL the quantitation limit is 3 µg, and the exposure limit for 1 L of air is 5 µg.
    readings = export(
        1, reading("1", 1, 1, 10), reading("2", 2, 1, 10), reading("0", 0.8, 1, 10)
    )
    readings += make_spike_run(
        2, spike(90), reading("1", 4.95), reading("2", 4.5), BLANK
    )
    logins = make_logins_for_runs(
        [1, 2], login("1", volume=1.0), login("2", volume=1.0), LISTED_BLANK
    )
    assert answer(
        "correction_dependent_verdicts", readings=readings, sample_logins=logins
    ) == [
        (1, 1, "Fe", "1", 8, 1, 0.6, 2, 0.6, True, False),
        (2, 1, "Fe", "1", 0, 0.9, 1.1, 1.1, 0.99, False, True),
    ]


def test_strict_rules_impact(answer):
    samples = (
        BLANK,
        reading("1", 900),
        reading("1", 90, 10),
        reading("2", 0.2, 10),
        reading("3", 1),
        reading("4", 1),
    )
    logins = make_logins_for_runs(
        [1, 2], LISTED_BLANK, login("1"), login("2"), login("3"), login("4", order_id=2)
    )
    tables = {
        "readings": export(1, *samples) + export(2, BLANK, samples[4]),
        "sample_logins": logins,
    }
    assert answer(
        "strict_rules_impact", "usual_verdict strict_verdict n_rows n_runs", **tables
    ) == [
        ("absent", "above", 1, 1),
        ("detected", "detected", 2, 2),
        ("detected", "not_detected", 1, 1),
        ("no_result", "no_result", 1, 1),
    ]


def test_latest_sample_results(answer):
    readings = export(5, reading("2", 0.1), BLANK)
    logins = register(5, login("2", matrix=WIPE), LISTED_BLANK | {"matrix": WIPE})
    for run_id, day in [(1, 9), (2, 9), (3, 1), (4, 20)]:
        readings += export(
            run_id,
            reading("1", run_id, measured_at=timestamp_at_day(day)),
            *[BLANK] * (run_id != 4),
        )
        logins += register(run_id, login("1"), login("1", volume=1.0), LISTED_BLANK)
    assert answer("latest_sample_results", readings=readings, sample_logins=logins) == [
        ("1", "Fe", 3, 2, 0.02, AIR_UNITS, False, 1, 0.01, AIR_UNITS),
        ("2", "Fe", 1, 5, 0.4, WIPE_UNITS, True, None, None, None),
    ]


def test_top_exposures(answer):
    names = [f"{number:02}" for number in range(1, 25)]
    readings = export(
        1,
        BLANK,
        *(reading(name, {"23": 8, "24": 9, "01": 0.1}.get(name, 1)) for name in names),
    )
    readings += export(2, BLANK, reading("24", 0.5, measured_at=timestamp_at_day(1)))
    logins = make_logins_for_runs(
        [1, 2],
        LISTED_BLANK,
        *(login(name, volume=0.001 if name == "01" else 100.0) for name in names),
    )
    actual = answer(
        "top_exposures",
        "place sample_number result",
        readings=readings,
        sample_logins=logins,
    )
    assert actual == [
        (1, "23", 0.08),
        *((rank, f"{rank:02}", 0.01) for rank in range(2, 21)),
    ]


def test_limit_exceedances(answer):
    # The spikes give a recovery of 1 with an uncertainty of 0.1. The MCE filters have no spikes.
    readings = make_spike_run(
        1,
        *map(spike, (95, 100, 105)),
        BLANK,
        *map(reading, "123456", (6, 4.6, 4.5, 0.1, 5, 5.5)),
    )
    pvc_logins = [
        login(name, volume=volume)
        for name, volume in zip("1234", (1.0, 1.0, 1.0, 0.03))
    ]
    mce_logins = [
        login(name, volume=1.0, matrix=MCE_FILTER, is_blank=int(name == "0"))
        for name in "560"
    ]
    columns = "sample_number tlv_ratio lower_ratio upper_ratio verdict"
    logins = register(1, *pvc_logins, *mce_logins, LISTED_BLANK)
    assert answer(
        "limit_exceedances", columns, readings=readings, sample_logins=logins
    ) == [
        ("1", 1.2, 1.08, 1.32, "above"),
        ("2", 0.92, 0.828, 1.012, "possibly_above"),
        ("4", 2, 1.8, 2.2, "loq_above_limit"),
        ("6", 1.1, 1.1, 1.1, "above"),
    ]


def test_order_exposure_summary(answer):
    readings = export(1, BLANK, *map(reading, "12345", (0.1, 1.5, 7.5, 1, 5)))
    timed_logins = [
        login(name, volume=1.0, sampling_time=time)
        for name, time in zip("123", (30.0, 0.0, 10.0))
    ]
    logins = register(
        1,
        *timed_logins,
        login("4", volume=-1.0),
        LISTED_BLANK,
        login("5", 2, volume=1.0),
        login("0", 2, 1),
    )
    assert answer(
        "order_exposure_summary", readings=readings, sample_logins=logins
    ) == [
        (1, 1, "Fe", AIR_UNITS, 3, 2, 1, 7.5, 3.1, 1.5, 5, 2.1),
        (1, 2, "Fe", AIR_UNITS, 1, 1, 0, 5, 5, 5, None, None),
    ]


def test_mixture_exposure_index(answer):
    masses = {"0": (0, 0), "1": (5, 0.4), "2": (10, 0.1), "3": (0.1, 0.1), "4": (9, 9)}
    readings = make_iron_chromium_readings(masses)
    air_logins = [
        login(name, volume=1.0, sampling_time=time)
        for name, time in zip("123", (120.0, 0.0, 60.0))
    ]
    logins = register(
        1,
        *air_logins,
        login("4", matrix=WIPE),
        LISTED_BLANK,
        LISTED_BLANK | {"matrix": WIPE},
    )
    assert answer(
        "mixture_exposure_index", readings=export(1, *readings), sample_logins=logins
    ) == [
        (1, 1, "1", 2, 2, "Cr", 1, 0.5, True),
        (1, 2, "2", 1, 2, "Fe", 2, None, False),
    ]


def test_exceedance_rollup(answer):
    readings = export(
        1,
        BLANK,
        reading("1", 6),
        reading("2", 0.1),
        reading("3", 5, measured_at=datetime(2025, 4, 1)),
    )
    air_logins = (
        login("1", volume=1.0),
        login("2", volume=0.01),
        login("3", order_id=2, volume=1.0),
    )
    logins = register(
        1, *air_logins, login("1", volume=0.0), LISTED_BLANK, login("0", 2, 1)
    )
    metrics_by_month = {
        "2025-03": (2, 1, 1, 1, 0.5),
        "2025-04": (1, 1, 1, 0, 0),
        "ALL": (3, 2, 2, 1, 1 / 3),
    }
    assert answer("exceedance_rollup", readings=readings, sample_logins=logins) == [
        (month, units, analyte, *metrics)
        for month, metrics in metrics_by_month.items()
        for units in ("ALL", AIR_UNITS)
        for analyte in ("ALL", "Fe")
    ]


def test_historical_bias_uncertainty(answer):
    mass_day_pairs = [(92, 0), (96, 0), (50, 0), (100, 90), (50, 91)]
    readings = make_spike_run(
        1,
        *(
            spike(mass, measured_at=timestamp_at_day(day))
            for mass, day in mass_day_pairs
        ),
    ) * 2 + make_spike_run(99, spike(100))
    columns = "qc_date n_history mean_recovery qc_bias qc_uncertainty"
    assert answer(
        "historical_bias_uncertainty",
        columns,
        readings=readings,
        instrument_runs=make_instrument_runs(1),
    ) == [
        (date(2025, 3, 3), 0, None, None, None),
        (date(2025, 6, 1), 2, 0.94, -0.06, 2 * sqrt(0.0008) / 0.94),
        (date(2025, 6, 2), 1, 1, 0, None),
    ]


def test_historical_control_chart(answer):
    readings = make_spike_run(1, *map(spike, (99, 99, 100, 101, 101, 50, None)))
    readings += make_spike_run(
        2,
        *(
            spike(mass, measured_at=timestamp_at_day(1))
            for mass in (120, *[100] * 20, 104)
        ),
    )
    columns = "run_id row_seq center_line lower_limit upper_limit out_of_control failure_streak"
    chart = answer(
        "historical_control_chart",
        columns,
        readings=readings * 2,
        instrument_runs=make_instrument_runs(1, 2),
    )
    assert chart[4:8] == [
        (1, 6, None, None, None, None, 0),
        (1, 7, 1, 0.97, 1.03, True, 1),
        (2, 2, 1, 0.97, 1.03, True, 2),
        (2, 3, 1, 0.97, 1.03, False, 0),
    ]
    assert chart[27:] == [(2, 23, 1, 1, 1, True, 0)]


def test_field_blank_trend(answer):
    mass_day_pairs = [(-1, 0), (0.5, 0), (0.7, 0), (2, 0), (1, 30), (0, 90)]
    readings = export(
        1,
        *(
            reading(str(i), mass, measured_at=timestamp_at_day(day))
            for i, (mass, day) in enumerate(mass_day_pairs)
        ),
    )
    blank_logins = (login(str(i), is_blank=1) for i in range(6))
    logins = register(1, *blank_logins, login("3", is_blank=1, matrix=None), login("3"))
    assert answer("field_blank_trend", readings=readings, sample_logins=logins) == [
        (PVC_FILTER, "Fe", date(2025, 3, 1), 4, 1, 0.25, 0.6, None),
        (PVC_FILTER, "Fe", date(2025, 4, 1), 1, 1, 1, 1, 0.25),
        (PVC_FILTER, "Fe", date(2025, 6, 1), 1, 0, 0, 0, None),
    ]


def test_instrument_drift_model(answer):
    def make_spike_pair(day: int) -> list[dict]:
        return [
            spike(
                100 - day / 10 + error,
                measured_at=datetime(2025, 1, 1) + timedelta(day),
            )
            for error in (-2, 2)
        ]

    spikes = [row for day in range(0, 50, 10) for row in make_spike_pair(day)]
    readings = (
        make_spike_run(1, *spikes, spike(64)) * 2
        + make_spike_run(2, *spikes[1:])
        + make_spike_run(3, *spikes[:4] * 3)
    )
    instrument_runs = [
        {"run_id": run_id, "instrument_id": run_id} for run_id in (1, 2, 3)
    ]
    expected = [(1, "Fe", 10, 1, -0.001, sqrt(10 * 0.02**2 / 8), 0.93)]
    assert (
        answer(
            "instrument_drift_model", readings=readings, instrument_runs=instrument_runs
        )
        == expected
    )


@pytest.mark.parametrize(
    ("level", "step"), [(0, 1 / 64), (1024, 2**-17), (2**20, 2**-10)]
)
def test_iron_interference_model(answer, level, step):
    readings = []
    for i in range(10):
        trace_elements = [
            ("Cr", "267", 0.25),
            ("Cr", "283", 0.25 + i * step),
            ("Ca", "315", 0.25),
            ("Ca", "317", 0.5),
        ]
        trace_elements += [
            ("Cr", "283", 0.9),
            ("Na", "588", 0.5),
            ("Na", "589", 0.5 if i else 1),
        ]
        for label, wavelength, conc in [
            *trace_elements,
            ("Fe", "238", level + i * step),
        ]:
            readings.append(
                reading(
                    str(i), conc, label=label, wavelength=wavelength, measured_at=START
                )
            )
    calcium, chromium = answer("iron_interference_model", readings=export(1, *readings))
    assert calcium == ("Ca", 315, 317, 10, 0.25, 0, None)
    assert chromium[:4] == ("Cr", 267, 283, 10)
    assert [value.expected for value in chromium[4:]] == approx(
        [-level, 1, 1], rel=1e-6, abs=1e-9
    )


def test_element_correlations(answer):
    masses = (
        {"0": (0, 0)} | {str(i): (i, 2 / i) for i in range(1, 11)} | {"11": (5, 0.1)}
    )
    readings = make_iron_chromium_readings(masses)
    logins = register(1, LISTED_BLANK, *(login(str(i)) for i in range(1, 12)))
    ratio = exp(sum(log(2 / i**2) for i in range(1, 11)) / 10)
    expected = [("Cr", "Fe", 10, -1, ratio)]
    assert (
        answer(
            "element_correlations", readings=export(1, *readings), sample_logins=logins
        )
        == expected
    )


def test_order_certificates(answer):
    readings = export(
        1, reading("2", 50), reading("10", 5), reading("0", 2), reading("3", 1)
    )
    readings += make_spike_run(2, spike(100), reading("10", 0.1), BLANK)
    logins = (
        login("2", customer_sample_number='a "b"\n'),
        login("10"),
        LISTED_BLANK | {"test": None},
        login("3", None),
    )
    columns = "order_id entry_no sample_number customer_sample_number run_id result_text qualifiers"
    assert answer(
        "order_certificates",
        columns,
        readings=readings,
        sample_logins=make_logins_for_runs([1, 2], *logins),
    ) == [
        (1, 1, "10", None, 2, "<0.003", ""),
        (1, 2, "2", 'a "b"\n', 1, "0.5", "BEQ"),
    ]


def test_qc_failure_recall(answer):
    masses = 100, 50, 100, 50, None, 50, 100, 50, 50
    spikes = [
        spike(mass, measured_at=timestamp_at_minute(10 * i))
        for i, mass in enumerate(masses)
    ]
    samples = [
        reading(str(minute), 1, measured_at=timestamp_at_minute(minute))
        for minute in (15, 20, 59, 60)
    ]
    tables = {
        "readings": make_spike_run(1, *spikes) * 2
        + export(2, *samples, BLANK)
        + export(99, *samples, BLANK),
        "sample_logins": make_logins_for_runs(
            [2, 99], *map(login, ("15", "20", "59", "60")), LISTED_BLANK
        ),
        "instrument_runs": make_instrument_runs(1, 2),
    }
    assert answer(
        "qc_failure_recall",
        "run_id sample_number suspect_from suspect_to n_failed",
        **tables,
    ) == [
        (2, "20", timestamp_at_minute(20), timestamp_at_minute(60), 2),
        (2, "59", timestamp_at_minute(20), timestamp_at_minute(60), 2),
        (2, "60", timestamp_at_minute(60), None, 2),
    ]


def test_results_as_first_known(answer):
    readings = export(
        1,
        reading("QCB-PVC", 10, loaded_at=timestamp_at_minute(8)),
        reading("1", 5.5),
        reading("0", 0.55),
        reading("2", 5.5, loaded_at=timestamp_at_minute(3)),
        reading("QCB-PVC", -10),
        spike(100),
        reading("3", 5.5),
        reading("4", 5.5),
        *(reading("5", 18.55, loaded_at=timestamp_at_minute(9)) for _ in range(2)),
        reading("HIGH25", 25, nominal=25),
    )
    logins = register(1, *(login(name, volume=1.0) for name in "123456"), LISTED_BLANK)
    assert answer(
        "results_as_first_known", readings=readings * 2, sample_logins=logins
    ) == [
        (1, 1, "Fe", timestamp_at_minute(2), None, "no_result", 5.5, "above", True),
        (1, 2, "Fe", timestamp_at_minute(3), 4.95, "detected", 5.5, "above", True),
        (1, 3, "Fe", timestamp_at_minute(7), 4.5, "detected", 5.5, "above", True),
        (1, 4, "Fe", timestamp_at_minute(8), 5.5, "above", 5.5, "above", False),
        (1, 5, "Fe", timestamp_at_minute(9), None, "absent", 20, "above", True),
    ]


def test_instrument_comparison(answer):
    masses = {1: (1, 2, 3, 4, 0.1), 2: (9, 9), 3: (3, 5, 7, 11, 5)}
    readings, logins = [], []
    for run_id, values in masses.items():
        readings += export(
            run_id, *(reading(str(i), value) for i, value in enumerate(values))
        )
        logins += register(run_id, *map(login, "01234"))
    instrument_runs = [
        {"run_id": run_id, "instrument_id": min(run_id, 2)} for run_id in masses
    ]
    ratio = (3 * 5 * 7 / 6) ** (1 / 3)
    assert answer(
        "instrument_comparison",
        readings=readings,
        sample_logins=logins,
        instrument_runs=instrument_runs,
    ) == [
        (1, "Fe", 3, 1 / ratio, 0.5, -0.5),
        (2, "Fe", 3, ratio, 2, 1),
    ]
