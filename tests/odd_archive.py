"""Generate a random archive of synthetic test data with deliberately corrupted values.

Covers extreme IDs, a skewed run holding a third of the rows, a row duplicated hundreds of times, readings
exactly at the limits, and timestamps that cross the start of daylight saving time.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from fumetrace import schemas
from fumetrace.rules import MCE_FILTER, PVC_FILTER, WIPE
from tests.support import (
    CONVERSIONS,
    SETTINGS,
    lines_to_csv,
    export,
    make_inbox_file,
    login,
    timestamp_at_minute,
    reading,
    register,
)

EMISSION_LINES = [
    ("Fe", 238.2),
    ("Fe", 259.9),
    ("Cr", 205.6),
    ("Cr", 267.7),
    ("Cr", 283.6),
    ("Ca", 317.9),
    ("K", 766.5),
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "\t",
    "N/A",
    "NaN",
    "Inf",
    "1e999",
    "0,25",
    "1d",
    "0x10",
    " 2 ",
    "+.5",
    "5.",
    "-3",
    "0",
]
EDGE_CASE_NUMBERS += ["2.7", "1\n", "١٢", "3000000000", "1E1"]
EDGE_CASE_SAMPLE_NAMES = [
    None,
    " ",
    "NA",
    "Rinse",
    "qc1-PVC",
    "QC",
    "QCB",
    "LSD1",
    "ICV1 ",
    "Étalon",
    "#12",
    "𝒜1",
    "²",
    " 1-001",
]
EDGE_CASE_LABELS = [
    None,
    " ",
    "NA",
    "Na 589",
    "..",
    ". 1",
    " K",
    "K.766",
    "K766",
    "Zz 1",
    "é1",
]
EDGE_CASE_MEDIA = [None, "N/A", "wipe", "Wipe ", "Quartz"]
REQUESTED_TESTS = [
    "Iron",
    " iron ",
    "IRON OXIDE",
    "Chromium",
    "Fume Panel",
    "Empty Panel",
    "Lost Oxide",
    "Éclat",
    "?",
    None,
]
RUN_IDS = [-(2**40), -1, 0, 7, 8, 9, 10, 11, 2**20 + 1, 2**62]
SKEWED_RUN_ID = 7


class _LabDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def mostly(self, default, edge_cases: list, probability: float = 0.04):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def logins(self, first_order_id: int) -> list[dict]:
        rows = []
        for order_id in (first_order_id, first_order_id + 1, self.random.randrange(40)):
            matrix = self.random.choice([PVC_FILTER, PVC_FILTER, MCE_FILTER, WIPE])
            test = self.random.choice(REQUESTED_TESTS)
            for sample_index in range(1, 6):
                row = login(
                    self.mostly(
                        f"{order_id}-00{sample_index}",
                        [None, f"{order_id}-001", f"{order_id}_00{sample_index}"],
                        0.08,
                    ),
                    self.mostly(order_id, [None]),
                    self.mostly(
                        int(sample_index > self.random.choice([3, 4, 4, 4, 5])),
                        [None, -1],
                    ),
                    self.mostly(matrix, EDGE_CASE_MEDIA),
                    self.mostly(
                        self.random.uniform(50, 900),
                        [None, 0.0, -5.0, math.nan, math.inf],
                        0.1,
                    ),
                    test=test,
                    sampling_time=self.mostly(240.0, [None, 0.0, 90.0], 0.3),
                    customer_sample_number=self.random.choice(
                        ["007", ' a, "b" ', "x\r\ny", "溶接\\", "NA", ""]
                    ),
                )
                rows.append(row)
        return rows

    def solutions(self, logins: list[dict]) -> list[tuple]:
        """Return the name, true concentration, dilution, digest volume and nominal value of each solution."""
        solutions = [
            ("ICV1", 1, None, None, None),
            ("HIGH5", 5, None, None, 5.5),
            ("HIGH50", 50, None, None, 50),
        ]
        solutions += [("LSD-1", 0.1, None, None, 0.1), ("LSD-2", 0.3, None, None, 0.3)]
        for medium in ("PVC", "MCE", "WIPE", "PVC"):
            solutions += [(f"QCB-{medium}", 0.01, 1, 10, None)] + [
                (f"QC{n}-{medium}", 1, 1, 10, 10) for n in (1, 2)
            ]
        for row in logins:
            conc = math.exp(
                self.random.gauss(-2, 1)
                if row["is_blank"]
                else self.random.gauss(0.5, 2.5)
            )
            for dilution in self.random.choice(
                [[1], [1], [1, 1], [1, 10], [2, 10, 100]]
            ):
                solutions.append(
                    (row["sample_number"], conc / dilution, dilution, 10, "see note")
                )
            solutions += [("CCV2", 1, None, None, None)] * (self.random.random() < 0.2)
        return [
            solution
            for solution in [*solutions, ("CCVF", 1, None, None, None)]
            if self.random.random() > 0.08
        ]

    def readings(self, logins: list[dict], timestamp: datetime) -> list[dict]:
        rows = []
        for name, conc, *volumes_and_nominal in self.solutions(logins):
            timestamp += timedelta(minutes=self.mostly(2, [30, 31, -45, 0]))
            loaded_at = timestamp + timedelta(hours=self.mostly(1, [24, 25, 900], 0.2))
            name = self.mostly(name, EDGE_CASE_SAMPLE_NAMES)
            for symbol, wavelength in EMISSION_LINES:
                measured_conc = conc * self.mostly(
                    self.random.gauss(1, 0.07), [0.9, 1, 1.1, -0.1, 3], 0.2
                )
                values = (
                    self.mostly(value, EDGE_CASE_NUMBERS, 0.02)
                    for value in (f"{measured_conc:.6f}", *volumes_and_nominal)
                )
                row = reading(
                    name,
                    *values,
                    self.mostly(f"{symbol} {wavelength}", EDGE_CASE_LABELS),
                )
                wavelength = self.mostly(str(wavelength), EDGE_CASE_NUMBERS, 0.02)
                rows.append(
                    row
                    | {
                        "wavelength": wavelength,
                        "measured_at": timestamp,
                        "loaded_at": loaded_at,
                    }
                )
        return rows

    def file_text(self, headers: dict[str, str], rows: list[dict]) -> str | None:
        columns = [*headers.items(), *self.mostly([], [[("remark", "Remark")]], 0.5)]
        self.random.shuffle(columns)
        rows_with_remarks = [
            row | {"remark": self.mostly("ok", [None, " ", "NA"])} for row in rows
        ]
        text = lines_to_csv(
            dict(columns), rows_with_remarks, self.random.choice(["\n", "\r\n", "\n\n"])
        )
        corrupted_texts = [
            None,
            " \n",
            text.replace(",", ";"),
            "\N{BYTE ORDER MARK}" + text,
            text + "1,2",
            text.rstrip(),
        ]
        return self.mostly(text, corrupted_texts, 0.4)

    def amendment(self, amendment_id: int, logins: list[dict]) -> dict:
        row = self.random.choice(logins[:60])
        updates = self.random.choice(
            [{"volume": 77.0}, {"is_blank": 1}, {"matrix": WIPE}, {"line_no": 999}, {}]
        )
        change_type = self.mostly("upsert", ["delete", "delete", "UPSERT", None], 0.4)
        amended_at = self.mostly(
            timestamp_at_minute(self.random.randrange(4)), [None], 0.1
        )
        return (
            row
            | updates
            | {
                "amendment_id": amendment_id,
                "amended_at": amended_at,
                "change_type": change_type,
            }
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows
            + self.random.choices(rows, k=len(rows) // 20)
            + [self.random.choice(rows)] * 300
        )
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return the rows of every archive table, keyed by table name."""
    generator = _LabDataGenerator(seed)
    readings, logins, files = [], [], []
    for batch_index, run_id in enumerate(RUN_IDS + [SKEWED_RUN_ID] * 4):
        run_logins = generator.logins(100 + 2 * batch_index)
        run_readings = generator.readings(
            run_logins, datetime(2025, 3, 9, 1) + timedelta(days=17 * batch_index)
        )
        offset = batch_index * 2**33
        if run_id != 10:
            logins += [
                row | {"run_id": run_id, "line_no": offset + n}
                for n, row in enumerate(run_logins)
            ]
        if run_id != 11:
            readings += [
                row | {"run_id": run_id, "row_seq": offset + 3 * n - 9}
                for n, row in enumerate(run_readings)
            ]
        texts = {
            "export": generator.file_text(schemas.EXPORT_HEADERS, run_readings),
            "register": generator.file_text(schemas.REGISTER_HEADERS, run_logins),
        }
        for kind, text in texts.items():
            declared_kind = generator.mostly(kind, [None, "scan"])
            files.append(
                make_inbox_file(
                    len(files),
                    run_id,
                    declared_kind,
                    text,
                    generator.random.randrange(3),
                )
            )

    # Add a run with results so close to the limit that the corrections determine the verdict.
    borderline_concs = {
        "QCB-PVC": 0,
        "QC1-PVC": 9.5,
        "1-001": 5.2,
        "1-002": 5,
        "1-003": 0.4,
    }
    readings += export(
        12,
        *(reading(name, conc, 1, 10, 100) for name, conc in borderline_concs.items()),
    )
    logins += register(
        12,
        login("1-001", volume=10.0),
        login("1-002", volume=10.0),
        login("1-003", is_blank=1),
    )

    panels = [
        ("Fume Panel", "Fe"),
        ("fume panel ", "Fe"),
        ("Fume Panel", "Cr"),
        ("Empty Panel", None),
        (None, "K"),
    ]
    panels += [("Iron", "Cr"), ("éclat", "Fe")]
    instrument_ids = [1, 1, None, 1, 2, 2, 1, 2, 2]
    return {
        "readings": generator.with_copies(readings),
        "sample_logins": generator.with_copies(logins),
        "login_amendments": generator.with_copies(
            [generator.amendment(amendment_id, logins) for amendment_id in range(70)]
        ),
        "inbox_files": files,
        "element_settings": [
            *SETTINGS,
            {"element": "K", "loq_filter": math.nan, "tlv_wipe": math.nan},
        ],
        "compound_conversions": [
            *CONVERSIONS,
            {
                "to_analyte": 'Rust, "red"',
                "from_analyte": "Iron",
                "multiplier": math.nan,
                "tlv_filter": math.nan,
            },
            {"to_analyte": "Lost Oxide", "from_analyte": None, "multiplier": 2.0},
        ],
        "test_panels": [
            {"panel": panel, "element": element} for panel, element in panels
        ],
        "instrument_runs": [
            {"run_id": run_id, "instrument_id": instrument_id}
            for run_id, instrument_id in zip(RUN_IDS, instrument_ids)
        ],
    }
