"""Schemas for the archive tables and the report, and header mappings for the CSV files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fumetrace.rules import Rules

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def table(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


# Column name to CSV header mappings for instrument exports, sample registers and the two configuration files.
EXPORT_HEADERS = {
    "sample_id": "Sample ID",
    "analyte_name": "Analyte Name",
    "wavelength": "Wavelength",
    "conc_calib": "Conc (Calib)",
    "diluted_to_vol": "Diluted To Vol.",
    "sample_prep_vol": "Sample Prep Vol.",
    "description": "Description",
}
REGISTER_HEADERS = {
    "order_id": "OrderID",
    "sample_details_method": "SampleDetails.Method",
    "modified": "Modified",
    "sample_number": "SampleNumber",
    "customer_sample_number": "CustomerSampleNumber",
    "test": "Test",
    "is_blank": "IsBlank",
    "matrix": "Matrix",
    "blank_corrected": "Blank_Corrected",
    "volume": "Volume",
    "sampling_time": "SamplingTime",
}
SETTINGS_HEADERS = {
    "test": "Test",
    "element": "Element",
    "loq_filter": "LOQ_filter",
    "loq_wipe": "LOQ_wipe",
    "tlv_filter": "TLV_filter",
    "tlv_wipe": "TLV_wipe",
}
CONVERSION_HEADERS = {
    "from_analyte": "FromAnalyte",
    "to_analyte": "ToAnalyte",
    "multiplier": "Multiplier",
    "tlv_filter": "TLV_filter",
}

# Header/value pairs for any columns in a file beyond the required ones.
EXTRA_CELLS = ArrayType(table(header=TEXT, cell=TEXT))

EXPORT_LINES = table(run_id=LONG, row_seq=LONG, **dict.fromkeys(EXPORT_HEADERS, TEXT))
READINGS = table(EXPORT_LINES, measured_at=TIME, loaded_at=TIME)
SAMPLE_LOGINS = table(
    run_id=LONG,
    line_no=LONG,
    order_id=LONG,
    sample_details_method=TEXT,
    modified=TEXT,
    sample_number=TEXT,
    customer_sample_number=TEXT,
    test=TEXT,
    is_blank=INT,
    matrix=TEXT,
    blank_corrected=TEXT,
    volume=DOUBLE,
    sampling_time=DOUBLE,
)
ELEMENT_SETTINGS = table(
    element=TEXT,
    test=TEXT,
    loq_filter=DOUBLE,
    loq_wipe=DOUBLE,
    tlv_filter=DOUBLE,
    tlv_wipe=DOUBLE,
)
COMPOUND_CONVERSIONS = table(
    to_analyte=TEXT, from_analyte=TEXT, multiplier=DOUBLE, tlv_filter=DOUBLE
)
TEST_PANELS = table(panel=TEXT, element=TEXT)
INSTRUMENT_RUNS = table(run_id=LONG, instrument_id=LONG, started_at=TIME)
LOGIN_AMENDMENTS = table(
    table(amendment_id=LONG, amended_at=TIME, change_type=TEXT), SAMPLE_LOGINS
)
INBOX_FILES = table(
    file_id=LONG, run_id=LONG, kind=TEXT, file_name=TEXT, arrived_at=TIME, content=TEXT
)

CLEAN_READINGS = table(
    run_id=LONG,
    row_seq=LONG,
    sample_id=TEXT,
    role=TEXT,
    qc_matrix=TEXT,
    analyte=TEXT,
    wavelength=DOUBLE,
    conc=DOUBLE,
    dilution=INT,
    prep_volume=INT,
    nominal=DOUBLE,
    total_ug=DOUBLE,
    measured_at=TIME,
    loaded_at=TIME,
)

REPORT_KEY = ("run_id", "line_no", "analyte", "is_compound", "test_name")
REPORT = table(
    run_id=LONG,
    line_no=LONG,
    analyte=TEXT,
    is_compound=BOOLEAN,
    test_name=TEXT,
    order_id=LONG,
    method=TEXT,
    sample_number=TEXT,
    customer_sample_number=TEXT,
    requested_test=TEXT,
    is_blank=INT,
    matrix=TEXT,
    blank_corrected=TEXT,
    air_volume=DOUBLE,
    sampling_time=DOUBLE,
    wavelength=DOUBLE,
    conc=DOUBLE,
    dilution=INT,
    prep_volume=INT,
    total_ug=DOUBLE,
    ceiling=DOUBLE,
    total_prep_volume=LONG,
    recovery=DOUBLE,
    qc_uncertainty=DOUBLE,
    qc_bias=DOUBLE,
    qc_passed=BOOLEAN,
    loq_type=TEXT,
    tlv_type=TEXT,
    tlv=DOUBLE,
    loq=DOUBLE,
    loq_per_sample=DOUBLE,
    not_detected=BOOLEAN,
    blank_ug=DOUBLE,
    blank_failed=BOOLEAN,
    blank_corrected_ug=DOUBLE,
    qc_corrected_ug=DOUBLE,
    sample_bias=DOUBLE,
    sample_uncertainty=DOUBLE,
    element_tlv_ratio=DOUBLE,
    conversion_factor=DOUBLE,
    result=DOUBLE,
    units=TEXT,
    tlv_ratio=DOUBLE,
)


def get_report_schema(rules: Rules) -> StructType:
    """Return the report schema, adding the `over_range` flag if `rules.keep_over_range` is set."""
    return table(REPORT, over_range=BOOLEAN) if rules.keep_over_range else REPORT
