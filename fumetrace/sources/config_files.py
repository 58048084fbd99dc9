"""Read and write the manually maintained CSV files of element settings and compound conversions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fumetrace import schemas
from fumetrace.functions.cells import has_value
from fumetrace.operators.limits import ConfigurationError, validate_configuration
from fumetrace.sources.archive import Archive

SETTINGS_FILE = "element_settings.csv"
CONVERSIONS_FILE = "compound_conversions.csv"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _scan(
    spark: SparkSession, path: str, headers: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Read a configuration file by header name. A non-numeric limit raises an error instead of becoming null."""
    # Use a null sentinel that never occurs in a file, so a quoted empty name stays distinct from a missing one.
    raw_df = spark.read.csv(
        path,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue="\0",
        **_CSV_OPTIONS,
    )
    raw_df = raw_df.toDF(
        *(name.removeprefix("\N{BYTE ORDER MARK}") for name in raw_df.columns)
    )
    if missing_headers := [
        header for header in headers.values() if header not in raw_df.columns
    ]:
        raise ConfigurationError(
            f"{path} lacks the columns {', '.join(missing_headers)}"
        )

    numeric_columns = [
        headers[field.name] for field in schema if field.dataType == schemas.DOUBLE
    ]
    invalid_condition = " OR ".join(
        f"({has_value(column)} AND try_cast({column} AS DOUBLE) IS NULL)"
        for column in numeric_columns
    )
    if invalid_rows := raw_df.filter(invalid_condition).take(1):
        raise ConfigurationError(
            f"{path} has a value that is no number in {tuple(invalid_rows[0])}"
        )
    return raw_df.selectExpr(
        *(
            f"try_cast({headers[field.name]} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def scan_element_settings(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-element limits with the schema `schemas.ELEMENT_SETTINGS`."""
    return _scan(spark, path, schemas.SETTINGS_HEADERS, schemas.ELEMENT_SETTINGS)


def scan_conversions(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-compound multipliers with the schema `schemas.COMPOUND_CONVERSIONS`."""
    return _scan(spark, path, schemas.CONVERSION_HEADERS, schemas.COMPOUND_CONVERSIONS)


def read_configuration(spark: SparkSession, folder: str) -> Archive:
    """Read and validate both files in a configuration folder and return them as a two-table archive."""
    settings_df = scan_element_settings(spark, f"{folder}/{SETTINGS_FILE}")
    conversions_df = scan_conversions(spark, f"{folder}/{CONVERSIONS_FILE}")
    validate_configuration(settings_df, conversions_df)
    return Archive(spark).replacing(
        element_settings=settings_df, compound_conversions=conversions_df
    )


def write_configuration(archive: Archive, folder: str) -> None:
    """Write an archive's two configuration tables as CSV to a new configuration folder."""
    for table_name, headers, file_name in (
        ("element_settings", schemas.SETTINGS_HEADERS, SETTINGS_FILE),
        ("compound_conversions", schemas.CONVERSION_HEADERS, CONVERSIONS_FILE),
    ):
        archive[table_name].select(*headers).toDF(*headers.values()).write.csv(
            f"{folder}/{file_name}", **_CSV_OPTIONS
        )
