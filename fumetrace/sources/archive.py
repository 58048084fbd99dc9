"""The laboratory archive, which provides the input tables for every job."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from fumetrace import schemas
from fumetrace.functions.formulas import with_columns, quote_identifier, text
from fumetrace.sources import inbox
from fumetrace.sources.filesystem import exists
from fumetrace.sources.revisions import KeyedTable
from fumetrace.sources.run_tables import RunRanges

TABLE_SCHEMAS = {
    "readings": schemas.READINGS,
    "sample_logins": schemas.SAMPLE_LOGINS,
    "element_settings": schemas.ELEMENT_SETTINGS,
    "compound_conversions": schemas.COMPOUND_CONVERSIONS,
    "test_panels": schemas.TEST_PANELS,
    "instrument_runs": schemas.INSTRUMENT_RUNS,
    "login_amendments": schemas.LOGIN_AMENDMENTS,
    "inbox_files": schemas.INBOX_FILES,
}
_FILE_KINDS = {"readings": inbox.EXPORT, "sample_logins": inbox.REGISTER}


def get_loaded_lines_table(spark: SparkSession, folder: str, kind: str) -> KeyedTable:
    """Return the archive table that stores the lines loaded from files of the given kind."""
    return KeyedTable(
        spark, f"{folder}/{kind}_lines", inbox.LOADED_SCHEMAS_BY_KIND[kind], ["run_id"]
    )


def get_stored_table(spark: SparkSession, folder: str, name: str) -> KeyedTable:
    """Return an archive table keyed by `run_id`, which supports inserting and deleting whole runs."""
    return KeyedTable(spark, f"{folder}/{name}", TABLE_SCHEMAS[name], ["run_id"])


@dataclass(frozen=True)
class Archive:
    """Look up tables by name: supplied DataFrames first, then `<folder>/<name>.parquet`, then `get_stored_table`.

    Tables are opened lazily, so an archive does not need to contain all of them. In a folder
    loaded from CSV files, the loaded lines serve as the readings and the register, and any
    timestamp columns are null. With `extra_columns`, unknown columns in these two tables are
    preserved as extra cells, as they always are for loaded files.
    """

    spark: SparkSession
    folder: str | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)
    runs: RunRanges | None = None
    extra_columns: bool = False

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.tables:
            df = self.tables[name]
        elif self.folder is not None:
            df = self._open(name)
        else:
            raise KeyError(f"the archive has no table {name!r}")
        return (
            self.runs.select(df)
            if self.runs and "run_id" in TABLE_SCHEMAS[name].names
            else df
        )

    def _open(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        schema = TABLE_SCHEMAS[name]
        kind = _FILE_KINDS.get(name)
        if "run_id" in schema.names and not exists(self.spark, path):
            if (
                stored_table := get_stored_table(self.spark, self.folder, name)
            ).revisions():
                return stored_table.read(self.runs)
            if (
                kind
                and (
                    loaded_table := get_loaded_lines_table(
                        self.spark, self.folder, kind
                    )
                ).revisions()
            ):
                timestamp_columns = [
                    column
                    for column in schema.names
                    if column not in loaded_table.schema.names
                ]
                return with_columns(
                    loaded_table.read(self.runs),
                    **dict.fromkeys(timestamp_columns, "cast(NULL AS TIMESTAMP_NTZ)"),
                )
        if not (kind and self.extra_columns):
            return self.spark.read.schema(schema).parquet(path)
        df = self.spark.read.parquet(path, mergeSchema=True)
        unknown_columns = (
            column for column in df.columns if column not in schema.names
        )
        cell_structs = ", ".join(
            f"struct({text(column)}, string({quote_identifier(column)}))"
            for column in unknown_columns
        )
        extras_expr = f"cast(array({cell_structs}) AS {schemas.EXTRA_CELLS.simpleString()}) AS {inbox.EXTRAS_COLUMN_BY_KIND[kind]}"
        return df.selectExpr(*schema.names, extras_expr)

    def replacing(self, **tables: DataFrame) -> Archive:
        """Return a copy of the archive with the named tables overridden by DataFrames."""
        return replace(self, tables=self.tables | tables)

    def only(self, runs: RunRanges) -> Archive:
        """Return a copy that filters every scan to `runs`, since a filter on the final report is not pushed down."""
        return replace(self, runs=runs)
