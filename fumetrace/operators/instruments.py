"""Join runs to the spectrometers that measured them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.distributed.joins import spread_join


def on_known_instruments(rows: DataFrame, instrument_runs: DataFrame) -> DataFrame:
    """Add `instrument_id`, dropping rows whose run has no instrument in the catalogue."""
    instrument_lookup = instrument_runs.filter("instrument_id IS NOT NULL").selectExpr(
        "run_id", "instrument_id"
    )
    return spread_join(rows, instrument_lookup, ["run_id"], "inner")
