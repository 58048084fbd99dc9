"""Quality-controlled metal exposure reports from spectrometer exports, built on Apache Spark."""

from fumetrace.calculation import Calculation
from fumetrace.rules import USUAL, Band, Rules
from fumetrace.session import build_session
from fumetrace.sources.archive import Archive
from fumetrace.sources.run_tables import RunRanges

__all__ = [
    "USUAL",
    "Archive",
    "Band",
    "Calculation",
    "Rules",
    "RunRanges",
    "build_session",
]
