"""The laboratory's naming conventions, acceptance criteria and optional reporting rules."""

from __future__ import annotations

from dataclasses import dataclass, replace

from fumetrace.functions.formulas import double_literal

# Collection media, as spelled in the sample register.
PVC_FILTER = "5u PVC Filter"
MCE_FILTER = "0.8u MCE Filter"
WIPE = "Wipe"

# Units of the reported results.
AIR_UNITS = "mg/m³"
WIPE_UNITS = "µg/100cm²"
BLANK_UNITS = "mg/sample"

SAFER_RULES = (
    "keep_over_range",
    "prefer_passing_blank",
    "use_sample_loq",
    "use_compound_tlv",
)


@dataclass(frozen=True)
class Band:
    """An acceptance range with inclusive bounds."""

    low: float
    high: float

    def holds(self, value: str) -> str:
        """Return a SQL predicate that is true if `value` is in range, and false if it is out of range or null."""
        return f"coalesce({value} >= {double_literal(self.low)} AND {value} <= {double_literal(self.high)}, false)"


@dataclass(frozen=True)
class Rules:
    """Laboratory-specific configuration. Override fields with `dataclasses.replace`."""

    # Case-sensitive naming conventions for laboratory solutions in an export.
    high_prefix: str = "HIGH"
    low_prefix: str = "LSD-"
    spike_prefix: str = "QC"
    qc_blank_prefix: str = "QCB"
    opening_check: str = "ICV1"
    closing_check: str = "CCVF"
    continuing_check_prefix: str = "CCV"
    media_suffixes: tuple[tuple[str, str], ...] = (
        ("MCE", MCE_FILTER),
        ("PVC", PVC_FILTER),
        ("IPE", WIPE),
    )

    # Acceptance criteria.
    recovery_band: Band = Band(0.9, 1.1)
    low_standard_band: Band = Band(0.65, 1.35)
    agreement_band: Band = Band(0.9, 1.1)
    # Spike recoveries outside this range are preparation errors and do not reflect instrument performance.
    plausible_band: Band = Band(0.65, 1.35)
    blank_failure_multiple: float = 3.0
    coverage_factor: float = 2.0

    # Fallback values for runs with no passing high standard (µg/mL) or no passing spike.
    fallback_ceiling: float = 10.0
    fallback_recovery: float = 1.0

    # Default concentration in µg/mL for verification standards that do not specify one.
    verification_conc: float = 1.0

    # Reference digest volumes in mL for the configured quantitation limits.
    filter_digest_ml: float = 10.0
    wipe_digest_ml: float = 20.0

    # If all repeats are over range, report the most diluted reading and flag it.
    keep_over_range: bool = False
    # Use a passing field blank for correction even if a failed one, which counts as zero, is smaller.
    prefer_passing_blank: bool = False
    # Censor at the sample's own quantitation limit instead of its field blank's.
    use_sample_loq: bool = False
    # Compare a compound in air with its own exposure limit instead of its element's.
    use_compound_tlv: bool = False

    def strict(self) -> Rules:
        """Return a copy with all four `SAFER_RULES` enabled."""
        return replace(self, **dict.fromkeys(SAFER_RULES, True))


USUAL = Rules()
