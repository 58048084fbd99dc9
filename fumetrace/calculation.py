"""The exposure calculation as a pipeline of named, lazily evaluated DataFrames.

`CalculationStages` defines the pipeline in a form that handles runs of any size but shuffles the readings
at every join. `ColocatedStages` runs the same pipeline after a single repartition by run. `Calculation`
routes each run to one of the two based on its size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from fumetrace.distributed.joins import filter_without_pushdown, spread_join
from fumetrace.distributed.runs import (
    RUN_PARTITION_KEY,
    RunSizes,
    distinct_colocated,
    repartition_by_run,
)
from fumetrace.distributed.scratch import materialize
from fumetrace.distributed.series import (
    RunningAggregate,
    scan_series,
    scan_short_series,
)
from fumetrace.functions.formulas import with_columns
from fumetrace.operators import (
    blanks,
    calibration,
    cleaning,
    compounds,
    exposure,
    limits,
    roles,
    selection,
    spikes,
)
from fumetrace.operators.controls import control_lines, deduplicate_controls
from fumetrace.operators.instruments import on_known_instruments
from fumetrace.operators.requests import request_catalog
from fumetrace.rules import USUAL, Rules
from fumetrace.sources.archive import Archive
from fumetrace.sources.run_tables import RUN_BLOCK, with_run_block

# Runs with more export and register lines than this are never colocated in a single task.
MAX_COLOCATED_LINES = 200_000


class CalculationStages:
    """The pipeline stages from an archive's raw tables to its report.

    Pass `lines` if the export lines are already parsed, as in the streaming jobs.
    Extra columns in the readings and the register are passed through to the report.
    """

    def __init__(
        self, archive: Archive, rules: Rules = USUAL, lines: DataFrame | None = None
    ) -> None:
        self.archive = archive
        self.rules = rules
        self._lines = lines

    @cached_property
    def lines(self) -> DataFrame:
        """Typed export lines with their role. Not deduplicated."""
        if self._lines is not None:
            return self._lines
        return cleaning.parse_readings(self.archive["readings"], self.rules)

    @cached_property
    def register(self) -> DataFrame:
        """One row per register line."""
        return cleaning.normalize_login(self.archive["sample_logins"])

    @cached_property
    def limits(self) -> DataFrame:
        """One row per configured element."""
        return limits.compute_solution_loq(self.archive["element_settings"], self.rules)

    @cached_property
    def request_catalog(self) -> DataFrame:
        """One row per orderable test name and the element or compound it maps to."""
        table_names = ("element_settings", "compound_conversions", "test_panels")
        return request_catalog(*(self.archive[name] for name in table_names))

    @cached_property
    def control_lines(self) -> DataFrame:
        """Export lines for high standards, spikes and QC blanks. Not deduplicated."""
        return control_lines(self.lines, self.rules)

    @cached_property
    def controls(self) -> DataFrame:
        """Deduplicated export lines for high standards, spikes and QC blanks."""
        return deduplicate_controls(self.control_lines)

    @cached_property
    def high_standards(self) -> DataFrame:
        """One scored row per high standard line."""
        return calibration.score_high_standards(
            roles.high_standards(self.controls, self.rules), self.rules
        )

    @cached_property
    def ceilings(self) -> DataFrame:
        """One row per run and element with a high standard."""
        return calibration.compute_calibration_ceilings(self.high_standards)

    @cached_property
    def low_standards(self) -> DataFrame:
        """One scored row per low standard line."""
        standard_lines = calibration.select_low_standard_lines(self.lines, self.rules)
        return calibration.score_low_standards(
            calibration.attach_low_standard_loq(standard_lines, self.limits), self.rules
        )

    @cached_property
    def qc_blanks(self) -> DataFrame:
        """One row per QC blank line."""
        return roles.qc_blanks(self.controls, self.rules)

    @cached_property
    def spikes(self) -> DataFrame:
        """One scored row per spike line."""
        with_blank = spikes.attach_qc_blank(
            roles.qc_spikes(self.controls, self.rules), self.qc_blanks
        )
        return spikes.score_spikes(with_blank, self.rules)

    @cached_property
    def instrument_spikes(self) -> DataFrame:
        """Scored spikes with their `instrument_id`, for runs whose instrument is known."""
        return on_known_instruments(self.spikes, self.archive["instrument_runs"])

    @cached_property
    def recoveries(self) -> DataFrame:
        """One row per run, medium and element with a spike."""
        return spikes.compute_recovery_statistics(self.spikes)

    @cached_property
    def sample_readings(self) -> DataFrame:
        """Complete export lines for field samples. Not deduplicated."""
        return selection.select_candidate_readings(self.lines)

    @cached_property
    def candidates(self) -> DataFrame:
        """`sample_readings` joined with their calibration ceiling."""
        return calibration.attach_ceiling(
            self.sample_readings, self.ceilings, self.rules
        )

    @cached_property
    def chosen(self) -> DataFrame:
        """One selected reading per run, sample and element."""
        return selection.choose_readings(self.candidates, self.rules)

    @cached_property
    def masses(self) -> DataFrame:
        """One uncorrected row per register line and element, with its QC metrics and limits."""
        return (
            selection.join_login(self.register, self.chosen)
            .transform(spikes.attach_qc_stats, self.recoveries)
            .transform(spikes.qc_metrics, self.rules)
            .transform(limits.attach_limits, self.limits)
            .transform(limits.sample_loq)
        )

    @cached_property
    def field_blanks(self) -> DataFrame:
        """One screened result per field blank and element. Blanks need no QC metrics, so that join is skipped."""
        registered_blanks = self.register.filter(blanks.IS_FIELD_BLANK)
        return (
            selection.join_login(registered_blanks, self._chosen_for(registered_blanks))
            .transform(limits.attach_limits, self.limits)
            .transform(limits.sample_loq)
            .transform(blanks.screen_field_blanks, self.rules)
            .transform(blanks.blank_results)
        )

    @cached_property
    def chosen_blanks(self) -> DataFrame:
        """One selected field blank per run, order, medium and element."""
        return blanks.choose_field_blank(self.field_blanks, self.rules)

    @cached_property
    def exposed(self) -> DataFrame:
        """One corrected result per exposed sample and element."""
        exposed, _ = blanks.split_field_blanks(self.masses)
        return exposure.compute_exposed_results(exposed, self.chosen_blanks, self.rules)

    @cached_property
    def elements(self) -> DataFrame:
        """One result per register line and element, for exposed samples and field blanks."""
        return exposure.compute_element_results(
            self.masses, self.chosen_blanks, self.rules
        )

    @cached_property
    def report(self) -> DataFrame:
        """One result per register line and element or compound, with a superset of the `schemas.REPORT` columns."""
        return (
            compounds.append_compounds(
                self.elements, self.archive["compound_conversions"]
            )
            .transform(compounds.scale_compounds, self.rules)
            .transform(compounds.reported_tlv_ratio)
            .transform(limits.classify_media)
        )

    def for_storage(self) -> CalculationStages:
        """Return the stages to use with `write_by_run`. A `RUN_BLOCK` column marks results already in write order."""
        return self

    def lay_out(self, df: DataFrame) -> DataFrame:
        """Partition rows from these runs, such as a union or a stored table, to match the other stages."""
        return df

    def as_lookup(self, df: DataFrame) -> DataFrame:
        """Prepare a DataFrame from these stages to be the build side of a join."""
        return df

    def distinct_lines(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Select the line key and `columns`, deduplicated and partitioned to match the other stages."""
        return cleaning.distinct_lines(lines, *columns)

    def along_export(
        self, df: DataFrame, keys: Sequence[str], **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates in export order, grouped by `keys` within a run."""
        return scan_series(df, keys, ["row_seq"], **aggregates)

    def scan(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Apply `scan_series` to series within a run. The input may have any partitioning."""
        return scan_series(df, keys, order, **aggregates)

    def _chosen_for(self, register_lines: DataFrame) -> DataFrame:
        """Return a superset of these register lines' selected readings. Not filtering lets Spark reuse the shuffle."""
        return self.chosen


class ColocatedStages(CalculationStages):
    """Stages for runs that each fit in one task. The register, controls and samples are shuffled once, by run.

    Partition size is bounded, so lookups use shuffle hash joins and the results need no sorting.
    """

    def __init__(
        self, archive: Archive, rules: Rules, lines: DataFrame, partitions: int
    ) -> None:
        super().__init__(archive, rules, lines)
        self.partitions = partitions

    @cached_property
    def register(self) -> DataFrame:
        logins = repartition_by_run(self.archive["sample_logins"], self.partitions)
        return (
            cleaning.normalize_login(with_columns(logins, _route=RUN_PARTITION_KEY))
            .drop("_route")
            .hint("shuffle_hash")
        )

    @cached_property
    def _gathered_controls(self) -> DataFrame:
        controls = repartition_by_run(
            self.control_lines.filter(f"{RUN_PARTITION_KEY} IS NOT NULL"),
            self.partitions,
        )
        # Apply the null filter that joins would infer and block pushdown on every column, so all consumers reuse this shuffle.
        return filter_without_pushdown(
            controls, "analyte IS NOT NULL", *controls.drop("run_id").columns
        )

    @cached_property
    def controls(self) -> DataFrame:
        return distinct_colocated(self._gathered_controls).hint("shuffle_hash")

    @cached_property
    def sample_readings(self) -> DataFrame:
        return repartition_by_run(
            selection.select_candidate_readings(self.lines), self.partitions
        )

    @cached_property
    def candidates(self) -> DataFrame:
        return self._with_ceiling(self.sample_readings)

    @cached_property
    def recoveries(self) -> DataFrame:
        return spikes.compute_recovery_statistics(self.spikes).hint("shuffle_hash")

    @cached_property
    def chosen_blanks(self) -> DataFrame:
        return blanks.choose_field_blank(self.field_blanks, self.rules).hint(
            "shuffle_hash"
        )

    def for_storage(self) -> CalculationStages:
        """Return stages in write order. Selecting readings sorts them by key, and later hash joins preserve that order."""
        stages = ColocatedStages(self.archive, self.rules, self.lines, self.partitions)
        stages.control_lines = self.control_lines
        keyed_candidates = with_columns(
            with_run_block(stages.candidates), _route=RUN_PARTITION_KEY
        )
        group_keys = (RUN_BLOCK, *selection.MEASUREMENT_KEY, "_route")
        stages.chosen = selection.choose_readings(
            keyed_candidates, self.rules, group_keys
        ).drop("_route")
        return stages

    def lay_out(self, df: DataFrame) -> DataFrame:
        return repartition_by_run(df, self.partitions)

    def as_lookup(self, df: DataFrame) -> DataFrame:
        return df.hint("shuffle_hash")

    def distinct_lines(self, lines: DataFrame, *columns: str) -> DataFrame:
        return distinct_colocated(
            repartition_by_run(
                lines.selectExpr(*cleaning.LINE_KEY, *columns), self.partitions
            )
        )

    def along_export(
        self, df: DataFrame, keys: Sequence[str], **aggregates: RunningAggregate
    ) -> DataFrame:
        return scan_short_series(
            df, [*keys, RUN_PARTITION_KEY], ["row_seq"], **aggregates
        )

    def scan(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        partitioned = with_columns(self.lay_out(df), _route=RUN_PARTITION_KEY)
        return scan_short_series(
            partitioned, [*keys, "_route"], order, **aggregates
        ).drop("_route")

    def _chosen_for(self, register_lines: DataFrame) -> DataFrame:
        """Recompute the selected readings for these samples only, since there is no shuffle output to reuse here."""
        sample_keys = ["run_id", "sample_number"]
        samples = distinct_colocated(register_lines.select(*sample_keys))
        readings = spread_join(self.sample_readings, samples, sample_keys, "inner")
        return selection.choose_readings(self._with_ceiling(readings), self.rules)

    def _with_ceiling(self, readings: DataFrame) -> DataFrame:
        """Attach the calibration ceiling. It is a maximum, so the standards do not need to be deduplicated first."""
        standards = calibration.score_high_standards(
            roles.high_standards(self._gathered_controls, self.rules), self.rules
        )
        return calibration.attach_ceiling(
            readings,
            self.as_lookup(calibration.compute_calibration_ceilings(standards)),
            self.rules,
        )


class Calculation(CalculationStages):
    """Stages for a whole archive: ordinary runs are colocated, and large runs are distributed across many tasks.

    Accessing a stage only builds its plan, except that using `within_runs`, `within_exports` or
    any stage from `masses` onward triggers a job to count the lines of each run. If any run is
    large, the controls are materialized once and shared by both code paths.
    """

    def __init__(
        self,
        archive: Archive,
        rules: Rules = USUAL,
        lines: DataFrame | None = None,
        max_gathered_lines: int = MAX_COLOCATED_LINES,
    ) -> None:
        super().__init__(archive, rules, lines)
        self.max_gathered_lines = max_gathered_lines
        self._sizes: dict[tuple[str, ...], RunSizes] = {}
        self._stored_controls = cache(lambda: materialize(self.control_lines))

    @classmethod
    def over(
        cls, spark: SparkSession, archive_path: str, rules: Rules = USUAL
    ) -> Calculation:
        """Create a calculation for the archive at `archive_path`."""
        return cls(Archive(spark, archive_path), rules)

    def under(self, rules: Rules) -> Calculation:
        """Return a calculation over the same lines with different rules.

        Both share the cached run sizes, and also the materialized controls if their control line plans are equivalent.
        """
        other = Calculation(self.archive, rules, self._lines, self.max_gathered_lines)
        other._sizes = self._sizes
        if other.control_lines.sameSemantics(self.control_lines):
            other._stored_controls = self._stored_controls
        return other

    def compared_with(
        self,
        rules: Rules,
        derive_table: Callable[[CalculationStages, CalculationStages], DataFrame],
    ) -> DataFrame:
        """Like `within_runs`, but pass `derive_table` the co-partitioned stages for the current and the given rules."""
        return reduce(
            DataFrame.unionByName,
            map(derive_table, self._parts, self.under(rules)._parts),
        )

    def within_runs(
        self, derive_table: Callable[[CalculationStages], DataFrame]
    ) -> DataFrame:
        """Union the results of `derive_table` for ordinary and large runs. It must not combine rows across runs."""
        return reduce(DataFrame.unionByName, self.in_parts(derive_table))

    def in_parts(
        self, derive_table: Callable[[CalculationStages], DataFrame]
    ) -> list[DataFrame]:
        """Return the DataFrames that `within_runs` unions: one for ordinary runs, and one for large runs if any."""
        return [derive_table(stages) for stages in self._parts]

    def within_exports(
        self, derive_table: Callable[[CalculationStages], DataFrame]
    ) -> DataFrame:
        """Like `within_runs`, for a table that does not use the register. The archive does not need to have one."""
        return reduce(DataFrame.unionByName, map(derive_table, self._split_runs()))

    @cached_property
    def masses(self) -> DataFrame:
        return self.within_runs(lambda stages: stages.masses)

    @cached_property
    def field_blanks(self) -> DataFrame:
        return self.within_runs(lambda stages: stages.field_blanks)

    @cached_property
    def chosen_blanks(self) -> DataFrame:
        return self.within_runs(
            lambda stages: blanks.choose_field_blank(stages.field_blanks, self.rules)
        )

    @cached_property
    def exposed(self) -> DataFrame:
        return self.within_runs(lambda stages: stages.exposed)

    @cached_property
    def elements(self) -> DataFrame:
        return self.within_runs(lambda stages: stages.elements)

    @cached_property
    def _parts(self) -> list[CalculationStages]:
        return self._split_runs("sample_logins")

    def _split_runs(self, *other_tables: str) -> list[CalculationStages]:
        """Return stages for ordinary and large runs, split by their row count across the export and `other_tables`."""
        tables = {name: self.archive[name] for name in other_tables}
        if other_tables not in self._sizes:
            run_ids = reduce(
                DataFrame.union,
                (df.select("run_id") for df in (self.lines, *tables.values())),
            )
            self._sizes[other_tables] = RunSizes(run_ids, self.max_gathered_lines)
        sizes = self._sizes[other_tables]

        def filter_inputs(
            run_filter: Callable[[DataFrame], DataFrame],
        ) -> tuple[Archive, Rules, DataFrame]:
            archive = self.archive.replacing(
                **{name: run_filter(df) for name, df in tables.items()}
            )
            return archive, self.rules, run_filter(self.lines)

        ordinary_stages = ColocatedStages(
            *filter_inputs(sizes.ordinary), sizes.partitions
        )
        if not sizes.any_large:
            return [ordinary_stages]
        large_stages = CalculationStages(*filter_inputs(sizes.large))
        controls = self._stored_controls()
        ordinary_stages.control_lines, large_stages.control_lines = sizes.ordinary(
            controls
        ), sizes.large(controls)
        return [ordinary_stages, large_stages]
