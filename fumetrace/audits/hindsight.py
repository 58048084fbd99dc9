"""Retrospective audits: verdicts overturned by later data, and results to recall after QC failures."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.analytics.qc_history import QC_SERIES_KEY
from fumetrace.calculation import Calculation, CalculationStages
from fumetrace.distributed.joins import spread_join, aggregate_colocated
from fumetrace.distributed.runs import distinct_colocated
from fumetrace.distributed.scratch import materialize, materialize_step
from fumetrace.distributed.series import RunningAggregate, as_of, scan_series
from fumetrace.functions.formulas import with_columns, double_literal, aggregate_by
from fumetrace.operators import (
    blanks,
    calibration,
    exposure,
    limits,
    roles,
    selection,
    spikes,
)
from fumetrace.operators.blanks import BLANK_KEY, IS_EXPOSED, IS_FIELD_BLANK
from fumetrace.operators.calibration import CALIBRATION_KEY
from fumetrace.operators.instruments import on_known_instruments
from fumetrace.operators.selection import MEASUREMENT_KEY
from fumetrace.operators.spikes import QC_KEY

_RESULT_KEY = ["run_id", "line_no", "analyte"]


def find_failure_episodes(
    instrument_spikes: DataFrame, min_failures: int = 2
) -> DataFrame:
    """Find streaks of failed spikes in each series, with the timestamps of the surrounding passed spikes, if any."""
    order_cols = ["measured_at", "run_id", "row_seq"]
    points = instrument_spikes.filter("recovery IS NOT NULL").select(
        *QC_SERIES_KEY, *order_cols, "passed"
    )
    passed_at_expr = "if(passed, measured_at, NULL)"
    episode_aggs = {
        "n_passed": RunningAggregate("sum", "int(passed)"),
        "suspect_from": RunningAggregate("max", passed_at_expr),
        "suspect_to": RunningAggregate("min", passed_at_expr, "after"),
    }
    failures = (
        scan_series(points, QC_SERIES_KEY, order_cols, **episode_aggs)
        .filter("NOT passed")
        .fillna(0, subset="n_passed")
    )
    return aggregate_by(
        failures, [*QC_SERIES_KEY, *episode_aggs], n_failed="count(*)"
    ).filter(f"n_failed >= {min_failures}")


def find_results_to_recall(calculation: Calculation) -> DataFrame:
    """Return results from any run that were measured during a failure episode of their QC series."""
    episodes = materialize(find_failure_episodes(calculation.instrument_spikes))
    output_cols = [
        *_RESULT_KEY,
        *"order_id sample_number instrument_id matrix measured_at result qc_passed".split(),
    ]
    instrument_runs = calculation.archive["instrument_runs"]
    results = on_known_instruments(
        calculation.exposed.filter("result IS NOT NULL"), instrument_runs
    )
    candidates = spread_join(
        results.select(*output_cols),
        episodes.select(*QC_SERIES_KEY).distinct(),
        QC_SERIES_KEY,
        "left_semi",
    )
    episode_cols = ["suspect_from", "suspect_to", "n_failed"]
    episode_struct = f"struct(n_passed, {', '.join(episode_cols)}) AS begun"
    episode_starts = episodes.selectExpr(
        *QC_SERIES_KEY, "suspect_from AS measured_at", episode_struct
    )
    matched = as_of(
        materialize(candidates),
        episode_starts,
        QC_SERIES_KEY,
        "measured_at",
        episode=RunningAggregate("max", "begun"),
    )
    in_episode = matched.filter(
        "episode IS NOT NULL AND (measured_at >= episode.suspect_to) IS NOT TRUE"
    )
    return in_episode.select(
        *output_cols, *(f"episode.{name}" for name in episode_cols)
    )


def _add_controls_as_of(snapshots: DataFrame, stages: CalculationStages) -> DataFrame:
    """Add point-in-time `ceiling` and `mean_recovery` columns from the controls loaded by each row's `known_at`."""
    rules, scan = stages.rules, stages.scan
    columns = (
        "sample_id",
        "analyte",
        "qc_matrix AS matrix",
        "nominal",
        "total_ug",
        "loaded_at AS known_at",
    )
    control_lines = stages.lines.filter(
        f"{roles.is_control(rules)} AND analyte IS NOT NULL"
    )
    controls = materialize(stages.distinct_lines(control_lines, *columns))
    standards = calibration.score_high_standards(
        roles.high_standards(controls, rules), rules
    )
    candidate_ceilings = standards.select(*CALIBRATION_KEY, "known_at", "worth")
    snapshots = as_of(
        snapshots,
        candidate_ceilings,
        CALIBRATION_KEY,
        "known_at",
        scan,
        ceiling=RunningAggregate("max", "worth"),
    )

    qc_blanks = roles.qc_blanks(controls, rules).selectExpr(
        *QC_KEY, "known_at", "(row_seq, total_ug) AS offered"
    )
    snapshots = materialize(
        as_of(
            snapshots,
            qc_blanks,
            QC_KEY,
            "known_at",
            scan,
            qc_blank=RunningAggregate("min", "offered"),
        )
    )
    # Score the spikes once per distinct QC blank in effect (the first loaded so far, by row_seq), not once per snapshot.
    blank_version_key = [*QC_KEY, "qc_blank"]
    blank_versions = with_columns(
        snapshots.filter("qc_blank IS NOT NULL").select(*blank_version_key).distinct(),
        qc_blank_ug="qc_blank.total_ug",
    )
    scored_spikes = spikes.score_spikes(
        spread_join(roles.qc_spikes(controls, rules), blank_versions, QC_KEY, "inner"),
        rules,
    )
    recovery_aggs = {
        "total": RunningAggregate("sum", "qc_factor"),
        "n_passed": RunningAggregate("sum", "int(qc_factor IS NOT NULL)"),
    }
    passed_spikes = scored_spikes.filter("passed").select(
        *blank_version_key, "known_at", "qc_factor"
    )
    return with_columns(
        as_of(
            snapshots,
            passed_spikes,
            blank_version_key,
            "known_at",
            scan,
            **recovery_aggs,
        ),
        ceiling=f"nvl(ceiling, {double_literal(rules.fallback_ceiling)})",
        mean_recovery="try_divide(total, n_passed)",
    ).drop("qc_blank", *recovery_aggs)


def _compute_results_as_of(
    snapshots: DataFrame, candidates: DataFrame, stages: CalculationStages
) -> DataFrame:
    """Compute each row's point-in-time result from its own and its order's field blank readings loaded by `known_at`."""
    rules = stages.rules
    measurement_key = [*MEASUREMENT_KEY, "known_at"]
    order_key = [*BLANK_KEY, "known_at"]
    blank_lines = stages.register.filter(IS_FIELD_BLANK).select(
        *BLANK_KEY[:-1], "line_no", "sample_number"
    )
    order_snapshots = distinct_colocated(snapshots.select(*order_key, "ceiling"))
    blank_snapshots = spread_join(order_snapshots, blank_lines, BLANK_KEY[:-1], "inner")

    def compute_masses(lines: DataFrame) -> DataFrame:
        lookup_keys = distinct_colocated(lines.select(*measurement_key, "ceiling"))
        loaded_readings = spread_join(
            candidates, lookup_keys, MEASUREMENT_KEY, "inner"
        ).filter("arrived_at <= known_at")
        chosen_readings = selection.choose_readings(
            loaded_readings, rules, measurement_key
        ).drop("ceiling")
        return limits.sample_loq(
            limits.attach_limits(
                spread_join(lines, chosen_readings, measurement_key, "inner"),
                stages.limits,
            )
        )

    chosen_blanks = blanks.choose_field_blank(
        blanks.screen_field_blanks(compute_masses(blank_snapshots), rules),
        rules,
        order_key,
    )
    samples = spikes.qc_metrics(
        with_columns(compute_masses(snapshots), sd_recovery="double(NULL)"), rules
    )
    return exposure.compute_exposed_results(samples, chosen_blanks, rules, order_key)


def _join_first_and_final_results(stages: CalculationStages) -> DataFrame:
    reading_cols = "row_seq conc dilution prep_volume arrived_at".split()
    with_arrival_time = with_columns(stages.lines, arrived_at="loaded_at")
    candidates = stages.lay_out(
        materialize(
            selection.select_candidate_readings(with_arrival_time).select(
                *MEASUREMENT_KEY, *reading_cols
            )
        )
    )
    registered_samples = stages.register.filter(IS_EXPOSED).select(
        *BLANK_KEY[:-1], "line_no", "sample_number", "air_volume"
    )
    first_arrivals = selection.join_login(
        registered_samples,
        aggregate_colocated(candidates, MEASUREMENT_KEY, known_at="min(arrived_at)"),
    )
    snapshots = stages.lay_out(
        materialize_step(lambda: _add_controls_as_of(first_arrivals, stages))
    )

    results_by_version = {
        "first": _compute_results_as_of(snapshots, candidates, stages),
        "final": stages.exposed,
    }
    comparison = snapshots.select(*_RESULT_KEY, "known_at")
    for version, results in results_by_version.items():
        verdict_expr = exposure.classify_result("element_tlv_ratio")
        version_df = results.selectExpr(
            *_RESULT_KEY,
            f"result AS {version}_result",
            f"{verdict_expr} AS {version}_verdict",
        )
        comparison = spread_join(comparison, version_df, _RESULT_KEY).fillna(
            "absent", subset=f"{version}_verdict"
        )
    return with_columns(comparison, overturned="first_verdict != final_verdict")


def compare_first_and_final_results(calculation: Calculation) -> DataFrame:
    """Compare each exposed result as of its first reading's load time with its current value."""
    return calculation.within_runs(_join_first_and_final_results)
