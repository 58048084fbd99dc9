"""Test the skew-handling utilities against brute-force results, with Spark configured to treat small tables as large."""

from __future__ import annotations

import random
import statistics
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from fumetrace import Calculation
from fumetrace.analytics.qc_history import build_control_chart
from fumetrace.distributed import pair_moments as moments
from fumetrace.distributed.components import find_component_roots
from fumetrace.distributed.iteration import ConvergenceError, iterate_until_converged
from fumetrace.distributed.joins import null_safe_join, spread_join
from fumetrace.distributed.runs import RUN_PARTITION_KEY, RunSizes
from fumetrace.distributed.scratch import (
    materialize,
    materialize_step,
    release_materialized,
    shared_folder,
)
from fumetrace.distributed.series import RunningAggregate, exact_median, scan_series
from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.sources.filesystem import remove_temporary_folder
from tests.odd_archive import generate_edge_case_tables
from tests.support import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    assert_same_rows,
    get_executed_plan,
    collect_by_key,
    collect_sorted_tuples,
    write_archive,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def series(spark):
    """Return a DataFrame with a hot key, a null key and many small groups, including null and tied values."""
    rng = random.Random(2)
    group_keys = [
        rng.choice(["hot", "hot", None, f"cold{rng.randrange(60)}"]) for _ in range(900)
    ]
    values = [
        rng.choice([None, rng.randrange(-20, 20), rng.randrange(3)]) for _ in group_keys
    ]
    return spark.createDataFrame(
        pa.table(
            {"name": group_keys, "at": rng.sample(range(2**40), 900), "value": values}
        )
    )


def test_running_aggregates_match_window_functions(series, configure):
    configure(MANY_PARTITIONS_CONF)
    window_frames = {
        "before": "ORDER BY at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        "after": "ORDER BY at ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING",
        "whole": "",
    }
    aggregates = {
        f"{func}_{span}": RunningAggregate(func, "value", span)
        for func in ("sum", "min", "max")
        for span in window_frames
    }
    window_exprs = {
        name: f"{spec.aggregate}(value) OVER (PARTITION BY name {window_frames[spec.span]})"
        for name, spec in aggregates.items()
    }
    assert_same_rows(
        scan_series(series, ["name"], ["at"], **aggregates),
        with_columns(series, **window_exprs),
    )


def test_medians_are_exact(series, configure):
    configure(MANY_PARTITIONS_CONF)
    non_null_df = series.filter("value IS NOT NULL")
    medians_df = exact_median(
        aggregate_by(non_null_df, ["name", "value"], n="count(*)"),
        ["name"],
        "value",
        "n",
    )
    grouped_values = aggregate_by(
        non_null_df, ["name"], values="collect_list(value)"
    ).collect()
    assert dict(medians_df.collect()) == {
        name: statistics.median(values) for name, values in grouped_values
    }


def test_control_chart_is_independent_of_series_partitioning(
    spark, configure, tmp_path
):
    spikes_df = materialize(
        Calculation.over(
            spark, write_archive(tmp_path, **generate_edge_case_tables())
        ).instrument_spikes
    )
    expected = build_control_chart(spikes_df).toArrow()
    configure(MANY_PARTITIONS_CONF)
    assert_same_rows(build_control_chart(spikes_df, stretch=7), expected)


@pytest.mark.parametrize(
    ("join", "is_split"), [(spread_join, True), (null_safe_join, True), (None, False)]
)
def test_join_helpers_split_skewed_partitions_unlike_plain_join(
    spark, configure, join, is_split
):
    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS run_id", "xxhash64(id) AS x"
    )
    summary_df = aggregate_by(skewed_df, ["run_id"], top="max(x)")
    joined_df = (
        join(skewed_df, summary_df, ["run_id"])
        if join
        else skewed_df.join(summary_df, "run_id", "left")
    )
    regrouped_df = aggregate_by(joined_df, ["run_id", "x"], top="max(top)")
    assert ("skew=true" in get_executed_plan(regrouped_df)) == is_split


def test_join_keys_of_different_integer_types_match(spark):
    runs_df = spark.range(3).selectExpr("id AS run_id")
    summary_df = spark.range(3).selectExpr("int(id) AS run_id", "id * 2 AS twice")
    assert collect_sorted_tuples(
        spread_join(runs_df, summary_df, ["run_id"]), "twice"
    ) == [(0,), (2,), (4,)]


def test_runs_are_classified_as_large_by_run_or_partition_row_count(spark):
    keyed_df = with_columns(
        spark.range(1, 60_000).toDF("run_id"), route=RUN_PARTITION_KEY
    )
    hot_partition_df = keyed_df.filter("route = 5")
    balanced_df = keyed_df.filter("route > 5 AND run_id BETWEEN 2 AND 500")
    lines_df = (
        hot_partition_df.union(balanced_df)
        .select("run_id")
        .union(spark.range(2).selectExpr("-1L"))
    )
    run_sizes = RunSizes(lines_df, max_lines=1)
    assert collect_sorted_tuples(run_sizes.large(lines_df), "run_id") == [
        (-1,),
        (-1,),
        *collect_sorted_tuples(hot_partition_df, "run_id"),
    ]
    assert collect_sorted_tuples(
        run_sizes.ordinary(lines_df), "run_id"
    ) == collect_sorted_tuples(balanced_df, "run_id")


def test_connected_components_match_brute_force(spark):
    rng = random.Random(4)
    chain_nodes = rng.sample(range(-100, 100), 200)
    star_edges = [(5000, leaf) for leaf in range(4800, 5200)]
    random_edges = [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    edges = [*pairwise(chain_nodes), *star_edges, *random_edges, *random_edges]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }

    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, (7000, None))), names=["a", "b"])
    )
    assert {
        node: row.root
        for node, row in collect_by_key(
            find_component_roots(edges_df, "a", "b"), "node"
        ).items()
    } == expected


def test_pair_moments_match_brute_force(spark):
    rng = random.Random(6)
    vectors = [
        {
            name: 0.1 if name == "flat" else rng.gauss(0, 1)
            for name in rng.sample([*"abcd", "flat"], size)
        }
        for size in rng.choices([1, 2, 3, 5], k=200)
    ]
    rows = [
        {"id": i, "feature": name, "value": x}
        for i, vector in enumerate(vectors)
        for name, x in vector.items()
    ]
    features_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    moments_by_pair = collect_by_key(
        moments.compute_pair_moments(
            moments.build_feature_vectors(features_df, ["id"])
        ),
        "first",
        "second",
    )

    assert set(moments_by_pair) == set(combinations([*"abcd", "flat"], 2))
    for (first, second), row in moments_by_pair.items():
        x, y = np.array(
            [
                (vector[first], vector[second])
                for vector in vectors
                if {first, second} <= vector.keys()
            ]
        ).T
        assert (row.n, row.mean_x, row.slope) == approx(
            (len(x), x.mean(), np.polyfit(x, y, 1)[0])
        )
        assert row.correlation == (
            None if second == "flat" else approx(np.corrcoef(x, y)[0, 1])
        )


def test_iteration_raises_when_estimates_do_not_converge(spark):
    with pytest.raises(ConvergenceError):
        iterate_until_converged(
            spark.range(2),
            lambda estimates_df: with_columns(estimates_df, settled="id = 0"),
            max_passes=2,
        )


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"}))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


def test_concurrent_materialize_restores_spark_conf(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ThreadPoolExecutor(4) as pool:
        materialized_dfs = list(
            pool.map(
                materialize, (spark.range(10**power).distinct() for power in range(6))
            )
        )
    assert (spark.conf.get(conf_key), materialized_dfs[-1].count()) == ("false", 10**5)


def test_release_deletes_only_tables_materialized_by_this_application(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "fumetrace.distributed.scratch.shared_folder", lambda _: str(tmp_path)
    )
    spark.range(3).write.parquet(f"{tmp_path}/given")
    external_df = spark.read.parquet(f"{tmp_path}/given")
    existing_df = materialize(spark.range(2))
    result_df = materialize_step(
        lambda: materialize(materialize(external_df).union(existing_df))
    )
    assert (len(list(tmp_path.iterdir())), result_df.count(), existing_df.count()) == (
        3,
        5,
        2,
    )
    release_materialized(external_df, existing_df, result_df, result_df)
    with pytest.raises(ValueError, match="not a temporary folder"):
        remove_temporary_folder(spark, f"{tmp_path}/given")
    assert [folder.name for folder in tmp_path.iterdir()] == ["given"]
