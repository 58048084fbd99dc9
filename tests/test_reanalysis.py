"""Test sample selection for reanalysis and the bin packing of orders into batches."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fumetrace import Calculation
from fumetrace.jobs.reanalysis import first_fit_decreasing, plan_reanalysis, read_plan
from tests.support import (
    make_archive,
    export,
    login,
    reading,
    register,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("seed", range(10))
def test_count_based_packing_matches_per_order_packing(seed):
    rng = random.Random(seed)
    sizes = sorted(
        (min(int(rng.expovariate(1 / (3 + 6 * seed))) + 1, 100) for _ in range(500)),
        reverse=True,
    )
    remaining_capacity = [100] * len(sizes)
    expected = []
    for size in sizes:
        batch = next(
            batch
            for batch, capacity in enumerate(remaining_capacity)
            if capacity >= size
        )
        remaining_capacity[batch] -= size
        expected.append((size, batch + 1))
    placements = first_fit_decreasing(Counter(sizes), 100)
    actual = [
        (p.size, p.first_batch + i // p.per_batch)
        for p in placements
        for i in range(p.n_orders)
    ]
    assert actual == expected


def test_samples_without_qc_are_batched_with_their_blanks(spark, tmp_path):
    orders = {1: "abcd", 2: "a", 3: "ab", 4: "a", 5: "a"}
    logins = [
        login(f"{order_id}{suffix}", order_id)
        for order_id, suffixes in orders.items()
        for suffix in suffixes
    ]
    logins += [login("6a", 6, test="Chromium"), login("7a", None)]
    readings_with_qc = (
        reading("QCB-PVC", 0),
        reading("QC1-PVC", 100, nominal=100),
        reading("5a", 1),
    )
    blanks = (
        login("2-", 2, is_blank=1),
        login("5-", 5, is_blank=1),
        login("3a", 3, is_blank=1),
    )
    archive = make_archive(
        spark,
        readings=export(1, *(reading(line["sample_number"], 1) for line in logins))
        + export(2, *readings_with_qc),
        sample_logins=register(1, *logins) + register(2, *logins, *blanks),
        test_panels=[],
    )
    plan_df = plan_reanalysis(Calculation(archive), str(tmp_path), capacity=3)
    assert collect_sorted_tuples(
        plan_df, "batch_no", "batch_position", "sample_number", "reason"
    ) == [
        *(
            (1, position, f"1{suffix}", "no_qc")
            for position, suffix in enumerate("abcd", 1)
        ),
        (2, 1, "2-", "blank"),
        (2, 2, "2a", "no_qc"),
        (2, 3, "4a", "no_qc"),
        (3, 1, "3a", "no_qc"),
        (3, 2, "3b", "no_qc"),
    ]
    assert collect_sorted_tuples(
        read_plan(spark, str(tmp_path), batch_no=3), "sample_number"
    ) == [("3a",), ("3b",)]
