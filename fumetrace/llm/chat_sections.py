"""Split long conversations into sections that can be formatted independently without changing window boundaries.

A window's end depends on its start, and therefore on all preceding windows. However, prefix sums give,
for every turn, the end of a window starting at that turn. These transitions are composed within chunks
of turns (the `stretch` column), and pointer jumping follows them from the first turn across all chunks.
A section runs from an actual window start to the first one in a later chunk. Runs entirely in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fumetrace.distributed.joins import null_safe_join
from fumetrace.distributed.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)
from fumetrace.distributed.series import RunningAggregate, as_of, scan_series
from fumetrace.functions.formulas import with_columns, aggregate_by

SECTION_KEY = ("conv_id", "is_whole", "n_earlier")
_TURN_SORT_KEY = ["unnumbered", "turn", "role"]


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's token count and on the conversation history it may repeat.

    `section_turns` only controls how work is distributed: a task holds at most that many turns of a
    conversation plus one window. It does not affect the resulting windows.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("the history must be shorter than a section")

    def allows_history(self, history_offset: str, offset: str, end: str) -> str:
        """Build a SQL predicate for whether history starting at `history_offset` may precede a turn.

        The turn spans `offset` to `end`. The history must be within its limit, and both must fit in `room`.
        """
        return f"{offset} - {history_offset} <= {self.history_tokens} AND {end} - {history_offset} <= room"


def _add_turn_positions(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add each turn's zero-based `position` and token `offset`, and its conversation's `length` and `n_system`."""
    # A unique id lets duplicate rows fall into different slices. Materialize it so task retries see the same ids.
    turns_with_ids = materialize(
        with_columns(turns, serial="monotonically_increasing_id()")
    )
    # Spark collects a sample of the sort keys, so include the text in the key only when needed as a tiebreaker.
    ties = aggregate_by(
        turns_with_ids,
        ["conv_id", *_TURN_SORT_KEY],
        is_tied="min(xxhash64(text)) != max(xxhash64(text))",
    )
    flagged_turns = null_safe_join(
        turns_with_ids,
        materialize(ties.filter("is_tied")),
        ["conv_id", *_TURN_SORT_KEY],
    )
    sort_columns = [*_TURN_SORT_KEY, "tie_break", "tokens", "serial"]
    running_totals = scan_series(
        with_columns(flagged_turns, tie_break="if(is_tied, text, NULL)"),
        ["conv_id"],
        sort_columns,
        n_before=RunningAggregate("sum", "1"),
        tokens_before=RunningAggregate("sum", "tokens"),
        length=RunningAggregate("sum", "1", "whole"),
        opener=RunningAggregate("min", f"struct({', '.join(sort_columns)})", "whole"),
    )
    release_materialized(turns_with_ids)
    return with_columns(
        running_totals,
        position="nvl(n_before, 0)",
        offset="nvl(tokens_before, 0)",
        n_system="bigint(opener.role = 'system')",
        room=f"{budget.tokens} - n_system * opener.tokens",
    )


def _steps(numbered_turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """For each turn, compute where the `next` window would start if this were a window's first new turn."""
    chunk_size = budget.section_turns
    n_history = budget.history_turns
    dialogue = numbered_turns.filter("position >= n_system").select(
        "conv_id", "n_system", "room", "position", "offset", "tokens"
    )
    explode_chunks = f"explode(sequence(position DIV {chunk_size}, (position + {n_history}) DIV {chunk_size})) AS stretch"
    recent_offsets = f"collect_list(offset) OVER (PARTITION BY conv_id, stretch ORDER BY position ROWS {n_history} PRECEDING)"
    history_fits = budget.allows_history("earlier", "offset", "offset + tokens")
    with_history = with_columns(
        dialogue.selectExpr("*", explode_chunks), recent=recent_offsets
    ).filter(f"stretch = position DIV {chunk_size}")
    max_end_expr = f"nvl(array_min(filter(recent, earlier -> {history_fits})), offset) + room AS end"
    window_ends = as_of(
        with_history.selectExpr("conv_id", "n_system", "position", max_end_expr),
        dialogue.selectExpr("conv_id", "offset + tokens AS end", "position AS ended"),
        ["conv_id"],
        "end",
        last_fitting=RunningAggregate("max", "ended"),
    )
    return with_columns(window_ends, next="greatest(position, last_fitting) + 1")


def _compute_chunk_transitions(steps: DataFrame, chunk_size: int) -> DataFrame:
    """Map each possible first window start in a chunk (`enter`) to the first window start after it ends (`leave`).

    Steps are monotonic, so a chunk is entered no later than the `next` of its first turn.
    """
    chunks = aggregate_by(
        with_columns(steps, stretch=f"position DIV {chunk_size}"),
        ["conv_id", "n_system", "stretch"],
        steps="sort_array(collect_list(struct(position, next)))",
    )
    entry_points = chunks.selectExpr(
        "*", "explode(filter(steps.position, turn -> turn <= steps[0].next)) AS enter"
    )
    exit_expr = "aggregate(steps, enter, (turn, step) -> if(step.position = turn, step.next, turn)) AS leave"
    return entry_points.selectExpr(
        "conv_id", "enter", exit_expr, "enter = n_system AS is_taken"
    )


def _find_reachable_transitions(transitions: DataFrame, max_chunks: int) -> DataFrame:
    """Find the transitions reachable from each conversation's first turn. Each pointer-jumping round doubles the known path."""
    paths = materialize(with_columns(transitions, jump="leave"))
    for _ in range((max_chunks - 1).bit_length()):
        reached_targets = paths.filter("is_taken").selectExpr(
            "conv_id", "jump AS enter", "true AS is_landing"
        )
        next_jumps = paths.selectExpr("conv_id", "enter AS jump", "jump AS double_jump")
        joined = null_safe_join(
            null_safe_join(paths, reached_targets, ["conv_id", "enter"]),
            next_jumps,
            ["conv_id", "jump"],
        )
        # Give each jump past the end a unique target that matches no turn, to avoid a skewed join key.
        updated = with_columns(
            joined,
            is_taken="is_taken OR is_landing IS TRUE",
            jump="nvl(double_jump, -1 - enter)",
        )
        paths, previous_paths = materialize(updated.select(*paths.columns)), paths
        release_materialized(previous_paths)
    return paths.filter("is_taken").select("conv_id", "enter", "leave")


def _split_long_conversations(
    turns: DataFrame, budget: WindowBudget, max_turns: int
) -> DataFrame:
    """Assign each turn to its section and copy it, marked as `carried`, to sections that may repeat it."""
    chunk_size = budget.section_turns
    numbered_turns = _add_turn_positions(turns, budget)
    sections = _find_reachable_transitions(
        _compute_chunk_transitions(_steps(numbered_turns, budget), chunk_size),
        (max_turns - 1) // chunk_size + 1,
    )
    history_start = f"greatest(enter - {budget.history_turns}, 0)"
    sections_by_chunk = sections.selectExpr(
        "*",
        f"explode(sequence({history_start} DIV {chunk_size}, (leave - 1) DIV {chunk_size})) AS stretch",
    )
    last_use = "if(position < n_system, length - 1, position)"
    turns_by_chunk = numbered_turns.selectExpr(
        "*",
        f"explode(sequence(position DIV {chunk_size}, {last_use} DIV {chunk_size})) AS stretch",
    )
    assigned_turns = null_safe_join(
        turns_by_chunk, sections_by_chunk, ["conv_id", "stretch"], "inner"
    ).filter(
        f"if(position < n_system, stretch = enter DIV {chunk_size}, position >= {history_start} AND position < leave)"
    )
    return with_columns(
        assigned_turns,
        is_whole="false",
        n_earlier="if(enter = n_system, 0, enter)",
        carried="position < n_earlier",
        opens="position = 0",
    )


def split_into_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per `SECTION_KEY` with its sorted `turns`, led by those `carried` over from the `n_earlier` prior turns.

    The input needs `conv_id`, `unnumbered`, `turn`, `role`, `text` and `tokens`. A conversation that fits
    in one section is marked `is_whole` and skips numbering, so most texts are shuffled only once.
    """
    turn_counts = (
        turns.groupBy("conv_id").count().filter(f"count > {budget.section_turns}")
    )
    long_conversations, metrics = materialize_with_metrics(
        turn_counts, most_turns="max(count)"
    )
    assigned_turns = with_columns(
        turns, is_whole="true", n_earlier="0L", carried="false", opens="true"
    )
    if metrics["most_turns"]:
        turns_to_split = null_safe_join(
            turns, long_conversations, ["conv_id"], "left_semi"
        )
        split_turns = _split_long_conversations(
            turns_to_split, budget, metrics["most_turns"]
        ).select(*assigned_turns.columns)
        assigned_turns = null_safe_join(
            assigned_turns, long_conversations, ["conv_id"], "left_anti"
        ).unionByName(split_turns)
    sort_struct = f"struct(NOT carried, NOT opens, struct({', '.join(_TURN_SORT_KEY)}, text, tokens, carried, opens) AS entry)"
    return aggregate_by(
        assigned_turns,
        SECTION_KEY,
        turns=f"sort_array(collect_list({sort_struct})).entry",
    )
