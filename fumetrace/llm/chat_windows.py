"""Format conversations as training windows within a token budget. Runs entirely in the JVM.

Each turn is rendered as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. Within
a text, `<|` is escaped as `<\\|`, and an existing `<\\|` gets one more backslash. This prevents a text
from injecting turn delimiters and keeps the escaping reversible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fumetrace.functions.formulas import with_columns, quote_identifier, text
from fumetrace.llm.chat_sections import SECTION_KEY, WindowBudget, split_into_sections
from fumetrace.llm.columns import let_expr, prefix_sums, sanitize_text

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Two delimiters, the role and two newlines.
_TURN_OVERHEAD_TOKENS = 5
# Fallback without tokenizer counts: a token is up to four letters or digits, or any other non-whitespace character.
_TOKEN_ESTIMATE_PATTERN = r"[\p{L}\p{N}]{1,4}|\S"


def _escape_special_tokens(value: str) -> str:
    return rf"regexp_replace({value}, r'<(?=\\*\|)', r'<\\')"


def _unescape_special_tokens(value: str) -> str:
    return rf"regexp_replace({value}, r'<\\(?=\\*\|)', '<')"


def _build_windows_expr(budget: WindowBudget) -> str:
    """Build SQL that packs a section's `turns` into windows, each starting with `n_repeated` previously shown turns."""

    def build_span_expr(turn_index: str) -> str:
        candidate_starts = f"sequence(greatest(n_system, {turn_index} - {budget.history_turns}), {turn_index})"
        history_fits = budget.allows_history(
            "offsets[j]", f"offsets[{turn_index}]", f"get(offsets, {turn_index} + 1)"
        )
        return f"struct(nvl(array_min(filter({candidate_starts}, j -> {history_fits})), {turn_index}) AS history, {turn_index} AS fresh)"

    fits_current_window = (
        "offsets[i + 1] - offsets[element_at(chosen, -1).history] <= room"
    )
    window_expr = """struct(
        slice(turns, 1, n_system)
            || slice(turns, span.history + 1, nvl(get(spans, k + 1).fresh, size(turns)) - span.history) AS shown,
        if(k = 0 AND n_earlier = 0, 0, n_system) + span.fresh - span.history AS n_repeated,
        n_earlier + if(k = 0, 0, span.fresh - n_carried) AS first_turn)"""
    return let_expr(
        f"transform(spans, (span, k) -> {window_expr})",
        offsets=prefix_sums("turns.tokens"),
        n_system="int(turns[0].opens AND turns[0].role = 'system')",
        room=f"{budget.tokens} - offsets[n_system]",
        n_carried="int(array_position(turns.carried, false)) - 1",
        first_fresh="greatest(n_system, n_carried)",
        spans=f"""aggregate(
            filter(sequence(0, size(turns) - 1), i -> i > first_fresh),
            array({build_span_expr("first_fresh")}),
            (chosen, i) -> if({fits_current_window}, chosen, array_append(chosen, {build_span_expr("i")})))""",
    )


def _render_window_expr(budget: WindowBudget) -> str:
    """Build SQL that renders a window's `shown` turns as text, with its loss spans and token count."""
    body_end = f"ends[i + 1] - {len(TURN_END)}"
    loss_span = f"struct({body_end} - length(bodies[i]) AS start, {body_end} AS end)"
    is_target = "i >= n_repeated AND shown[i].role = 'assistant'"
    turn_template = rf"{text(TURN_START)} || url_encode(turn.role) || '\n' || body || {text(TURN_END)}"
    return let_expr(
        f"""struct(
            array_join(framed, '') AS text,
            transform(filter(sequence(0, size(shown) - 1), i -> {is_target}), i -> {loss_span}) AS loss_spans,
            n_tokens AS n_tokens,
            n_tokens > {budget.tokens} AS over_budget)""",
        bodies=f"transform(shown, turn -> {_escape_special_tokens('turn.text')})",
        framed=f"zip_with(shown, bodies, (turn, body) -> {turn_template})",
        ends=prefix_sums("transform(framed, piece -> length(piece))"),
        n_tokens="aggregate(shown.tokens, 0L, (total, n) -> total + n)",
    )


def format_sections(
    conversations: DataFrame, budget: WindowBudget, token_column: str | None = None
) -> DataFrame:
    """Return the rows of `format_windows` with their `SECTION_KEY`, which they can be grouped by without a shuffle."""
    provided_count = (
        f"bigint({quote_identifier(token_column)})" if token_column else "NULL"
    )
    sanitized = conversations.selectExpr(
        "conv_id",
        "turn",
        f"{sanitize_text('role')} AS role",
        f"{sanitize_text('text')} AS text",
        f"{provided_count} AS given",
    )
    estimated_count = f"regexp_count({_escape_special_tokens('text')}, {text(_TOKEN_ESTIMATE_PATTERN)})"
    turns = with_columns(
        sanitized,
        unnumbered="turn IS NULL",
        tokens=f"greatest(nvl(given, {estimated_count}), 0L) + {_TURN_OVERHEAD_TOKENS}",
    )
    windows = split_into_sections(turns.drop("given"), budget).selectExpr(
        *SECTION_KEY, f"inline({_build_windows_expr(budget)})"
    )
    return windows.selectExpr(
        *SECTION_KEY,
        "first_turn",
        "n_repeated",
        f"inline(array({_render_window_expr(budget)}))",
    )


def format_windows(
    conversations: DataFrame,
    budget: WindowBudget = WindowBudget(),
    token_column: str | None = None,
) -> DataFrame:
    """Pack rows of `conv_id`, `turn`, `role` and `text` into training windows of complete turns.

    Each window holds as many new turns as fit. It starts with the conversation's first turn if that is a
    system turn, followed by as much history as the budget allows while leaving room for the first new turn.
    `token_column` optionally provides each text's token count. Missing or null counts are estimated.

    The output columns are `conv_id`, `first_turn` (zero-based position of the first new turn), `n_repeated`
    (number of repeated leading turns), `text`, `n_tokens`, and `loss_spans` (end-exclusive code point ranges
    of the new assistant texts). Repeated turns are masked, so each response is a training target once.
    An oversized turn is never truncated; it gets its own window, flagged `over_budget`.

    Every row counts as a turn, including duplicates. Null roles and texts are treated as empty, and rows with
    a null `conv_id` form one conversation. Null turn numbers sort last. Ties are broken by role, then by
    full text. Other columns are ignored, and empty input produces no windows.
    """
    return format_sections(conversations, budget, token_column).drop(*SECTION_KEY[1:])


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text and loss mask, adding its new `turns` (role and text) and `targets`, both unescaped."""
    segments_expr = rf"split(text, r'\Q{TURN_START}\E')"
    turn_expr = let_expr(
        f"struct(url_decode(left(piece, head - 1)) AS role, {_unescape_special_tokens('body')} AS text)",
        head=r"instr(piece, '\n')",
        body=f"substr(piece, head + 1, length(piece) - head - {len(TURN_END)})",
    )
    target_expr = _unescape_special_tokens(
        "substr(text, span.start + 1, span.end - span.start)"
    )
    return with_columns(
        windows,
        turns=f"transform(filter({segments_expr}, (piece, i) -> i > n_repeated), piece -> {turn_expr})",
        targets=f"transform(loss_spans, span -> {target_expr})",
    )
