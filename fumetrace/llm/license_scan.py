"""License detection using a positional index of each template's rarest words. All row processing stays in the JVM.

Word rarity is measured by inverse document frequency (IDF) over the corpus. Each occurrence of an
indexed word votes for the template start offset that it implies. A template matches when enough of its
rare words vote for roughly the same offset and all its key phrases appear there verbatim.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumetrace.functions.formulas import (
    with_columns,
    double_literal,
    aggregate_by,
    text,
    texts,
)
from fumetrace.llm.columns import (
    select_keyed_texts,
    let_expr,
    create_literal_df,
    sanitize_text,
)
from fumetrace.llm.license_templates import TEMPLATES, LicenseTemplate

WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
# The only non-ASCII characters whose lowercase form contains an ASCII letter. They must not match that letter.
_ASCII_HOMOGLYPHS = "\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
# Fuzzy matching tolerates a shift of one word for every eight words in the template.
_WORDS_PER_SHIFT = 8
_FILE_COLUMNS = ("id", "text_key", "n_words")
_TEMPLATE_COLUMNS = (
    "template",
    "label",
    "total_weight",
    "n_phrases",
    "slack",
    "name_length",
)
_INDEX_SCHEMA = """
    word string, posting int, template int, label string, word_no int, weight long, phrase array<string>,
    phrase_start int, total_weight long, n_phrases int, slack int, name_length int
"""


def _tokenize_column(column: str) -> str:
    text_expr = sanitize_text(column)
    for character in _ASCII_HOMOGLYPHS:
        text_expr = (
            f"replace({text_expr}, {text(character)}, {text(_REPLACEMENT_CHAR)})"
        )
    return f"regexp_extract_all(lower({text_expr}), {text(WORD_PATTERN)}, 0)"


def _tokenize_string(value: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, re.sub(f"[{_ASCII_HOMOGLYPHS}]", _REPLACEMENT_CHAR, value).lower()
    )


def compute_idf_weights(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text_column: str = "text",
) -> dict[str, int]:
    """Compute the inverse document frequency of each template word over all rows, scaled by 1,000."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_string(template.wording)}
    )
    matched_words_expr = (
        f"array_intersect({_tokenize_column(text_column)}, array({texts(vocabulary)}))"
    )
    # Append an empty-string sentinel to every document, so its count is the total number of documents.
    occurrences = documents.selectExpr(
        f"explode(array_append({matched_words_expr}, '')) AS word"
    )
    doc_frequencies = dict(occurrences.groupBy("word").count().collect())
    return {
        word: math.ceil(
            1000
            * math.log((doc_frequencies.get("", 0) + 2) / doc_frequencies.get(word, 1))
        )
        for word in vocabulary
    }


def _generate_postings(
    template: LicenseTemplate, weights: Mapping[str, int]
) -> Iterator[dict]:
    """Yield positional postings for the rarer half of a template's words and the rarest word of each key phrase."""
    words = _tokenize_string(template.wording)
    phrases = [_tokenize_string(key_phrase) for key_phrase in template.key_phrases]
    positions_by_rarity = sorted(
        range(len(words)), key=lambda pos: -weights[words[pos]]
    )
    rare_positions = positions_by_rarity[: (len(words) + 1) // 2]
    template_fields = {
        "label": template.label,
        "total_weight": sum(weights[words[pos]] for pos in rare_positions),
        "n_phrases": len(phrases),
        "slack": 0 if words in phrases else len(words) // _WORDS_PER_SHIFT,
        "name_length": len(words) if words in phrases else None,
    }
    for pos in rare_positions:
        yield {
            **template_fields,
            "word": words[pos],
            "word_no": pos,
            "weight": weights[words[pos]],
        }
    for phrase in phrases:
        start = next(
            (
                pos
                for pos in range(len(words))
                if words[pos : pos + len(phrase)] == phrase
            ),
            None,
        )
        if not phrase or start is None:
            raise ValueError(
                f"a key phrase of {template.label} is not part of its wording"
            )
        pos = next(
            pos for pos in positions_by_rarity if start <= pos < start + len(phrase)
        )
        yield {
            **template_fields,
            "word": words[pos],
            "word_no": pos,
            "weight": 0,
            "phrase": phrase,
            "phrase_start": start,
        }


def _aggregate_template_votes(files: DataFrame, postings: list[dict]) -> DataFrame:
    """Collect matched postings and key phrases per file, template and `start`. A file with no hits keeps one placeholder row."""
    max_phrase_length = max(len(posting.get("phrase", ())) for posting in postings)
    is_indexed = f"word IN ({texts(sorted({posting['word'] for posting in postings}))})"
    context_expr = f"slice(words, greatest(i - {max_phrase_length}, 0) + 1, {2 * max_phrase_length})"
    hit_expr = f"struct(i AS place, words[i] AS word, {context_expr} AS nearby)"
    lookup_expr = let_expr(
        f"struct(size(words) AS n_words, transform(places, i -> {hit_expr}) AS hits)",
        words=_tokenize_column("text"),
        places=f"array_compact(transform(words, (word, i) -> if({is_indexed}, i, NULL)))",
    )
    hits = files.selectExpr("id", "text_key", f"inline(array({lookup_expr}))")
    # The index is safe to broadcast: it has about one row per two template words, regardless of corpus size.
    index = F.broadcast(create_literal_df(files.sparkSession, postings, _INDEX_SCHEMA))
    aligned = with_columns(
        hits.selectExpr("* EXCEPT (hits)", "inline_outer(hits)").join(
            index, "word", "left"
        ),
        start="place - word_no",
        phrase_at=f"least(place, {max_phrase_length}) - word_no + phrase_start",
        verified="if(phrase_at >= 0, slice(nearby, phrase_at + 1, size(phrase)) = phrase, false)",
    )
    return aggregate_by(
        aligned,
        [*_FILE_COLUMNS, *_TEMPLATE_COLUMNS, "start"],
        found="collect_set(struct(posting, weight))",
        phrases="collect_set(if(verified, posting, NULL))",
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.7,
    id_column: str = "doc_id",
    text_column: str = "text",
    weights: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one row per document with `id`, `text_key`, `n_words`, `matches` sorted by position, and `labels`.

    Each match has a zero-based `start` word offset, the `template` index, its `label`, and `coverage`:
    the weighted fraction of the template's rare words that were found. Every occurrence of an
    exact-phrase template matches, regardless of the weights. Pass precomputed `weights` from
    `compute_idf_weights` to skip one of the two passes over the texts.

    `labels` holds the labels of the matches, excluding exact phrases contained in a longer exact phrase.
    This prevents a restricted license from being mistaken for a permissive one whose name is its prefix.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, matched case-insensitively.
    Null text is treated as empty. Rows are deduplicated by id and text, and a null id is treated like
    any other id. When words are equally rare, the earlier one is indexed. Texts are never truncated,
    other columns are ignored, and empty input returns no rows.
    """
    weights = weights or compute_idf_weights(documents, templates, text_column)
    template_postings = [
        (template_id, posting)
        for template_id, template in enumerate(templates)
        for posting in _generate_postings(template, weights)
    ]
    postings = [
        {**posting, "template": template_id, "posting": posting_id}
        for posting_id, (template_id, posting) in enumerate(template_postings)
    ]
    votes = _aggregate_template_votes(
        select_keyed_texts(documents, id_column, text_column), postings
    )

    window_clause = "OVER (PARTITION BY id, text_key ORDER BY template, start)"
    flagged_votes = with_columns(
        votes,
        continues=f"template = lag(template) {window_clause} AND start - lag(start) {window_clause} <= slack",
    )
    candidates = aggregate_by(
        with_columns(
            flagged_votes, place_no=f"count_if(continues IS NOT TRUE) {window_clause}"
        ),
        [*_FILE_COLUMNS, *_TEMPLATE_COLUMNS, "place_no"],
        start="greatest(min(start), 0)",
        weight="aggregate(array_distinct(flatten(collect_list(found))).weight, 0L, (total, one) -> total + one)",
        n_verified="size(array_distinct(flatten(collect_list(phrases))))",
    )
    evaluated = with_columns(
        candidates,
        is_match=f"n_verified = n_phrases AND weight >= {double_literal(min_coverage)} * total_weight",
        extent="if(is_match AND name_length > 0, struct(start + name_length, -start), NULL)",
    )
    # An exact phrase is nested if a longer one starts at or before it and ends at or after it.
    with_nesting = with_columns(
        evaluated,
        is_part="max(extent) OVER (PARTITION BY id, text_key ORDER BY start) > extent",
    )
    match_expr = "struct(start, template, label, weight / total_weight AS coverage)"
    return aggregate_by(
        with_nesting,
        _FILE_COLUMNS,
        matches=f"sort_array(collect_list(if(is_match, {match_expr}, NULL)))",
        labels="sort_array(collect_set(if(is_match AND is_part IS NOT TRUE, label, NULL)))",
    )
