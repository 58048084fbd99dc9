"""Queries that apply each corpus operator to a full table in a corpus folder.

A corpus folder contains `documents`, `labels`, `benchmark`, `pages` and `conversations` as `<table>.parquet`.
Long outputs are reduced to SHA-256 digests so that two runs can be compared cheaply. Queries on
documents or pages return one row per input row, except that the license, benchmark and
near-duplicate queries deduplicate rows, and the filter audit returns only counts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fumetrace.distributed.joins import spread_join
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.formulas import with_columns, aggregate_by
from fumetrace.llm.byte_bpe import Vocabulary, encode_texts
from fumetrace.llm.chat_sections import SECTION_KEY, WindowBudget
from fumetrace.llm.chat_windows import format_sections, parse_windows
from fumetrace.llm.columns import create_literal_df
from fumetrace.llm.decontamination import find_contamination
from fumetrace.llm.filter_audit import audit_filters, flag_documents
from fumetrace.llm.jaccard_join import JaccardJoin
from fumetrace.llm.language_id import identify_languages, train_language_model
from fumetrace.llm.license_scan import scan_licenses
from fumetrace.llm.license_templates import FAMILY_NAMES
from fumetrace.llm.periodic_runs import find_runs
from fumetrace.llm.quality_classifier import (
    add_text_statistics,
    score_quality,
    train_quality_model,
)
from fumetrace.llm.repetition_rules import evaluate_repetition
from fumetrace.llm.secret_scan import (
    KNOWN_PATTERNS,
    RANDOM_KIND,
    find_secrets,
    fit_cutoffs,
)
from fumetrace.llm.toxicity import sample_examples, score_toxicity, train_toxicity_model
from fumetrace.llm.url_filter import evaluate_urls

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKEN_DIGESTS = (
    "bigint(size(token_ids)) AS n_tokens",
    "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
)
# Allow and block rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Failure condition per audited filter: too short, too repetitive, too much uppercase, markup symbols. E flags duplicates.
AUDITED_FILTERS = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 3L * length(text)",
    "D": "rlike(text, '[#$%&*|]')",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_standard_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 50k byte-level vocabulary from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Vocabulary.read(Path(folder or os.environ["TOKENIZER_DIR"]) / RANK_FILE)


def _is_in_fold(fold: int, n_folds: int) -> str:
    return f"(crc32(string(doc_id)) % {n_folds} <=> {fold})"


def compute_conversation_digests(
    conversations: DataFrame, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Compute digests of each conversation's turns and masked targets, as parsed back from its windows.

    A single-section conversation is hashed in the partition where it was formatted. A digest cannot be
    computed in parts, so the sections of a longer conversation must first be aggregated into one row.
    """
    windows = with_columns(
        parse_windows(format_sections(conversations, budget)),
        n_turns="size(turns)",
        said=r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')",
        learned="array_join(targets, '')",
        loss_chars="length(learned)",
        formatted_chars="length(text)",
        n_windows="1",
    )
    sum_aggs = {
        name: f"sum({name})"
        for name in ("n_turns", "loss_chars", "formatted_chars", "n_windows")
    }
    text_columns = ("said", "learned")

    def build_concat_aggs(sort_key: str) -> dict[str, str]:
        return {
            name: f"array_join(sort_array(collect_list(struct({sort_key}, {name}))).{name}, '')"
            for name in text_columns
        }

    sections = aggregate_by(
        windows, SECTION_KEY, **sum_aggs, **build_concat_aggs("first_turn")
    )
    prehashed = with_columns(
        sections,
        **{name: f"if(is_whole, sha2({name}, 256), {name})" for name in text_columns},
    )
    return aggregate_by(
        prehashed, SECTION_KEY[:-1], **sum_aggs, **build_concat_aggs("n_earlier")
    ).selectExpr(
        "conv_id",
        "n_turns",
        "if(is_whole, said, sha2(said, 256)) AS turns_sha256",
        "loss_chars",
        "if(is_whole, learned, sha2(learned, 256)) AS loss_sha256",
        "formatted_chars",
        "n_windows",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality. A third of the labels are held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    statistics = materialize(add_text_statistics(documents).drop("text"))
    labels = (
        read_table(spark, folder, "labels")
        .filter(f"NOT {_is_in_fold(1, 3)}")
        .select("doc_id", "quality")
        .distinct()
    )
    model = train_quality_model(statistics.join(labels, "doc_id"))
    return score_quality(statistics, model).selectExpr(
        "doc_id",
        f"{_is_in_fold(1, 3)} AS held_out",
        "quality_score AS score",
        "int(quality_score >= 0.5) AS predicted",
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licenses. The `base` columns cover the plain names of the four most common families.

    `labels` includes these names wherever they appear. Filter on `prevailing_labels` instead, where
    `CC BY-NC` does not also count as `cc-by`.
    """

    def format_labels(labels_expr: str) -> str:
        return f"array_join(sort_array(array_distinct({labels_expr})), ',')"

    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return with_columns(
        scanned, base=f"filter(matches, match -> match.template < {len(FAMILY_NAMES)})"
    ).selectExpr(
        "id AS doc_id",
        "bigint(n_words) AS n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        f"{format_labels('base.label')} AS base_labels",
        f"{format_labels('base.label || labels')} AS labels",
        "nvl(array_max(matches.coverage), 0) AS score",
        "array_join(labels, ',') AS prevailing_labels",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each page's URL against `URL_RULES`. URLs that match no rule are allowed."""
    records = (
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in URL_RULES
    )
    rules = create_literal_df(
        spark, records, "verdict string, host string, path string"
    )
    return evaluate_urls(
        read_table(spark, folder, "pages").select("page_id", "url"), rules
    ).drop("url")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of those matching a known pattern.

    Offsets cover the full match, so the span of an assignment starts at the variable name.
    """

    def format_spans(spans_expr: str) -> str:
        span_struct = "struct(span.match_start AS start, span.rank AS rank, span.end AS end, span.kind AS kind)"
        sorted_spans = f"sort_array(transform({spans_expr}, span -> {span_struct}))"
        return f"array_join(transform({sorted_spans}, span -> span.kind || ':' || span.start || ':' || span.end), ',')"

    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    known_secrets = f"filter(secrets, span -> span.kind != '{RANDOM_KIND}')"
    return find_secrets(documents, fit_cutoffs(documents)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{pattern.kind}'))) AS n_{pattern.kind}"
            for pattern in KNOWN_PATTERNS
        ),
        f"sha2({format_spans(known_secrets)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and the bytes decoded from them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(
        documents, load_standard_vocabulary(), round_trip=True
    ).selectExpr("doc_id", *TOKEN_DIGESTS)


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition counts and verdict. `base_failed` flags too few words or too many repeats."""
    return evaluate_repetition(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        "arrays_overlap(failed_rules, array('n_words', 'n_repeat_words')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, with a digest of the matched benchmark items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "id AS doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(cast(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    documents = read_table(spark, folder, "documents")
    model = train_language_model(documents.filter(f"NOT {_is_in_fold(2, 4)}"))
    return identify_languages(documents.select("doc_id", "text"), model).selectExpr(
        "doc_id", f"{_is_in_fold(2, 4)} AS held_out", "lang_pred", "lang_score AS score"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a connected component of near duplicates, identified by its smallest document ID."""
    components = JaccardJoin(read_table(spark, folder, "documents")).components
    return components.selectExpr("id AS doc_id", "size AS n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic. A quarter of the labels are held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(f"NOT {_is_in_fold(2, 4)}")
    model = train_toxicity_model(sample_examples(documents, labels))
    return score_toxicity(documents, model).selectExpr(
        "doc_id",
        f"{_is_in_fold(2, 4)} AS held_out",
        "toxicity AS score",
        "int(toxicity >= 0.3) AS predicted",
    )


def analyze_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total, good and toxic documents removed per language at each step of every ordering of five filters."""
    documents = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    labels = read_table(spark, folder, "labels")
    label_flags = aggregate_by(
        labels,
        ["doc_id"],
        is_good="bool_or(quality = 1)",
        is_toxic="bool_or(toxic = 1)",
    )
    flagged = spread_join(
        flag_documents(documents, AUDITED_FILTERS, copy_flag="E"),
        label_flags,
        ["doc_id"],
    )
    loss_metrics = {"good_lost": "is_good", "toxic_lost": "is_toxic"}
    return audit_filters(flagged, [*AUDITED_FILTERS, "E"], "lang", loss_metrics).drop(
        "filter"
    )


def compute_periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Return each document's longest periodic run, with digests of all its runs and of its collapsed text."""
    longest_run = "array_min(transform(runs, run -> struct(-run.length AS rank, run.start, run.period, run.length)))"
    formatted_runs = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return with_columns(
        find_runs(documents.select("doc_id", "text")), longest=longest_run
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.start",
        "longest.length",
        "longest.period",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({formatted_runs}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
        "n_dropped",
    )
