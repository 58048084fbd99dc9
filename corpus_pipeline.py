"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, secret redaction and tokenization.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input schema, including extra columns. Every stage accepts full texts
of any length and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fumetrace.distributed.scratch import materialize_step, release_materialized
from fumetrace.llm.byte_bpe import encode_texts
from fumetrace.llm.decontamination import drop_contaminated, find_contamination
from fumetrace.llm.jaccard_join import JaccardJoin
from fumetrace.llm.language_id import (
    LanguageModel,
    filter_known_languages,
    train_language_model,
)
from fumetrace.llm.queries import TOKEN_DIGESTS, read_table, load_standard_vocabulary
from fumetrace.llm.secret_scan import find_secrets, fit_cutoffs, redact_secrets


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches none of the model's languages.

    If no model is given, one is trained on the documents with a `lang` label. If none are labeled, every
    text containing a letter is kept. Ties between languages are kept, and duplicate rows are treated identically.
    """
    return filter_known_languages(docs, model or train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id from each near-duplicate cluster.

    The similarity threshold is inclusive. Rows with no words or no id are not clustered and are always kept.
    """
    return JaccardJoin(docs).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row, including duplicates, with at least 5% of its words in benchmark passages.

    Rows with null text are kept.
    """
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, redact_random: bool = True
) -> DataFrame:
    """Replace each secret with a marker and update `n_chars`.

    If `redact_random` is false, only known secret patterns are redacted. No rows are dropped, and
    duplicate rows are masked identically. Secrets that overlap or start at the same offset share one
    marker. Null texts and texts without secrets are unchanged.
    """
    nested_docs = docs.select(F.struct("*").alias("document"), "text")
    redacted_docs = redact_secrets(
        find_secrets(nested_docs, fit_cutoffs(docs)), redact_random=redact_random
    )
    masked_col = F.col("document").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        masked_col = masked_col.withField(
            "n_chars",
            F.expr("if(redacted <=> text, document.n_chars, length(redacted))"),
        )
    return redacted_docs.select(masked_col.alias("document")).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its `doc_id`, `token_ids` and digests for round-trip verification.

    Null texts produce no tokens, duplicate rows are each encoded, and tied BPE merges are applied leftmost first.
    """
    encoded = encode_texts(
        docs.select("doc_id", "text"), load_standard_vocabulary(), round_trip=True
    )
    return encoded.selectExpr("doc_id", *TOKEN_DIGESTS, "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus and return the final stage's output for the caller to write.

    Intermediate outputs are materialized as Parquet in the shared directory. Once a stage is written, its
    temporary tables and its input are released, so at most two copies of the texts exist at any time.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    for _, stage in intermediate_stages:
        docs, previous_docs = (
            materialize_step(partial(stage, spark, docs, sf_dir)),
            docs,
        )
        release_materialized(previous_docs)
    return last_stage(spark, docs, sf_dir)
