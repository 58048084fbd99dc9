"""Language identification using multinomial naive Bayes over hashed character n-grams.

The posterior only compares the trained languages, so it can be just as confident on text in an unknown
language. Each text therefore also gets an absolute goodness-of-fit score, used to reject unknown languages.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fumetrace.functions.formulas import double_literal, quote_identifier, aggregate_by
from fumetrace.llm.batches import (
    BATCH_ROWS,
    TextBatch,
    iter_batch_slices,
    map_text_batches,
)
from fumetrace.llm.columns import sanitize_text

UNDETERMINED = "und"
_WORD_BOUNDARY = 0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A large corpus adds noise to every bucket, so a language's rarest buckets, up to this fraction of its n-grams, count as unseen.
_OUTLIER_FRACTION = 0.001


def _encode_character(character: str) -> int:
    """Map letters and combining marks to their lowercase code point, and everything else to a word boundary."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _WORD_BOUNDARY
    )


@dataclass(frozen=True)
class NgramHasher:
    """Hash each word's n-grams of 1 to `longest` characters, including word boundaries, into 2 ** `bits` buckets."""

    longest: int = 4
    bits: int = 17

    def __post_init__(self) -> None:
        if BATCH_ROWS << self.bits > 2**32:
            raise ValueError(
                "a row's number in its batch and a bucket must fit in 32 bits"
            )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the batch's sparse count matrix in COO format: rows, buckets and counts, sorted by row."""
        code_points = np.append(
            np.uint32(_WORD_BOUNDARY), TextBatch(texts).characters(_encode_character)
        )
        row_keys = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << self.bits,
            pc.utf8_length(texts).to_numpy() + 1,
        )
        is_letter = code_points != _WORD_BOUNDARY
        hashes = (code_points + 1) * _HASH_MULTIPLIER
        ngram_keys = [(row_keys | hashes[1:] >> (32 - self.bits))[is_letter[1:]]]
        inside_word = is_letter[:-1] | is_letter[1:]
        for n in range(2, self.longest + 1):
            hashes = (hashes[:-1] + code_points[n - 1 :]) * _HASH_MULTIPLIER
            ngram_keys.append(
                (row_keys[: len(hashes)] | hashes >> (32 - self.bits))[inside_word]
            )
            inside_word = inside_word[:-1] & is_letter[n - 1 : -1]
        keys, counts = np.unique(np.concatenate(ngram_keys), return_counts=True)
        rows, buckets = np.divmod(keys.astype(np.intp), 1 << self.bits)
        return rows, buckets, counts


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: alphabetically sorted languages, their log priors, and two language-by-bucket weight matrices."""

    hashing: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    familiarity: np.ndarray


def _count_ngrams(
    examples: DataFrame, languages: tuple[str, ...], hasher: NgramHasher
) -> np.ndarray:
    """Count n-grams by language and bucket. Each partition is pre-aggregated and emits only its nonzero cells."""
    shape = (len(languages), 1 << hasher.bits)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64).ravel()
        for batch in batches:
            language_indices = (
                pc.index_in(batch["language"], pa.array(languages, pa.string()))
                .to_numpy()
                .astype(np.intp)
            )
            for batch_slice in iter_batch_slices(batch["text"]):
                rows, buckets, counts = hasher.count(batch["text"][batch_slice])
                np.add.at(
                    totals,
                    language_indices[batch_slice][rows] * shape[1] + buckets,
                    counts,
                )
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_cells, "n": totals[nonzero_cells]})

    cell_counts = aggregate_by(
        examples.mapInArrow(count_partition, "cell long, n long"), ["cell"], n="sum(n)"
    ).toArrow()
    matrix = np.zeros(shape, np.float32)
    matrix.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return matrix


def _compute_fit_weights(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute per-bucket goodness-of-fit weights for one language.

    The weights average 1 over new in-distribution text, and 0 over text with only unseen n-grams.
    Each weight is the mean of two features: the log-likelihood ratio against an empty bucket, and an
    indicator that the bucket was seen. Each feature is normalized by its leave-one-out mean over the
    training n-grams.
    """
    sorted_counts = np.sort(counts)
    min_seen_count = sorted_counts[
        np.searchsorted(
            np.cumsum(sorted_counts, dtype=float), _OUTLIER_FRACTION * counts.sum()
        )
    ]
    max_unseen_count = sorted_counts[sorted_counts < min_seen_count].max(initial=0)

    def compute_features(bucket_counts: np.ndarray) -> np.ndarray:
        return np.array(
            [np.log1p(bucket_counts / smoothing), bucket_counts > max_unseen_count],
            float,
        )

    leave_one_out_totals = (compute_features(np.maximum(counts - 1, 0)) * counts).sum(
        axis=1, keepdims=True
    )
    return (
        compute_features(counts) * counts.sum() / np.maximum(leave_one_out_totals, 1)
    ).mean(axis=0)


def train_language_model(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on the full text of every row with a non-null language, including duplicate rows.

    The model stores two values per language and bucket, regardless of corpus size. `max_languages`
    bounds the data collected to the driver and later broadcast; exceeding it raises a `ValueError`.
    """
    examples = documents.selectExpr(
        f"string({quote_identifier(language_column)}) AS language",
        f"{sanitize_text(text_column)} AS text",
    ).filter("language IS NOT NULL")
    document_counts = dict(
        sorted(examples.groupBy("language").count().take(max_languages + 1))
    )
    if len(document_counts) > max_languages:
        raise ValueError(f"{language_column} holds more than {max_languages} languages")

    languages = tuple(document_counts)
    class_counts = np.array(list(document_counts.values()), float)
    counts = _count_ngrams(examples, languages, hasher)
    is_seen = counts.any(axis=0)
    totals = counts.sum(axis=1, keepdims=True) + smoothing * max(int(is_seen.sum()), 1)
    # Ignore buckets unseen in every language. Smoothing alone would bias them toward the language with the least data.
    log_probabilities = np.log((counts + smoothing) / totals) * is_seen
    fit_weights = np.array(
        [_compute_fit_weights(row, smoothing) for row in counts], np.float32
    )
    return LanguageModel(
        hasher,
        languages,
        np.log(class_counts / class_counts.sum()),
        log_probabilities,
        fit_weights,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` (the most likely language of the full text), `lang_score` (its posterior) and `lang_fit`.

    `lang_fit` combines the per-n-gram likelihood with the fraction of unseen n-grams. It is 1 when these
    are as good as on that language's training data, and 0 when all n-grams are unseen.

    Null texts and texts without letters get `und` and zero scores, as does every text if the model has
    no languages. Ties are broken alphabetically. Rows are scored independently, without a shuffle, so
    duplicate rows get identical results and empty input returns no rows. Existing columns with the
    same names as the output columns are replaced.
    """
    hasher = model.hashing
    log_priors = model.log_priors
    labels = np.array([UNDETERMINED, *model.languages], object)
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(
        (model.log_probabilities, model.familiarity)
    )

    def predict(texts: pa.Array) -> dict[str, np.ndarray]:
        label_indices = np.zeros(len(texts), int)
        posterior = np.zeros(len(texts))
        fit = np.zeros(len(texts))
        if len(log_priors):
            log_probabilities, fit_weights = broadcast_weights.value
            rows, buckets, counts = hasher.count(texts)
            log_likelihoods = [
                np.bincount(rows, weights[buckets] * counts, len(texts))
                for weights in log_probabilities
            ]
            log_joint = np.column_stack(log_likelihoods) + log_priors
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            label_indices = has_letter * (log_joint.argmax(axis=1) + 1)
            posterior = has_letter / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            fit_totals = np.bincount(
                rows, fit_weights[label_indices[rows] - 1, buckets] * counts, len(texts)
            )
            fit = has_letter * np.minimum(
                fit_totals / np.maximum(np.bincount(rows, counts, len(texts)), 1), 1
            )
        return {
            "lang_pred": labels[label_indices],
            "lang_score": posterior,
            "lang_fit": fit,
        }

    return map_text_batches(
        documents,
        text_column,
        predict,
        "lang_pred string, lang_score double, lang_fit double",
    )


def filter_known_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_fit: float = 0.75,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose full text has a `lang_fit` of at least `min_fit`, preserving all columns.

    Null texts and texts without letters are always dropped. If the model has no languages, all other
    rows are kept. A tie between languages does not cause rejection. Duplicate rows are kept or dropped
    together, and empty input returns no rows.
    """
    if not model.languages:
        return documents.filter(rf"rlike({sanitize_text(text_column)}, r'\p{{L}}')")
    packed = documents.selectExpr(
        "struct(*) AS row", f"{quote_identifier(text_column)} AS text"
    )
    scored = identify_languages(packed, model)
    return scored.filter(
        f"lang_score > 0 AND lang_fit >= {double_literal(min_fit)}"
    ).select("row.*")
