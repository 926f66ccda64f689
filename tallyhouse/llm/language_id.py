"""Identify languages with unigram models that are marginalised over segmentations.

All languages share one public vocabulary of byte-level tokens, and each has its own token
probabilities, fitted by expectation maximisation (Kudo, ACL 2018). A text's likelihood is the sum
over all segmentations of its lower-cased words. Tokens never cross word boundaries, so the forward
algorithm runs once per distinct word, and a text's log-likelihood is the sum over its words.

Texts are never truncated; null or empty texts are undetermined. Each row is scored independently
of its id, and extra columns are never read. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import build_list_array, list_lengths
from tallyhouse.llm.segmentation import Vocabulary
from tallyhouse.llm.texts import (
    WordCache,
    blocks,
    split_words,
    map_texts,
    valid_utf8_text,
)
from tallyhouse.sources.scratch import materialize

UNDETERMINED = "und"

# Every task holds the model in memory, at 4 bytes per (language, token) pair.
MAX_LANGUAGES = 500

# Texts are bucketed into grades by the log of their hash. Each extra grade grows a sample by ~10%.
GRADES_PER_DOUBLING = 8

# Smoothing weights for the cross-language mean distribution and the uniform distribution.
# Smoothing makes foreign words and unseen tokens penalise all languages equally.
POOLED_SHARE, EVEN_SHARE = 0.01, 0.001

# Training makes many passes over a word, so very long words are chunked for vectorised processing.
LONG_SEGMENT_PATTERN = r"(?s).{200}"


class LanguageModel(NamedTuple):
    """Unigram model whose ``log_probabilities`` has a row per token and a column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray


def train(
    labelled_df: DataFrame,
    vocabulary: Vocabulary,
    sample_size: int = 2_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the rows with non-null ``text`` and ``lang``.

    Uses at most ``sample_size`` texts per language, selected by :func:`sample_training_data`.
    If there are no such rows, the model's only language is ``und``.
    """
    languages, sample_df = sample_training_data(labelled_df, sample_size)
    uniform_log_probs = _smoothed_log_probabilities(
        np.zeros((vocabulary.size, len(languages) or 1))
    )
    model = LanguageModel(vocabulary, languages or [UNDETERMINED], uniform_log_probs)
    if not languages:
        return model

    word_counts = materialize(
        sample_df.mapInArrow(_count_words, "language int, word string, uses long")
        .groupBy("language", "word")
        .agg(F.sum("uses").alias("uses")),
        "word-counts",
    )
    for _ in range(iterations):
        model = model._replace(
            log_probabilities=_smoothed_log_probabilities(
                _compute_expected_counts(word_counts, model)
            )
        )
    return model


def sample_training_data(
    labelled_df: DataFrame, sample_size: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a sample of ``text`` with its ``language`` index.

    Each language contributes the distinct texts in its lowest hash buckets (``grade``), taking as
    many whole buckets as fit in ``sample_size``. Duplicates therefore neither displace other texts
    nor count twice. There are only about 400 buckets, so no task has to sort a language's texts.
    """
    log_hash = GRADES_PER_DOUBLING * F.log2(F.shiftrightunsigned("hash", 11) + 1)
    examples = (
        labelled_df.dropna(subset=["lang", "text"])
        .select(F.col("lang").cast("string"), valid_utf8_text().alias("text"))
        .withColumn("hash", F.xxhash64("text"))
        .withColumn("grade", F.floor(log_hash))
    )
    fits_in_sample = (
        F.sum("texts").over(Window.partitionBy("lang").orderBy("grade")) <= sample_size
    )
    max_grade_by_language = dict(
        examples.groupBy("lang", "grade")
        .agg(F.count_distinct("hash").alias("texts"))
        .select(
            "lang",
            F.when(fits_in_sample, F.col("grade")).otherwise(-1).alias("fitting_grade"),
        )
        .groupBy("lang")
        .max("fitting_grade")
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(max_grade_by_language) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    language_codes = F.lit(list(max_grade_by_language)).cast("array<string>")
    max_grades = F.lit(list(max_grade_by_language.values())).cast("array<long>")
    sample_df = (
        examples.withColumn(
            "language",
            (F.array_position(language_codes, F.col("lang")) - 1).cast("int"),
        )
        .filter(F.col("grade") <= F.get(max_grades, "language"))
        .select("language", "text")
    )
    return list(max_grade_by_language), sample_df.distinct()


def predict_language(model: LanguageModel) -> Column:
    """Return the most likely language of ``text`` as ``lang_pred``, with its posterior ``score``.

    Texts that are null or contain no letters get ``und`` with score 0. Ties resolve to the first
    language in the model. No other column is read, so duplicate texts get the same prediction.
    """
    language_codes = np.array(model.languages)

    def score_letter_runs(letter_runs: pa.StringArray) -> pa.Array:
        return _scores_to_arrow(
            model.vocabulary.log_likelihoods(letter_runs, model.log_probabilities)
        )

    def sum_scores(cache: WordCache, lists: pa.ListArray) -> np.ndarray:
        """Sum the scores in each list, returning a row per language and a column per list."""
        cache_indices = cache.places(lists.flatten())
        parent_indices = np.repeat(np.arange(len(lists)), list_lengths(lists))
        scores_by_language = (
            cache.values.flatten().to_numpy().reshape(-1, len(language_codes)).T
        )
        return np.array(
            [
                np.bincount(parent_indices, scores[cache_indices], len(lists))
                for scores in scores_by_language
            ]
        )

    run_cache = WordCache(score_letter_runs, share=0.5)
    word_cache = WordCache(
        lambda words: _scores_to_arrow(
            sum_scores(run_cache, _extract_letter_runs(words)).T
        ),
        share=0.5,
    )

    def predict(texts: pa.StringArray) -> pa.Array:
        log_likelihoods = sum_scores(word_cache, split_words(texts))
        posterior = 1 / np.exp(log_likelihoods - log_likelihoods.max(axis=0)).sum(
            axis=0
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return pc.make_struct(
            pc.if_else(
                has_letter, language_codes[log_likelihoods.argmax(axis=0)], UNDETERMINED
            ),
            pc.if_else(has_letter, posterior, 0.0),
            field_names=["lang_pred", "score"],
        )

    return map_texts(predict, "lang_pred string, score double")


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, regardless of its id."""
    return documents.select("doc_id", predict_language(model).alias("best")).select(
        "doc_id", "best.*"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter to rows predicted to be in ``languages`` with a score of at least ``min_score``."""
    prediction = predict_language(model)
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return documents.filter(is_allowed & (prediction["score"] >= min_score))


def _scores_to_arrow(scores: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        scores.astype(np.float32).ravel(), scores.shape[1]
    )


def _extract_letter_runs(words: pa.StringArray) -> pa.ListArray:
    """Split each word into lower-cased, space-prefixed letter runs. Some entries may be empty."""
    parts = pc.split_pattern(pc.replace_substring_regex(words, r"[^\pL\pM]+", " "), " ")
    prefixed_runs = pc.binary_join_element_wise("", pc.utf8_lower(parts.flatten()), " ")
    return build_list_array(pc.ascii_rtrim(prefixed_runs, " "), list_lengths(parts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            for texts in blocks(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                words, counts = split_words(texts).flatten().value_counts().flatten()
                letter_runs = _extract_letter_runs(
                    pc.replace_substring_regex(words, LONG_SEGMENT_PATTERN, r"\0 ")
                )
                counts = counts.take(letter_runs.value_parent_indices())
                columns = [
                    pa.repeat(language, len(counts)),
                    letter_runs.flatten(),
                    counts,
                ]
                yield pa.record_batch(columns, ["language", "word", "uses"])


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Run the E-step. The counts collected to the driver are bounded by the model size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(model.log_probabilities.shape)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                language_rows = batch.filter(pc.equal(batch["language"], language))
                for word_indices, lattice in model.vocabulary.lattices(
                    language_rows["word"].cast(pa.string())
                ):
                    partial_counts[:, language] += lattice.expected_counts(
                        model.log_probabilities[:, language].copy(),
                        language_rows["uses"][word_indices].to_numpy(),
                    )
        flat_indices = np.flatnonzero(partial_counts)
        yield pa.record_batch(
            [flat_indices, partial_counts.flat[flat_indices]], ["cell", "uses"]
        )

    partition_counts = word_counts.mapInArrow(count_tokens, "cell long, uses double")
    flat_indices, totals = (
        partition_counts.groupBy("cell").sum("uses").toArrow().columns
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return counts


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Run the M-step with smoothing. A language with no counts falls back to uniform counts."""
    counts = np.where(counts.any(axis=0), counts, 1.0)
    token_probs = counts / counts.sum(axis=0)
    smoothing = POOLED_SHARE * token_probs.mean(
        axis=1, keepdims=True
    ) + EVEN_SHARE / len(counts)
    return np.log((1 - POOLED_SHARE - EVEN_SHARE) * token_probs + smoothing).astype(
        np.float32
    )
