"""Mix sources to target weights by entropy balancing (Hainmueller, Political Analysis 2012).

Each document gets a sampling rate, its expected number of copies. The rates stay as close to one
as possible in relative entropy, subject to each source meeting its target word count. This gives
``exp(tilt * size)``, capped at ``max_copies``, where the tilt is the dual variable of the source's
constraint, so the rates of long documents change the most. Tilts are solved by Newton's method.
Each document has one source, so the dual's Hessian is diagonal and an iteration is one aggregation.

Rates are rounded by Pareto order sampling (Rosén, 1997): documents are rounded up in a random order
that favours large fractional parts, until their source is closest to its target. A source therefore
misses its target by at most half the length of its longest document.

A null source is treated as a regular source. A document with no words gets one copy. Rows with the
same id (including null), source and size are rounded together, as one long document. Texts are
never truncated, and null texts have zero words. Extra columns may have any name and do not affect
sampling. Empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.running_totals import with_exclusive_running_total
from tallyhouse.llm.texts import text_or_empty
from tallyhouse.operators.joins import split_join
from tallyhouse.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Newton's method stops when each source's expected word count is within this relative tolerance.
TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100

# At this tilt, the sampling rate underflows to zero for every document with at least one word.
MIN_TILT = -1000.0


class MixConfig(NamedTuple):
    """Targets ``budget`` times the corpus word count, with at most ``max_copies`` per document."""

    budget: float = 1.0
    max_copies: int = 4
    seed: int = 0


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as zero."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = documents.select("source").distinct()
    indexed_sources = with_exclusive_running_total(
        sources, F.lit(1), [F.asc_nulls_last("source")]
    )
    weight_index = (F.col("total_before") % len(weight_cycle)).cast("int")
    return indexed_sources.select(
        "source", F.lit([*map(float, weight_cycle)])[weight_index].alias("weight")
    )


def compute_sample_counts(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    ``weights`` maps each ``source`` to a ``weight``; missing sources get zero weight. Returns
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.
    """
    doc_sizes = materialize(_select_word_counts(documents), "sizes")
    return _with_copy_counts(
        doc_sizes, _build_sampling_plan(doc_sizes, weights, config), config
    ).select(
        "doc_id", "origin.source", "size", "source_size", "target", "rate", "copies"
    )


def resample_documents(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row, with all its columns, by its count from :func:`compute_sample_counts`.

    The full rows are joined only to the sampling plan, which has one row per source.
    """
    plan = _build_sampling_plan(
        materialize(_select_word_counts(documents), "sizes"), weights, config
    )
    rows_with_counts = _with_copy_counts(
        _select_word_counts(documents, F.struct("*").alias("row")), plan, config
    )
    return rows_with_counts.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to create a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _select_word_counts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    return documents.select(
        "doc_id", _null_safe_source_key(), word_count().alias("size"), *extra_columns
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the size, target, tilt and rounding cutoff for each source."""
    if config.budget < 0 or config.max_copies < 1:
        raise ValueError("the budget can't be negative, and one copy must be allowed")
    histogram = materialize(
        doc_sizes.groupBy("origin", "size").agg(F.sum("size").alias("words")),
        "size-histogram",
    )
    tilts = _solve_tilts(histogram, _targets(histogram, weights, config), config)
    return materialize(
        tilts.join(_find_rounding_cutoffs(doc_sizes, tilts, config), "origin", "left"),
        "mix-plan",
    )


def _targets(histogram: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from sources at capacity."""
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(
        histogram.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .join(positive_weights, "origin", "left")
        .withColumn("weight", F.expr("coalesce(double(weight), 0)")),
        "sources",
    )
    capacity = F.col("source_size") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > capacity
        remaining_budget = F.sum("source_size") * config.budget - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        (next_words_per_weight,) = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = F.least(capacity, F.col("weight") * words_per_weight)
            return sources.select("origin", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight


def _sampling_rate(config: MixConfig) -> Column:
    return F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(config.max_copies))
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Solve the dual by Newton's method, falling back to bisection if a step leaves the bracket.

    Steps use the logarithm of the expected word count, which is nearly linear in the tilt.
    """
    max_tilt = math.log(config.max_copies) + 1
    state = targets.select(
        "*",
        F.when(F.col("target") >= F.col("source_size") * config.max_copies, max_tilt)
        .when(F.col("target") == 0, MIN_TILT)
        .otherwise(0.0)
        .alias("tilt"),
        F.lit(MIN_TILT).alias("low"),
        F.lit(max_tilt).alias("high"),
    )
    expected_words = _sampling_rate(config) * F.col("words")
    slope = F.when(
        _sampling_rate(config) < config.max_copies, expected_words * F.col("size")
    )
    newton_tilt = F.expr(
        "tilt + try_divide(ln(try_divide(target, expected)) * expected, slope)"
    )
    for _ in range(MAX_NEWTON_STEPS):
        evaluated_state = materialize(
            split_join(histogram, state, "origin")
            .groupBy(state.columns)
            .agg(F.sum(expected_words).alias("expected"), F.sum(slope).alias("slope")),
            "newton-step",
        )
        has_converged = F.abs(F.col("expected") - F.col("target")) <= TOLERANCE * F.col(
            "target"
        )
        if evaluated_state.filter(~has_converged).isEmpty():
            return evaluated_state.select(*targets.columns, "tilt")
        bracket = {
            "low": F.expr("if(expected < target, tilt, low)"),
            "high": F.expr("if(expected > target, tilt, high)"),
        }
        next_tilt = (
            F.when(has_converged, F.col("tilt"))
            .when(
                (newton_tilt > F.col("low")) & (newton_tilt < F.col("high")),
                newton_tilt,
            )
            .otherwise(F.expr("(low + high) / 2"))
        )
        state = (
            evaluated_state.withColumns(bracket)
            .withColumn("tilt", next_tilt)
            .select(state.columns)
        )
    raise ArithmeticError(f"the tilts didn't settle in {MAX_NEWTON_STEPS} steps")


def _with_sampling_rates(
    doc_sizes: DataFrame, tilts: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the sampling ``rate`` and ``turn``, the round-up sort key (null for integer rates)."""
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(config.seed)), 12) + 0.5
    ) / 2**52
    fraction = F.col("rate") - F.floor("rate")
    return (
        split_join(doc_sizes, tilts, "origin")
        .withColumn("rate", _sampling_rate(config))
        .withColumn(
            "turn",
            F.try_divide(uniform_draw * (1 - fraction), (1 - uniform_draw) * fraction),
        )
    )


def _find_rounding_cutoffs(
    doc_sizes: DataFrame, tilts: DataFrame, config: MixConfig
) -> DataFrame:
    """Find the largest ``turn`` at which rounding up moves each source closer to its target."""
    doc_rates = _with_sampling_rates(doc_sizes, tilts, config)
    shortfalls = doc_rates.groupBy("origin").agg(
        F.expr("max(target) - sum(floor(rate) * size) AS lack")
    )
    rounding_groups = doc_rates.filter("turn IS NOT NULL").groupBy("origin", "turn")
    group_sizes = rounding_groups.agg(F.sum("size").alias("words"))
    return (
        with_exclusive_running_total(
            group_sizes, F.col("words"), ["turn"], within=["origin"]
        )
        .transform(split_join, shortfalls, "origin")
        .filter("total_before + words / 2 <= lack")
        .groupBy("origin")
        .agg(F.max("turn").alias("cutoff"))
    )


def _with_copy_counts(
    doc_sizes: DataFrame, plan: DataFrame, config: MixConfig
) -> DataFrame:
    copies = F.expr("int(floor(rate)) + if(turn <= cutoff, 1, 0)")
    return _with_sampling_rates(doc_sizes, plan, config).withColumn("copies", copies)
