"""Identify languages with interpolated Kneser-Ney character models (Chen and Goodman, 1999).

Spark counts the character n-grams of all training texts and estimates their probabilities. Each
language's model is stored as sorted arrays of n-gram hashes, and a text is assigned the language
with the lowest cross-entropy. Text is case-folded, and runs of non-letters collapse to one space.

Models that are too large to broadcast stay in a table. In that case only the costs (in bits) of the
most frequent n-grams are broadcast, and the rest are joined to the texts. The result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log2,
    posexplode,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    unhex,
)

from claimsift.functions.draws import SEED, random_int
from claimsift.llm.arrays import mix64
from claimsift.llm.calibration import fit_sigmoid, sigmoid
from claimsift.llm.frames import (
    PIECE_BYTES,
    Columns,
    annotate,
    unique_column_name,
    map_batches,
    split_batches,
)
from claimsift.llm.text import Words
from claimsift.operators.skew import lookup
from claimsift.sources.scratch import materialize

UNDETERMINED = "und"

# An n-gram packs four 16-bit characters, the last in the low bits. Texts are left-padded with zeros.
ORDER = 4
_BITS = 16

# One fold is held out to calibrate the scores, so each model has two variants (``edition``):
# "trial" excludes the holdout set, and "final" is trained on all texts.
_CALIBRATION_FOLDS = 8
_LEVEL = ["lang", "edition", "length"]

# Looking up each chunk's distinct n-grams dominates the runtime, so use a larger chunk size.
_PIECE_BYTES = 4 * PIECE_BYTES


def character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character, and each text's offset into that array."""
    words = Words.folded(texts, np.strings.isalpha)
    offsets = words.starts[words.offsets]
    history = np.zeros((len(words.data), ORDER), "<u2")
    for lag in range(min(ORDER, len(history))):
        history[lag:, lag] = words.data[: len(history) - lag]
    for position in range(ORDER - 1):
        history[
            offsets[:-1][np.diff(offsets) > position] + position, position + 1 :
        ] = 0
    return history.view("<u8").ravel(), offsets


def _ngram_suffix(ngrams: np.ndarray, n_characters: int) -> np.ndarray:
    return ngrams & 2 ** (_BITS * n_characters) - 1


class _HashTable:
    """N-gram lookup table backed by parallel arrays of sorted hashes and their values."""

    def __init__(self, ngrams: np.ndarray, values: np.ndarray):
        order = np.argsort(mix64(ngrams))
        self.hashes = mix64(ngrams)[order]
        self.values = values[order]

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray | float:
        if not len(self.hashes):
            return default
        hashes = mix64(ngrams)
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharacterModel:
    """One language's model, built from each ``ngram``'s ``length`` and ``discounted`` probability.

    A context's remaining probability mass is its backoff weight for the next lower order.
    """

    def __init__(self, estimates: pa.Table):
        self.levels = {}
        for length in range(1, ORDER + 1):
            level = estimates.filter(pc.field("length") == length).sort_by("ngram")
            ngrams = level["ngram"].to_numpy().view(np.uint64)
            discounted = level["discounted"].to_numpy()
            contexts, context_ids = np.unique(ngrams >> _BITS, return_inverse=True)
            backoff = np.maximum(
                1 - np.bincount(context_ids, discounted), np.finfo(float).eps
            )
            self.levels[length] = _HashTable(ngrams, discounted), _HashTable(
                contexts, backoff
            )

    def probabilities(self, ngrams: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        if length == 0:
            return np.full(len(ngrams), 2.0**-_BITS)
        suffixes = pa.array(_ngram_suffix(ngrams, length - 1)).dictionary_encode()
        p_lower = self.probabilities(suffixes.dictionary.to_numpy(), length - 1)[
            suffixes.indices
        ]
        discounted, backoff = self.levels[length]
        return discounted.get(ngrams, 0.0) + backoff.get(ngrams >> _BITS, 1.0) * p_lower


@dataclass(frozen=True)
class StoredModels:
    """Table-backed models for the languages ``names``. Broadcasts at most ``max_values`` costs."""

    names: Sequence[str]
    estimates: DataFrame
    max_values: int

    def add_cross_entropies(
        self, docs: DataFrame, text_column: str, name: str
    ) -> DataFrame:
        """Add array column ``name`` with bits per character by language (NaN if no letters)."""
        key_column = unique_column_name(docs, "digest")
        n_languages = len(self.names)
        keyed = docs.withColumn(key_column, unhex(sha2(text_column, 256)))
        texts = keyed.select(key_column, text_column).toDF("digest", "text").dropna()
        partial_counts = map_batches(
            texts, _count_distinct_ngrams, "ngram long, n long"
        )
        costs = materialize(
            self._costs(partial_counts.groupBy("ngram").agg(F.sum("n").alias("n")))
        )
        common = _collect_most_frequent(costs, self.max_values // n_languages)
        cost_table = common["ngram"].to_numpy(), _as_matrix(common["bits"], n_languages)
        costs_bc = docs.sparkSession.sparkContext.broadcast(cost_table)
        schema = "digest binary, ngram long, n long, bits array<double>"
        partials = materialize(
            map_batches(
                texts,
                lambda batches: _score_common_ngrams(batches, *costs_bc.value),
                schema,
            )
        )

        rare = lookup(
            partials.filter("bits IS NULL").drop("bits"),
            costs.drop("n"),
            ["ngram"],
            "inner",
        )
        rare = rare.withColumn("bits", transform("bits", lambda bits: bits * col("n")))
        means = array(*(F.sum(col("bits")[i]) / F.sum("n") for i in range(n_languages)))
        by_text = (
            partials.filter("bits IS NOT NULL")
            .unionByName(rare)
            .groupBy("digest")
            .agg(means)
        )
        joined = lookup(keyed, by_text.toDF(key_column, name), [key_column]).drop(
            key_column
        )
        return joined.withColumn(name, coalesce(name, lit([np.nan] * n_languages)))

    def _costs(self, ngrams: DataFrame) -> DataFrame:
        """Add per-language ``bits`` by running the :class:`CharacterModel` recursion as joins."""
        languages = posexplode(lit(list(self.names))).alias("place", "lang")
        scored = materialize(ngrams).select("*", languages, lit(2.0**-_BITS).alias("p"))
        backoff = greatest(1 - F.sum("discounted"), lit(np.finfo(float).eps)).alias(
            "lent"
        )
        for length in range(1, ORDER + 1):
            level = self.estimates.filter(col("length") == length)
            level = level.select("lang", col("ngram").alias("ending"), "discounted")
            context = shiftrightunsigned("ending", _BITS).alias("context")
            contexts = level.groupBy("lang", context).agg(backoff)
            keyed = scored.withColumn("ending", _ngram_suffix_column(length)).select(
                "*", context
            )
            joined = lookup(keyed, level, ["lang", "ending"])
            joined = lookup(joined, contexts, ["lang", "context"])
            p = expr("coalesce(discounted, 0) + coalesce(lent, 1) * p")
            scored = materialize(joined.withColumn("p", p).select(scored.columns))
        ordered = sort_array(collect_list(struct("place", (-log2("p")).alias("bits"))))
        return scored.groupBy("ngram", "n").agg(ordered["bits"].alias("bits"))


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and the calibration that maps a cross-entropy to a probability.

    That probability is ``sigmoid(intercept + slope * log(bits / usual_bits[language]))``.

    If ``stored`` is set, it holds the full models and is used to score DataFrames. ``models`` then
    holds only the most frequent n-grams, for approximate scoring without Spark.
    """

    models: Mapping[str, CharacterModel]
    usual_bits: Mapping[str, float] = field(default_factory=dict)
    slope: float = 0.0
    intercept: float = 0.0
    stored: StoredModels | None = None

    def cross_entropies(self, texts: pa.Array) -> np.ndarray:
        """Return bits per character, indexed by (text, language). Texts with no letters get NaN."""
        ngrams, offsets = character_ngrams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        sizes = np.diff(offsets)
        nonempty = np.flatnonzero(sizes)
        entropies = np.full((len(texts), len(self.models)), np.nan)
        for column, model in enumerate(self.models.values()):
            bits = -np.log2(model.probabilities(distinct))
            totals = np.add.reduceat(bits.take(indices), offsets[nonempty])
            entropies[nonempty, column] = totals / sizes[nonempty]
        return entropies

    def predict(self, texts: pa.Array) -> Columns:
        return self.judge(self.cross_entropies(texts))

    def judge(self, entropies: np.ndarray) -> Columns:
        names = [UNDETERMINED, *self.models]
        entropies = np.insert(entropies, 0, np.inf, axis=1)
        best = np.nanargmin(entropies, axis=1)
        bits = np.nanmin(entropies, axis=1)
        baseline = np.array([self.usual_bits.get(name, np.nan) for name in names])[best]
        scores = sigmoid(
            self.intercept + self.slope * np.nan_to_num(np.log(bits / baseline))
        )
        return {
            "lang_pred": pa.array(names).take(best),
            "cross_entropy": pa.array(bits, mask=best == 0),
            "score": scores * (best > 0),
        }


def fit_language_models(
    docs: DataFrame,
    *,
    max_ngrams: int = 4_000_000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModels:
    """Fit models on all rows with a language label and at least one letter, including duplicates.

    At most ``max_ngrams`` estimates are broadcast. Larger models stay in a scratch table and are
    applied with joins, which is slower. No n-grams are pruned, so the limit does not affect results.
    """
    is_holdout = random_int(_CALIBRATION_FOLDS, SEED, "calibration", "text") == 1
    texts = docs.select(col(language_column).cast("string"), text_column).toDF(
        "lang", "text"
    )
    texts = texts.dropna().withColumn("set_aside", is_holdout)
    partial_counts = map_batches(
        texts, _count_ngrams, "lang string, ngram long, n long, n_rest long"
    )
    totals = F.sum("n").alias("final"), F.sum("n_rest").alias("trial")
    counts = materialize(partial_counts.groupBy("lang", "ngram").agg(*totals))
    by_variant = counts.unpivot(["lang", "ngram"], ["final", "trial"], "edition", "n")
    ngrams = _add_lower_order_ngrams(by_variant.filter("n > 0"))
    estimates = materialize(_estimate_probabilities(ngrams))
    trial, final = (
        _build_models(estimates, variant, max_ngrams) for variant in ("trial", "final")
    )
    calibrated = _calibrate(trial, texts.filter("set_aside"))
    return replace(calibrated, models=final.models, stored=final.stored)


def identify_languages(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.01,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``cross_entropy``, ``score`` and ``rejected`` columns.

    The score is the probability, assuming equal priors, that the text is in the predicted language
    rather than one without a model. Texts scoring below ``min_score`` are rejected; the default
    suits a corpus with 1% of texts in unknown languages. Models fitted on too few texts to
    calibrate, or on a single language, score 0.5.

    Null texts, texts with no letters, and all texts if ``models`` is empty, are labelled ``und``,
    scored 0 and rejected. Ties are broken by language name. Rows are scored independently and
    without truncation, using only the text column. Empty input returns an empty DataFrame.
    """
    models_bc = docs.sparkSession.sparkContext.broadcast(replace(models, stored=None))
    schema = "lang_pred string, cross_entropy double, score double"
    if models.stored:
        entropy_column = unique_column_name(docs, "entropies")
        n_languages = len(models.models)
        scored = models.stored.add_cross_entropies(docs, text_column, entropy_column)
        predicted = annotate(
            scored,
            [entropy_column],
            lambda bits: models_bc.value.judge(_as_matrix(bits, n_languages)),
            schema,
        ).drop(entropy_column)
    else:
        predicted = annotate(
            docs,
            [text_column],
            lambda texts: models_bc.value.predict(texts),
            schema,
            _PIECE_BYTES,
        )
    is_rejected = col("cross_entropy").isNull() | (col("score") < min_score)
    return predicted.withColumn("rejected", is_rejected)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        grouped = pa.table(batch).group_by(["lang", "set_aside"], use_threads=False)
        groups = grouped.aggregate([("text", "list")])
        for lang, is_holdout, texts in zip(
            groups["lang"], groups["set_aside"], groups["text_list"]
        ):
            for chunk in split_batches(
                [pa.record_batch({"text": texts.values})], "text", _PIECE_BYTES
            ):
                ngrams, _ = character_ngrams(chunk["text"])
                distinct, counts = pc.value_counts(ngrams.view(np.int64)).flatten()
                train_counts = pc.if_else(is_holdout, 0, counts)
                langs = pa.repeat(lang, len(counts))
                yield {
                    "lang": langs,
                    "ngram": distinct,
                    "n": counts,
                    "n_rest": train_counts,
                }


def _count_distinct_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in split_batches(batches, "text", _PIECE_BYTES):
        ngrams, _ = character_ngrams(chunk["text"])
        yield dict(
            zip(("ngram", "n"), pc.value_counts(ngrams.view(np.int64)).flatten())
        )


def _score_common_ngrams(
    batches: Iterator[pa.RecordBatch], common_ngrams: np.ndarray, costs: np.ndarray
) -> Iterator[Columns]:
    """Yield each text's total ``bits`` for common n-grams, plus an unscored row per rare n-gram."""
    for chunk in split_batches(batches, "text", _PIECE_BYTES):
        ngrams, offsets = character_ngrams(chunk["text"])
        row_ids = np.repeat(np.arange(len(chunk)), np.diff(offsets))
        ngrams = ngrams.view(np.int64)
        indices = pc.index_in(ngrams, pa.array(common_ngrams)).fill_null(-1).to_numpy()
        is_rare = indices < 0

        common_row_ids, indices = row_ids[~is_rare], indices[~is_rare]
        sizes = np.bincount(common_row_ids)
        nonempty = np.flatnonzero(sizes)
        bits = np.column_stack(
            [np.bincount(common_row_ids, cost[indices])[nonempty] for cost in costs.T]
        )
        yield {
            "digest": chunk["digest"].take(nonempty),
            "ngram": pa.nulls(len(nonempty)),
            "n": sizes[nonempty],
            "bits": pa.FixedSizeListArray.from_arrays(bits.ravel(), costs.shape[1]),
        }
        rare = pa.table({"owner": row_ids[is_rare], "ngram": ngrams[is_rare]})
        rare = rare.group_by(rare.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        for batch in rare.to_batches():
            rare_row_ids, ngram, n = batch.columns
            digests = chunk["digest"].take(rare_row_ids)
            yield {
                "digest": digests,
                "ngram": ngram,
                "n": n,
                "bits": pa.nulls(len(batch)),
            }


def _as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(-1, width)


def _ngram_suffix_column(length: int) -> Column:
    return col("ngram").bitwiseAND(2 ** (_BITS * length) - 1 if length < ORDER else -1)


def _add_lower_order_ngrams(counts: DataFrame) -> DataFrame:
    """Add lower-order n-grams, with continuation counts (distinct preceding characters) in ``n``."""
    levels = [counts.withColumn("length", lit(ORDER))]
    for length in range(ORDER - 1, 0, -1):
        suffix = _ngram_suffix_column(length).alias("ngram")
        lower_order = (
            levels[-1].groupBy("lang", "edition", suffix).agg(count("*").alias("n"))
        )
        levels.append(lower_order.withColumn("length", lit(length)))
    return reduce(DataFrame.unionByName, levels)


def _estimate_probabilities(ngrams: DataFrame) -> DataFrame:
    """Compute the ``discounted`` probability of each n-gram."""
    n1, n2 = (count_if(col("n") == n) for n in (1, 2))
    discounts = ngrams.groupBy(_LEVEL).agg(
        ((n1 + 1) / (n1 + 2 * n2 + 2)).alias("discount")
    )
    # Each window partition is bounded by the alphabet size.
    context_window = Window.partitionBy(*_LEVEL, shiftrightunsigned("ngram", _BITS))
    discounted = (col("n") - col("discount")) / F.sum("n").over(context_window)
    estimates = lookup(ngrams, discounts, _LEVEL).withColumn("discounted", discounted)
    return estimates.select(*_LEVEL, "ngram", "n", "discounted")


def _collect_most_frequent(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows with the highest count ``n`` to the driver."""
    # With 16 buckets per power of two, the collected histogram has at most 1,024 rows.
    bucket = floor(16 * log2("n"))
    n_selected, cutoff = 0, -1
    for bucket_id, size in sorted(df.groupBy(bucket).count().collect(), reverse=True):
        if n_selected + size > max_rows:
            cutoff = bucket_id
            break
        n_selected += size
    return df.filter(bucket > cutoff).drop("n").toArrow()


def _build_models(
    estimates: DataFrame, variant: str, max_ngrams: int
) -> LanguageModels:
    estimates = estimates.filter(col("edition") == variant).drop("edition")
    sizes = dict(sorted(estimates.groupBy("lang").count().collect()))
    collected = _collect_most_frequent(estimates, max_ngrams)
    models = {
        name: CharacterModel(collected.filter(pc.field("lang") == name))
        for name in sizes
    }
    if len(collected) == sum(sizes.values()):
        return LanguageModels(models)
    return LanguageModels(
        models, stored=StoredModels(list(sizes), estimates, max_ngrams)
    )


def _calibrate(trial: LanguageModels, holdout: DataFrame) -> LanguageModels:
    """Calibrate scores on holdout cross-entropies under the true language and the best other one.

    The latter simulates a text whose language has no model.
    """
    names = list(trial.models)
    if len(names) < 2:
        return trial
    models_bc = holdout.sparkSession.sparkContext.broadcast(replace(trial, stored=None))
    is_stored = trial.stored is not None
    if is_stored:
        holdout = trial.stored.add_cross_entropies(holdout, "text", "entropies").drop(
            "text"
        )

    def score_holdout(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in split_batches(
            batches, "entropies" if is_stored else "text", _PIECE_BYTES
        ):
            if is_stored:
                entropies = _as_matrix(chunk["entropies"], len(names))
            else:
                entropies = models_bc.value.cross_entropies(chunk["text"])
            entropies = np.nan_to_num(entropies, nan=np.inf)
            labels = (
                pc.index_in(chunk["lang"], pa.array(names)).fill_null(-1).to_numpy()
            )
            for is_positive in (True, False):
                mask = (labels[:, None] == np.arange(len(names))) == is_positive
                bits = np.where(mask, entropies, np.inf)
                best = {
                    "model": bits.argmin(axis=1),
                    "log_bits": np.log(bits.min(axis=1)),
                }
                yield best | {"is_own": np.full(len(chunk), is_positive)}

    scored = map_batches(
        holdout, score_holdout, "model int, log_bits double, is_own boolean"
    )
    finite = scored.filter(col("log_bits") < float("inf"))
    histogram = (
        finite.groupBy("model", F.round("log_bits", 2), "is_own").count().collect()
    )
    model_ids, log_bits, is_positive, weights = (
        np.array(sorted(histogram), float).reshape(-1, 4).T
    )
    positive_weights = weights * is_positive
    if not positive_weights.any():
        return trial
    # Smooth with one pseudo-observation at the global mean, as a language may have no holdout texts.
    model_ids = model_ids.astype(int)
    global_mean = np.average(log_bits, weights=positive_weights)
    sums = np.bincount(model_ids, positive_weights * log_bits, len(names)) + global_mean
    log_baseline = sums / (np.bincount(model_ids, positive_weights, len(names)) + 1)
    slope, intercept = fit_sigmoid(
        log_bits - log_baseline[model_ids], is_positive, weights
    )
    return LanguageModels(
        trial.models, dict(zip(names, np.exp(log_baseline))), slope, intercept
    )
