"""Test language identification on synthetic languages."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimsift.llm.language import (
    character_ngrams,
    fit_language_models,
    identify_languages,
)
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    make_edge_case_documents,
    collect_and_check_passthrough,
    with_conflicting_columns,
)

SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (lang, generate_text(20 + i, i, lang))
        for lang in ("ka", "st")
        for i in range(150)
    ]
    unusable_rows = [(None, generate_text(900, 1, "xy")), ("xy", None), ("xy", "12 34")]
    return with_conflicting_columns(make_df(spark, rows + unusable_rows, SCHEMA))


@pytest.fixture(scope="module")
def models(training):
    return fit_language_models(training)


def kneser_ney(counts, ngram):
    """Compute the interpolated Kneser-Ney probability of a string by the textbook recursion."""
    if not ngram:
        return 2.0**-16
    n1, n2 = (sum(count == n for count in counts.values()) for n in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    lower_order_prob = kneser_ney(Counter(gram[1:] for gram in counts), ngram[1:])
    context_counts = [
        count for gram, count in counts.items() if gram[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_model_matches_interpolated_kneser_ney(spark):
    def extract_ngrams(text):
        return [f"\0\0\0{text} "[start : start + 4] for start in range(len(text) + 1)]

    train_text = generate_text(60, seed=1)
    test_text = generate_text(8, seed=2, language="st")
    model = fit_language_models(make_df(spark, [("ka", train_text)], SCHEMA)).models[
        "ka"
    ]
    test_ngrams, _ = character_ngrams(pa.array([test_text]))
    expected = [
        kneser_ney(Counter(extract_ngrams(train_text)), ngram)
        for ngram in extract_ngrams(test_text)
    ]
    assert model.probabilities(test_ngrams) == pytest.approx(expected)
    for ngram in test_ngrams[:5]:
        all_continuations = ngram >> 16 << 16 | np.arange(2**16, dtype=np.uint64)
        assert model.probabilities(all_continuations).sum() == pytest.approx(1)


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, models):
    rows = [
        (lang, generate_text(25, seed, lang))
        for lang in SYLLABLES
        for seed in range(500, 530)
    ]
    result_pdf = identify_languages(make_df(spark, rows, SCHEMA), models).toPandas()
    known = result_pdf[result_pdf.lang != "xy"]
    unknown = result_pdf[result_pdf.lang == "xy"]
    assert (known.lang_pred == known.lang).all() and known.score.min() > 0.5
    assert unknown.rejected.all() and set(unknown.lang_pred) <= {"ka", "st"}


def test_scores_edge_case_rows_in_full_and_rejects_texts_without_letters(spark, models):
    mixed_text = f"{generate_text(500, 1, 'st')} {generate_text(400_000, 2)}"
    docs = make_edge_case_documents(
        spark, [*EDGE_CASE_TEXTS, mixed_text, "kalo mi", "KALO, 7 Mi!"]
    )
    rows = collect_and_check_passthrough(
        identify_languages(docs, models), "score", "rejected"
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= 1 and (row.lang_pred != "und") == has_letter
        assert has_letter or (row.score, row.rejected) == (0, True)
    assert (rows[-3].lang_pred, rows[-3].rejected) == ("ka", False)
    assert rows[-2].cross_entropy == rows[-1].cross_entropy


def test_size_limited_models_still_distinguish_languages(training):
    small_models = fit_language_models(training, max_ngrams=400)
    tables = [
        table
        for model in small_models.models.values()
        for table, _ in model.levels.values()
    ]
    assert 200 < sum(len(table.hashes) for table in tables) <= 400
    result_df = identify_languages(training.where("lang != 'xy'"), small_models)
    assert result_df.where("lang_pred != lang").isEmpty()


def test_results_are_independent_of_ngram_broadcast_limit(spark, training, models):
    texts = [
        generate_text(25, seed, lang) for lang in SYLLABLES for seed in range(500, 510)
    ]
    docs = documents(spark, [*EDGE_CASE_TEXTS, *texts, texts[0]])
    joined_df = identify_languages(docs, fit_language_models(training, max_ngrams=60))
    assert_same_rows(joined_df, identify_languages(docs, models))


def test_breaks_ties_by_language_name(spark):
    tied_df = make_df(spark, [("b", "same text"), ("a", "same text")], SCHEMA)
    result_df = identify_languages(tied_df, fit_language_models(tied_df))
    assert set(result_df.select("lang_pred", "score", "rejected").collect()) == {
        ("a", 0.5, False)
    }


def test_empty_training_set_yields_undetermined_language(spark):
    empty_df = make_df(spark, [], SCHEMA)
    empty_models = fit_language_models(empty_df)
    assert identify_languages(empty_df, empty_models).collect() == []
    row = identify_languages(documents(spark, ["text"]), empty_models).first()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
