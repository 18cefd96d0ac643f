"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from claimsift.llm.queries import BENCHMARK, DOCUMENTS
from claimsift.llm.token_files import read_tokens
from tests.helpers import Stop, make_df, stop
from tests.llm.brute_force import split_words
from tests.llm.corpora import generate_text, with_conflicting_columns

BENCHMARK_ITEM = generate_text(30, seed=-1000)
LONG_TEXT = generate_text(100_000, seed=-1001)
CLEAN_DOCS = [
    (i, generate_text(60 + i, i, lang), lang, f"source {i % 3}", None)
    for i, lang in enumerate(["ka", "st"] * 60)
]
EDGE_CASE_DOCS = [
    (200, LONG_TEXT, None, None, 1),
    (None, generate_text(80, seed=-1002), "ka", "source 0", 1),
]
NO_LANGUAGE_DOCS = [
    (300, None, "ka", None, 0),
    (301, "", None, "x", 0),
    (302, "1 2", "st", "x", 3),
]
UNKNOWN_LANGUAGE_DOCS = [(303, generate_text(80, 1, "xy"), None, "source 1", 1)]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (400, CLEAN_DOCS[1][1].upper(), "st", "x", 1),
    (401, f"{LONG_TEXT} kalo", "ka", "x", 1),
]
CONTAMINATED_DOCS = [
    (
        500,
        f"{generate_text(50, seed=-1003)} {BENCHMARK_ITEM.replace(' ', ' mi ', 2)}",
        "ka",
        "x",
        1,
    )
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = (
        CLEAN_DOCS
        + EDGE_CASE_DOCS
        + NO_LANGUAGE_DOCS
        + UNKNOWN_LANGUAGE_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
    )
    make_df(spark, rows, DOCUMENTS.schema).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, [(0, BENCHMARK_ITEM)], BENCHMARK.schema).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture
def apply(spark, data_dir):
    def run_stage(stage, rows):
        docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS.schema))
        return Counter(map(tuple, stage(spark, docs, data_dir).collect()))

    return run_stage


def test_language_filter_drops_only_texts_without_known_language(apply):
    expected = CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    rows = expected + NO_LANGUAGE_DOCS + UNKNOWN_LANGUAGE_DOCS
    assert apply(corpus_pipeline.keep_known_languages, rows) == Counter(expected)


def test_deduplication_keeps_one_document_per_cluster(apply):
    expected = CLEAN_DOCS + EDGE_CASE_DOCS + NO_LANGUAGE_DOCS[:1]
    rows = expected + DUPLICATE_DOCS + NO_LANGUAGE_DOCS[1:2]
    assert apply(corpus_pipeline.keep_one_of_near_copies, rows) == Counter(expected)


def test_decontamination_drops_only_contaminated_documents(apply):
    expected = CLEAN_DOCS + EDGE_CASE_DOCS + NO_LANGUAGE_DOCS + DUPLICATE_DOCS
    assert apply(
        corpus_pipeline.drop_benchmark_leaks, expected + CONTAMINATED_DOCS * 2
    ) == Counter(expected)


def test_mixing_upsamples_whole_rows_to_target_word_count(apply):
    rows = CLEAN_DOCS + EDGE_CASE_DOCS[1:] + NO_LANGUAGE_DOCS[:2] + DUPLICATE_DOCS[:1]
    mixed = apply(corpus_pipeline.mix_sources, rows)
    assert mixed <= Counter(2 * [row for row in rows if row[1]])
    n_words_in, n_words_out = (
        sum(len(split_words(row[1])) for row in corpus)
        for corpus in (rows, mixed.elements())
    )
    assert n_words_out == pytest.approx(1.5 * n_words_in, rel=0.02)


def test_writes_tokens_for_every_row(apply):
    rows = EDGE_CASE_DOCS + NO_LANGUAGE_DOCS + DUPLICATE_DOCS[:1] * 2
    written = apply(corpus_pipeline.write_token_files, rows)
    assert Counter(row[0] for row in written) == Counter(row[0] for row in rows)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_yields_empty_output(apply, stage):
    assert not apply(stage, [])


def test_resumed_run_writes_only_documents_passing_all_stages(
    spark, data_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(corpus_pipeline.queries, "annotate", stop)
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline.language, "fit_language_models", stop)
    rows = (
        corpus_pipeline.run(spark, data_dir, str(tmp_path)).orderBy("start").collect()
    )
    assert {row.doc_id for row in rows} == {
        row[0] for row in CLEAN_DOCS + EDGE_CASE_DOCS
    }
    assert max(Counter(row.doc_id for row in rows).values()) == 2
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
    assert read_tokens(spark, str(tmp_path / "tokens")).count() == len(rows)
