"""Test the predefined text queries end to end on a full dataset."""

import os
import zlib
from hashlib import sha256
from itertools import compress

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimsift.llm import queries, queries_sql
from tests.helpers import assert_same_rows, collect_by_key, pairwise_roc_auc, run_sql
from tests.llm import brute_force


@pytest.fixture(scope="module")
def texts(spark, small_data):
    return dict(
        sorted(
            collect_by_key(
                queries.DOCUMENTS.read(spark, small_data), "doc_id", "text"
            ).items()
        )
    )


def test_each_source_is_within_one_document_of_target(spark, small_data):
    docs = queries.DOCUMENTS.read(spark, small_data)
    mix_pdf = queries.source_mix(spark, small_data).join(docs, "doc_id").toPandas()
    sources = mix_pdf.groupby("source")
    assert len(mix_pdf) == docs.count() and (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    assert sources.target.first().sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (
        (sources.taken.sum() - sources.target.first()).abs() < sources["size"].max()
    ).all()


def test_quality_rule_counts_match_brute_force(spark, small_data, texts):
    counts = {doc_id: brute_force.text_counts(text) for doc_id, text in texts.items()}
    actual = collect_by_key(
        queries.rule_verdicts(spark, small_data), "doc_id", *brute_force.text_counts("")
    )
    assert actual == {
        doc_id: tuple(doc_counts.values()) for doc_id, doc_counts in counts.items()
    }


def test_predicts_held_out_quality_labels(spark, medium_data):
    scores_df = queries.quality_scores(spark, medium_data).where("held_out")
    result_pdf = scores_df.join(
        queries.LABELS.read(spark, medium_data), "doc_id"
    ).toPandas()
    assert all(
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result_pdf.doc_id
    )
    assert pairwise_roc_auc(result_pdf.quality, result_pdf.score) > 0.9
    assert np.mean(result_pdf.predicted == result_pdf.quality) > 0.9


def test_predicts_held_out_languages(spark, small_data):
    predictions_df = queries.predicted_languages(spark, small_data).where("held_out")
    result_pdf = predictions_df.join(
        queries.DOCUMENTS.read(spark, small_data), "doc_id"
    ).toPandas()
    assert all(
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result_pdf.doc_id
    )
    assert np.mean(result_pdf.lang_pred == result_pdf.lang) > 0.9


def test_token_files_match_tokenizer_output(spark, small_data, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_NAME}"
    )
    expected, start = {}, 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected[doc_id], start = (start, len(ids), zlib.crc32(ids)), start + len(ids)
    result_df = queries.token_output(spark, small_data)
    assert (
        collect_by_key(result_df, "doc_id", "start", "n_tokens", "ids_crc32")
        == expected
    )


def test_repeated_bytes_match_brute_force(spark, small_data, texts):
    encoded = [text.encode() for text in texts.values()]
    expected = {}
    for doc_id, text, is_repeated in zip(
        texts, encoded, brute_force.find_repeated_positions(encoded, 400)
    ):
        digest = sha256(bytes(compress(text, np.logical_not(is_repeated)))).hexdigest()
        expected[doc_id] = (
            len(text),
            sum(is_repeated),
            len(brute_force.flags_to_spans(is_repeated)),
            digest,
        )
    result_df = queries.repeated_bytes(spark, small_data)
    assert collect_by_key(result_df, *result_df.columns) == expected


def test_repeated_words_match_reference_sql(spark, small_data):
    expected = run_sql(queries_sql.REPEATED_WORDS, small_data, [queries.DOCUMENTS])
    assert_same_rows(queries.repeated_words(spark, small_data), expected)


def test_flags_documents_containing_benchmark_items(spark, small_data, texts):
    items = collect_by_key(
        queries.BENCHMARK.read(spark, small_data), "item_id", "text"
    ).values()
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = collect_by_key(
        queries.contaminated_documents(spark, small_data), "doc_id", "contaminated"
    )
    assert actual.keys() == texts.keys() and all(
        actual[doc_id] for doc_id in exact_match_ids
    )
    assert 0 < len(exact_match_ids) <= sum(actual.values()) < len(texts) / 10


def test_near_duplicates_match_brute_force(spark, small_data, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.fingerprint_components(fingerprints, 2)
    actual = collect_by_key(
        queries.near_duplicates(spark, small_data),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == {
        doc_id: (f"{fingerprints[doc_id]:016x}", components[doc_id]) for doc_id in texts
    }
