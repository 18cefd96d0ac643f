"""Queries that run each text operator with production settings on the tables in a data folder."""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from claimsift.llm import (
    decontamination,
    language,
    mixing,
    quality_model,
    quality_rules,
    simhash,
    substring_dedup,
    suffix_dedup,
    token_files,
    url_filter,
)
from claimsift.llm.arrays import sizes_to_offsets
from claimsift.llm.frames import Columns, annotate
from claimsift.llm.url_filter import ALLOW, BLOCK, UrlRule
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.tables import Table

DOCUMENTS = Table(
    "documents", "doc_id long, text string, lang string, source string, n_chars long"
)
LABELS = Table("labels", "doc_id long, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id long, text string")
PAGES = Table("pages", "page_id long, url string, html string")

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus (at most two copies)."""
    docs = DOCUMENTS.read(spark, data_dir)
    mix_plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    evaluated = quality_rules.apply_quality_rules(DOCUMENTS.read(spark, data_dir))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out 20% of the labels."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _is_held_out(modulus=5, remainder=0)
    model = quality_model.fit_quality_model(
        docs, LABELS.read(spark, data_dir).filter(~held_out)
    )
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document."""
    return write_and_verify_tokens(
        DOCUMENTS.read(spark, data_dir), OutputFolder.temporary(spark)
    )


def write_and_verify_tokens(
    docs: DataFrame, output: OutputFolder, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the ``tokens`` folder and return each document's position, length and checksum.

    The checksum is the CRC-32 of the token ids encoded as little-endian 32-bit integers.
    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    folder = output.stage(
        "tokens",
        lambda staging: token_files.write_tokens(
            docs, staging.path, tokenizer_path, END_ID
        ),
    )
    stored_tokens = token_files.read_tokens(docs.sparkSession, folder.path)
    return annotate(stored_tokens, ["ids"], _checksums, "ids_crc32 long").drop("ids")


def _checksums(id_lists: pa.ListArray) -> Columns:
    ids = id_lists.flatten().to_numpy().astype("<u4")
    boundaries = sizes_to_offsets(id_lists.value_lengths().to_numpy())[1:-1]
    return {
        "ids_crc32": [
            zlib.crc32(doc_tokens) for doc_tokens in np.split(ids, boundaries)
        ]
    }


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return per-document counts and an output hash."""
    cleaned = suffix_dedup.remove_repeated_bytes(DOCUMENTS.read(spark, data_dir))
    n_spans = size("removed_spans").cast("long").alias("n_spans")
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _is_held_out(modulus=4, remainder=2)
    models = language.fit_language_models(docs.filter(~held_out))
    predictions = language.identify_languages(docs, models).withColumn(
        "held_out", held_out
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match."""
    contamination = decontamination.find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    closest = array_min(
        transform("matches", lambda match: struct(match["distance"], match["item_id"]))
    ).cast("struct<distance: int, item_id: long>")
    return contamination.select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        closest["item_id"].alias("closest_item"),
        closest["distance"].alias("edit_distance"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are linked if their fingerprints are within a Hamming distance of two.
    """
    clustered = simhash.find_near_duplicates(DOCUMENTS.read(spark, data_dir))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return clustered.select("doc_id", fingerprint, "component_id")


def url_verdicts(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Evaluate each page's URL against ``URL_RULES`` and the blocklist table ``listed``."""
    evaluated = url_filter.filter_urls(
        pages.select("page_id", "url"), URL_RULES, url_filter.build_blocklist(listed)
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict", "listed")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word sequences and return per-document counts and an output hash."""
    cleaned = substring_dedup.remove_repeated_words(DOCUMENTS.read(spark, data_dir))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def _is_held_out(modulus: int, remainder: int) -> Column:
    return crc32(col("doc_id").cast("string")) % modulus == remainder
