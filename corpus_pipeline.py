"""Corpus pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last return the ``documents`` schema and drop any extra columns. Every stage returns an empty
DataFrame for empty input, and no stage truncates text.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimsift.llm import decontamination, language, mixing, queries, simhash
from claimsift.session import build_session
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.scratch import releasing_shuffles, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the labeled rows and drop documents that match none of them.

    Null texts and texts with no letters are dropped, as is every row if none has a language label.
    Rows with a null ``lang`` and duplicate rows are classified by their text like any other row.
    """
    classified_df = language.identify_languages(
        docs, language.fit_language_models(docs)
    )
    return _select_document_columns(classified_df.filter("NOT rejected"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest ID in each SimHash cluster.

    Rows are linked when their Hamming distance is at most 2. Exact duplicates share a cluster, as
    do all null and empty texts. Null IDs sort last.
    """
    clustered_df = simhash.find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return _select_document_columns(clustered_df.filter("is_representative"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    flagged_df = decontamination.find_contamination(
        docs, queries.BENCHMARK.read(spark, sf_dir)
    )
    return _select_document_columns(flagged_df.filter("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep the original ID.

    A null source is treated as a separate source, texts with no words are dropped, and duplicate
    rows are sampled individually.
    """
    plan_df = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )
    return _select_document_columns(mixing.repeat_documents(plan_df))


def write_token_files(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    output: OutputFolder | None = None,
) -> DataFrame:
    """Write tokens for every row, including duplicates, and return their locations and checksums.

    A null or empty text produces only the end-of-document token. Null IDs sort last.
    """
    return queries.write_and_verify_tokens(
        docs, output or OutputFolder.temporary(spark)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result as Parquet for the next stage.

    Stage outputs and the ``tokens`` directory are written to ``output_path``, and a restarted run
    resumes after the last completed stage. Without a path, outputs go to a temporary directory
    that lasts for the lifetime of the application.
    """
    output = (
        OutputFolder(spark, output_path)
        if output_path
        else OutputFolder.temporary(spark)
    )
    inputs = (
        table.locate(spark, sf_dir) for table in (queries.DOCUMENTS, queries.BENCHMARK)
    )
    output.pin(input_bytes={table.path: table.n_bytes() for table in inputs})
    stages = dict(STAGES, token_output=partial(write_token_files, output=output))
    docs = queries.DOCUMENTS.read(spark, sf_dir)
    for name, stage in stages.items():
        with scratch_scope(), releasing_shuffles(spark):
            docs = output.table(name, partial(stage, spark, docs, sf_dir))
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(StructType.fromDDL(queries.DOCUMENTS.schema).names)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean, mix and tokenize a corpus.")
    parser.add_argument("data", help="folder of the tables documents and benchmark")
    parser.add_argument(
        "output", help="output folder; name it again to resume after a stop"
    )
    arguments = parser.parse_args()
    written = run(build_session(), arguments.data, arguments.output)
    written.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()
