"""Test that streaming jobs match their batch results despite out-of-order data and restarts."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimsift.functions.features import amount_ratios
from claimsift.queries import streams_sql
from claimsift.sources.deliveries import stream_deliveries
from claimsift.sources.tables import AUDITS, CLAIMS, CSV_LINES, FEED, SCORES
from claimsift.streaming import history, loading, monitoring, rules
from tests.helpers import (
    Stop,
    assert_same_rows,
    run_sql,
    session_settings,
    write_csv_files,
)

N_PARTS = 3


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def run_with_restarts(write_part, make_job, make_source):
    """Restart the job for each input part, injecting one failure between write and checkpoint."""
    for part in range(N_PARTS):
        write_part(part)
        job = make_job()
        if part != 1:
            job.catch_up(make_source())
            continue

        def apply_then_fail(batch_df, batch_id, apply=job.apply):
            apply(batch_df, batch_id)
            raise Stop

        job.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="Stop"):
            job.catch_up(make_source())
    return job


@pytest.fixture
def stream_in_parts(spark, awkward_data, tmp_path):
    def run(make_job, *tables):
        def write_part(part):
            for table in tables:
                arrow_table = pq.read_table(f"{awkward_data}/{table.name}.parquet")
                table_dir = tmp_path / f"{table.name}.parquet"
                table_dir.mkdir(exist_ok=True)
                row_indices = list(range(part, len(arrow_table), N_PARTS))
                pq.write_table(
                    arrow_table.take(row_indices), table_dir / f"{part}.parquet"
                )
                # Backdate each file's modification time to a year before the previous file's.
                mtime = datetime(2024 - part, 1, 1).timestamp()
                os.utime(table_dir / f"{part}.parquet", (mtime, mtime))

        return run_with_restarts(
            write_part, make_job, lambda: tables[0].stream(spark, str(tmp_path))
        )

    return run


@pytest.mark.parametrize(
    "job_class, table, sql",
    [
        (loading.CurrentClaims, FEED, streams_sql.STREAM_UPSERT_CLAIMS),
        (history.ProviderVolumes, CLAIMS, streams_sql.STREAM_PROVIDER_CLAIMS),
        (history.PatientHistory, CLAIMS, streams_sql.STREAM_PATIENT_HISTORY),
        (monitoring.ReviewQueue, SCORES, streams_sql.STREAM_REVIEW_QUEUE),
    ],
    ids=["current claims", "provider volumes", "patient history", "review queue"],
)
def test_single_stream_jobs_match_batch_results(
    stream_in_parts, awkward_data, output, job_class, table, sql
):
    job = stream_in_parts(lambda: job_class(output), table)
    assert job.table.versions() == [0, 1, 2]
    assert_same_rows(job.result(), run_sql(sql, awkward_data))


@pytest.mark.parametrize(
    "job_class, sql",
    [
        (rules.RuleAlerts, streams_sql.STREAM_RULE_ALERTS),
        (rules.SuspiciousProviders, streams_sql.STREAM_SUSPICIOUS_PROVIDERS),
        (history.BilledDeviations, streams_sql.STREAM_BILLED_DEVIATION),
    ],
    ids=["rule alerts", "suspicious providers", "billed deviations"],
)
def test_stream_static_jobs_match_batch_results(
    spark, stream_in_parts, awkward_data, output, job_class, sql
):
    job = stream_in_parts(
        lambda: job_class(output, CLAIMS.read(spark, awkward_data)), FEED
    )
    assert_same_rows(job.result(), run_sql(sql, awkward_data))


def test_scores_and_verdicts_join_regardless_of_arrival_order(
    spark, stream_in_parts, awkward_data, output, tmp_path
):
    def make_job():
        return monitoring.MonthlyConfusion(output, AUDITS.stream(spark, str(tmp_path)))

    job = stream_in_parts(make_job, SCORES, AUDITS)
    assert_same_rows(
        job.result(), run_sql(streams_sql.STREAM_CONFUSION_COUNTS, awkward_data)
    )


def test_csv_files_are_ingested_incrementally(spark, awkward_data, output, tmp_path):
    lines = CSV_LINES.read(spark, awkward_data).toPandas()
    file_names = sorted(set(lines.file_name))
    landing_dir = tmp_path / "landing"

    job = run_with_restarts(
        lambda part: write_csv_files(
            lines[lines.file_name.isin(file_names[part::N_PARTS])], landing_dir
        ),
        lambda: loading.CsvIngest(output),
        lambda: stream_deliveries(spark, str(landing_dir)),
    )
    expected = run_sql(streams_sql.STREAM_INGEST_CSV, awkward_data)
    assert_same_rows(job.result(), expected)
    ingested = job.lines()
    for df, count_col in (
        (ingested.claims(), "n_accepted"),
        (ingested.quarantine(), "n_rejected"),
    ):
        assert df.select("line_id").distinct().count() == sum(
            expected[count_col].to_pylist()
        )
