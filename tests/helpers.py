"""Test data builders and table comparison helpers."""

import csv
import io
import math
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from claimsift.operators.skew import HEAVY_KEY_SETTING
from claimsift.schema import CLAIM_COLUMNS, CLAIM_SCHEMA, FEED_SCHEMA
from claimsift.sources import tables
from claimsift.sources.scratch import INLINE_ROWS_SETTING, create_local_df

TABLES = (tables.CLAIMS, tables.CSV_LINES, tables.FEED, tables.AUDITS, tables.SCORES)

# Force the large-scale code paths on small data: multiple partitions, skewed key handling, and no
# inlining or automatic broadcasting of small tables.
LARGE_SCALE_SETTINGS = {
    HEAVY_KEY_SETTING: "4",
    INLINE_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

# A synthetic claim that triggers no rules.
DEFAULT_CLAIM = {
    "provider_id": "north",
    "patient_id": "A",
    "date_of_service": date(2024, 1, 1),
    "procedure_code": "P0",
    "billed_amount": 100.0,
    "allowed_amount": 80.0,
    "paid_amount": 70.0,
    "reason_code": None,
    "claim_status": "Settled",
    "outcome": "Paid",
    "follow_up_required": "No",
    "ar_status": "Closed",
    "plan_type": "Basic",
    "diagnosis_code": "D1",
    "units": 1,
    "patient_age": 40,
}


class Stop(Exception):
    """Simulated failure that interrupts a running job."""


def stop(*args, **kwargs):
    raise Stop


def claim(claim_id, **values):
    return {"claim_id": claim_id, **DEFAULT_CLAIM, **values}


def make_message(message_id, day, claim_id, **values):
    metadata = {"message_id": message_id, "received_at": datetime(2026, 1, day)}
    return {**metadata, **claim(claim_id, **values)}


def to_csv_text(claims, columns=CLAIM_COLUMNS):
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(column.header for column in columns)
    writer.writerows([row[column.name] for column in columns] for row in claims)
    return buffer.getvalue()


def write_csv_files(lines_pdf, output_dir):
    """Reconstruct the original CSV files from a pandas DataFrame of their lines."""
    output_dir.mkdir(exist_ok=True)
    for name, group in lines_pdf.sort_values("line_no").groupby("file_name"):
        (output_dir / name).write_text(
            "".join(f"{text}\n" for text in group.line_text), "utf-8"
        )


def make_df(spark, rows, schema):
    """Create a multi-partition DataFrame from tuples or dicts."""
    names = [field.split()[0] for field in schema.split(",")]
    tuples = [
        [row[name] for name in names] if isinstance(row, dict) else row for row in rows
    ]
    return create_local_df(spark, tuples, schema).repartition(3)


def make_claims_df(spark, rows):
    return make_df(spark, rows, CLAIM_SCHEMA)


def make_feed_df(spark, rows):
    return make_df(spark, rows, FEED_SCHEMA)


def collect_by_key(df, key, *columns):
    """Collect a dict of key to column value (a tuple for several columns). Keys must be unique."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


@contextmanager
def session_settings(spark, settings):
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql, data_dir, views=TABLES):
    with duckdb.connect() as conn:
        for table in views:
            path = Path(data_dir) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(sql))


def assert_same_rows(actual, expected):
    """Assert two DataFrames or Arrow tables match within float tolerance, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def pairwise_roc_auc(labels, scores):
    positives, negatives = (
        np.asarray(scores)[np.asarray(labels) == label] for label in (1, 0)
    )
    u_stat = sum(
        np.sum(score > negatives) + np.sum(score == negatives) / 2
        for score in positives
    )
    return u_stat / (len(positives) * len(negatives))


def pairwise_distances(points, n_categorical=0):
    """Return pairwise Euclidean distances, one-hot encoding the trailing categorical columns."""
    n_numeric = points.shape[1] - n_categorical
    one_hot = [
        levels[:, None] == np.setdiff1d(levels, [0])
        for levels in points[:, n_numeric:].T
    ]
    encoded = np.hstack([points[:, :n_numeric], *one_hot])
    return np.array([np.linalg.norm(encoded - point, axis=1) for point in encoded])


def _sorted_rows(table):
    def sort_key(row):
        exact = [repr(value) for value in row if not isinstance(value, float)]
        rounded = [round(value, 5) for value in row if isinstance(value, float)]
        return exact, rounded

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
