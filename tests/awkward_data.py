"""Generate a small, fully synthetic dataset of edge cases.

It covers skewed provider and patient keys, a heavily duplicated claim, nulls in every nullable
column, ties, zero divisors, confusable strings and deliberately malformed CSV lines.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsift.schema import CLAIM_COLUMNS, ClaimColumn
from claimsift.sources import tables

_CODES = [f"{number:03}" for number in range(26)] + ["007 ", "9", "10", "x", "X", ""]
_PLANS = ["Basic", "basic", "Élan", "Élan", "Ａ", "\U0001f600", "", "a|b"]
_REASONS = [
    "Duplicate claim",
    "duplicate claim",
    "Incorrect billing",
    "Incorrect billing code",
    "Authorization not",
    "Patient eligibility",
    "Pre-existing cond",
    'Marked "review", twice',
    "NA",
    "",
    *[None] * 20,
]
_UNKNOWN_COLUMN = ClaimColumn("Note, internal", "note", "string")
_INVALID_FIELD_VALUES = {
    "claim_id": ["", "NULL"],
    "date_of_service": [
        "2023-02-29",
        "13/1/2024",
        "1/2/24",
        "2024-1-5",
        " 2024-01-05",
        "N/A",
    ],
    "billed_amount": [
        "1,200.00",
        "$5",
        "1e3",
        ".5",
        "5.",
        "+5",
        " 5",
        "٥",
        "NaN",
        "007",
    ],
    "units": ["1.0", "1234567890", "-999999999", "None"],
}


def write_edge_case_data(output_dir):
    rng = random.Random(7)
    claims = [_generate_claim(rng, f"C{i}") for i in range(400)]
    claims += rng.sample(claims, 15)
    claims += [
        {**_generate_claim(rng, "A-copied"), "patient_id": "p1", "provider_id": "v1"}
    ] * 120
    audits = [
        {
            **_generate_claim(rng, f"V{i}"),
            "verdict": rng.choice([0, 0, 0, 0, 1, 1, None]),
        }
        for i in range(300)
    ]
    records_by_table = {
        tables.CLAIMS: claims,
        tables.AUDITS: audits,
        tables.FEED: _generate_feed(rng),
        tables.SCORES: _generate_scores(rng, audits),
        tables.CSV_LINES: _generate_csv_lines(rng),
    }
    for table, records in records_by_table.items():
        rng.shuffle(records)
        schema = to_arrow_schema(StructType.fromDDL(table.schema))
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table.name}.parquet"
        )


def _generate_claim(rng, claim_id):
    code = rng.choice(_CODES)
    billed = 900.1 if code in _CODES[:5] else round(rng.uniform(-20, 400), 2)
    nullable_fields = {
        "provider_id": rng.choice(["lab"] * 12 + [f"v{i}" for i in range(24)]),
        "patient_id": rng.choice(["0"] * 30 + [f"p{i}" for i in range(90)]),
        "procedure_code": code,
        "billed_amount": billed,
        "allowed_amount": rng.choice(
            [0.0, -1e-6, billed / 2, *[round(billed * 0.8, 2)] * 17]
        ),
        "paid_amount": rng.choice([0.0, -1e-6, *[round(billed * 0.6, 2)] * 18]),
        "reason_code": rng.choice(_REASONS),
        "claim_status": "Settled",
        "outcome": rng.choice(["Paid", "Denied", "denied"]),
        "follow_up_required": "No",
        "ar_status": "Open",
        "plan_type": rng.choice(_PLANS),
        "diagnosis_code": "only",
        "units": 3,
        "patient_age": rng.randrange(90),
    }
    return {
        "claim_id": claim_id,
        "date_of_service": date(2023, 1, 1)
        + timedelta(5 * rng.choice([*range(40), 73, 74, 99])),
        **{
            name: None if rng.random() < 0.06 else value
            for name, value in nullable_fields.items()
        },
    }


def _generate_feed(rng):
    claim_ids = [f"C{i}" for i in range(60)] + [f"N{i}" for i in range(90)]
    messages = []
    for message_id in rng.sample(range(1000), 260):
        received_at = datetime(2026, 1, 31, 23, 59) + timedelta(
            minutes=rng.randrange(3)
        )
        message = {
            **_generate_claim(rng, rng.choice(claim_ids)),
            "message_id": message_id,
            "received_at": received_at,
        }
        if message_id % 5 == 0:
            message.update(provider_id="v2", procedure_code="000", billed_amount=900.1)
        if message_id % 7 == 0:
            message.update(plan_type="Brand new", units=5)
        messages.append(message)
    return messages + rng.sample(messages, 20) + messages[:1] * 60


def _generate_scores(rng, audits):
    scores = []
    for audit in [*audits[20:], {"claim_id": "unaudited", "verdict": 1}]:
        score = min(1.0, rng.random() * 0.8 + 0.3 * (audit["verdict"] or 0))
        score = rng.choice(
            [score, score, round(score, 1), 0.6 + score / 1e6, 0.57, 0.5, None]
        )
        scored_at = datetime(2024, rng.choice([1, 2, 3, 5, 12]), rng.randint(1, 28))
        scores.append(
            {"claim_id": audit["claim_id"], "score": score, "scored_at": scored_at}
        )
    return scores + rng.sample(scores, 30)


def _generate_csv_lines(rng):
    layouts = {
        "plain.csv": (CLAIM_COLUMNS, csv.QUOTE_MINIMAL, 120),
        "quoted and reversed.csv": (CLAIM_COLUMNS[::-1], csv.QUOTE_ALL, 60),
        "required_only.csv": (CLAIM_COLUMNS[:13], csv.QUOTE_MINIMAL, 20),
        "no_date.csv": (CLAIM_COLUMNS[:3] + CLAIM_COLUMNS[4:], csv.QUOTE_MINIMAL, 5),
        "header_only.csv": ((*CLAIM_COLUMNS, _UNKNOWN_COLUMN), csv.QUOTE_MINIMAL, 0),
    }
    lines = []
    for file_name, (columns, quoting, n_lines) in layouts.items():
        buffer = io.StringIO()
        writer = csv.writer(buffer, quoting=quoting)
        writer.writerow(column.header for column in columns)
        for i in range(n_lines):
            record = _generate_claim(rng, f"L{i}")
            day = record["date_of_service"]
            date_strings = [
                day.isoformat(),
                f"{day:%m/%d/%Y}",
                f"{day.month}/{day.day}/{day.year}",
            ]
            record["date_of_service"] = rng.choice(date_strings)
            for name, invalid_values in _INVALID_FIELD_VALUES.items():
                if rng.random() < 0.15:
                    record[name] = rng.choice(invalid_values)
            fields = [record[column.name] for column in columns]
            writer.writerow(
                rng.choice([fields] * 17 + [[], fields[:-1], [*fields, ""]])
            )
        lines += [
            (file_name, *line)
            for line in enumerate(buffer.getvalue().splitlines(), start=1)
        ]
    column_names = ("line_id", "file_name", "line_no", "line_text")
    return [
        dict(zip(column_names, (line_id, *line))) for line_id, line in enumerate(lines)
    ]
