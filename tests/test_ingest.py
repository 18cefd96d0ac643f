"""Ingestion of CSV files on disk. Claims are synthetic; many lines are deliberately malformed."""

import csv
import gzip
import io
import random
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from claimsift.errors import InvalidDataError, MissingInputError, OutputConflictError
from claimsift.functions.csv_fields import (
    MISSING_TOKENS,
    CsvFormat,
    parse_header,
    parse_date,
)
from claimsift.operators import validation
from claimsift.plans import ingest
from claimsift.plans.ingest import ingest_claims, recover_quarantine
from claimsift.queries.deliveries import LENIENT_FORMAT, recover_quarantined_lines
from claimsift.schema import CLAIM_COLUMNS, CLAIM_FIELDS, LINE_SCHEMA
from claimsift.sources.deliveries import read_deliveries, stream_deliveries
from claimsift.sources.records import merge_multiline_records
from claimsift.sources.tables import CLAIMS
from claimsift.streaming.loading import CsvIngest
from tests.helpers import (
    Stop,
    assert_same_rows,
    collect_by_key,
    claim,
    to_csv_text,
    make_df,
    session_settings,
    stop,
)


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.text('a ,"\\é\u2028'), min_size=1), min_size=40, max_size=40)
)
def test_field_parsing_round_trips_csv_writer_output(spark, records):
    lines = []
    for i, fields in enumerate(records):
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if i % 2 else csv.QUOTE_MINIMAL
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(fields)
        lines.append((i, buffer.getvalue()[:-1]))
    parsed_df = make_df(spark, lines, "no int, line string").withColumn(
        "f", parse_header(col("line"))
    )
    assert collect_by_key(parsed_df, "no", "f") == dict(enumerate(records))


def test_long_quoted_field_is_parsed_intact(spark):
    long_field = 'see "this", ' * 50_000
    line = 'a,"' + long_field.replace('"', '""') + '",b'
    assert spark.range(1).select(parse_header(lit(line))).first()[0] == [
        "a",
        long_field,
        "b",
    ]


def test_parse_date_accepts_only_valid_iso_and_us_dates(spark):
    expected = {
        "2024-03-07": date(2024, 3, 7),
        "3/7/2024": date(2024, 3, 7),
        "03/07/2024": date(2024, 3, 7),
        "2/29/2024": date(2024, 2, 29),
        **dict.fromkeys(
            ["2/29/2023", "13/1/2024", "3/7/24", "2024-3-7", "20240307", "2024"]
        ),
        **dict.fromkeys(
            ["2024-03-07 ", "2024-03-07\u2028", "2024-03-07T10:00", "0000-01-01"]
        ),
    }
    raw_df = make_df(spark, [(text,) for text in expected], "text string")
    assert (
        collect_by_key(raw_df.withColumn("day", parse_date(col("text"))), "text", "day")
        == expected
    )


def test_invalid_lines_are_quarantined_with_first_reject_reason(inbox, output):
    csv_text = to_csv_text(
        [
            claim("007", reason_code='a, "b"', provider_id="NA", units=None),
            claim("", date_of_service="never"),
            claim("c", date_of_service="2/30/2024", billed_amount="$1"),
            claim("d", units="1.0"),
        ]
    )
    (inbox / "a+b c.csv").write_text("\ufeff" + csv_text + "\r\ntoo,short\r\n")
    (inbox / "lacking.csv").write_text(to_csv_text([claim("e")], CLAIM_COLUMNS[:12]))
    (inbox / "notes.txt").write_text("not a delivery")

    result = ingest_claims(str(inbox), output)
    columns = (
        "file_name",
        "line_no",
        "reason_code",
        "provider_id",
        "units",
        "billed_amount",
    )
    assert collect_by_key(result.claims(), "claim_id", *columns) == {
        "007": ("a+b c.csv", 2, 'a, "b"', None, None, 100.0)
    }
    assert collect_by_key(
        result.quarantine(), "reject_reason", "file_name", "line_no", "line_id"
    ) == {
        "missing_id": ("a+b c.csv", 3, 3),
        "bad_date": ("a+b c.csv", 4, 4),
        "bad_number": ("a+b c.csv", 5, 5),
        "field_count": ("a+b c.csv", 7, 7),
        "missing_column": ("lacking.csv", 2, 9),
    }


def test_claims_round_trip_with_mixed_column_order_and_compression(
    spark, small_data, inbox, output
):
    expected_df = CLAIMS.read(spark, small_data).replace("", None)
    rows = [row.asDict() for row in expected_df.collect()]
    (inbox / "first.csv").write_text(to_csv_text(rows[:900]))
    compressed = gzip.compress(to_csv_text(rows[900:], CLAIM_COLUMNS[::-1]).encode())
    (inbox / "second.csv.gz").write_bytes(compressed)
    assert_same_rows(
        ingest_claims(str(inbox), output).claims().select(*CLAIM_FIELDS), expected_df
    )


@pytest.mark.parametrize("as_stream", [False, True], ids=["batch", "stream"])
def test_loads_files_recursively_regardless_of_name(spark, inbox, output, as_stream):
    file_names = ["a.csv", "b.Csv", "c.CSV.gz", "d.txt", "e", "march/late/f 100%.csv"]
    file_names += ["day=1/claims.csv", "day=2/claims.csv"]
    for name in file_names:
        content = to_csv_text(
            [claim(name, reason_code="two\n\nparagraphs"), claim("")]
        ).encode()
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    job = CsvIngest(output)
    if as_stream:
        job.catch_up(stream_deliveries(spark, str(inbox)))
    result = job.lines() if as_stream else ingest_claims(str(inbox), output)
    actual = collect_by_key(result.claims(), "file_name", "claim_id", "reason_code")
    assert actual == {name: (name, "two\n\nparagraphs") for name in file_names}
    assert collect_by_key(result.quarantine(), "file_name", "line_no") == dict.fromkeys(
        file_names, 5
    )


@pytest.mark.parametrize("name", ["_late.csv", "broken.csv.gz"])
def test_unreadable_file_raises_error_with_file_name(inbox, output, name):
    for file_name in ("a.csv", name):
        (inbox / file_name).write_text(to_csv_text([claim("a")]))
    with pytest.raises(InvalidDataError, match=name):
        ingest_claims(str(inbox), output)


def test_multiline_records_match_csv_reader_across_blocks(spark):
    rng, lines, expected = random.Random(1), [], {}
    for file_name in ("a", "b", "c"):
        texts = ["".join(rng.choices('x,"', k=rng.randrange(6))) for _ in range(150)]
        lines += [
            (0, file_name, line_no, text) for line_no, text in enumerate(texts, 1)
        ]
        reader = csv.reader(f"{text}\n" for text in texts)
        start = 0
        for _ in reader:
            expected[file_name, start + 1] = "\n".join(texts[start : reader.line_num])
            start = reader.line_num
    records = merge_multiline_records(
        make_df(spark, lines, LINE_SCHEMA), block_lines=4
    ).collect()
    assert {(row.file_name, row.line_no): row.line_text for row in records} == expected


def test_custom_date_formats_timestamps_and_missing_tokens_are_opt_in(inbox, output):
    rows = [
        claim("timed", date_of_service="2024-03-10 02:30:00"),
        claim("dotted", date_of_service="7.3.2024"),
        claim("dash", billed_amount="-"),
    ]
    (inbox / "a.csv").write_text(to_csv_text(rows))
    assert ingest_claims(str(inbox), output / "strict").claims().isEmpty()

    custom_format = CsvFormat(
        (*MISSING_TOKENS, "-"), ("d.M.yyyy", "yyyy-MM-dd HH:mm:ss"), True
    )
    claims_df = ingest_claims(
        str(inbox), output / "wide", csv_format=custom_format
    ).claims()
    assert collect_by_key(
        claims_df, "claim_id", "date_of_service", "service_time", "billed_amount"
    ) == {
        "timed": (date(2024, 3, 10), datetime(2024, 3, 10, 2, 30), 100),
        "dotted": (date(2024, 3, 7), datetime(2024, 3, 7), 100),
        "dash": (date(2024, 1, 1), datetime(2024, 1, 1), None),
    }


def test_quarantine_recovery_is_idempotent_after_interruption(
    inbox, output, monkeypatch
):
    expected_dates = {
        "3/7/2024": date(2024, 3, 7),
        "13/7/2024": date(2024, 7, 13),
        "20240307": date(2024, 3, 7),
        "3/7/99": date(2099, 3, 7),
        "2024-03-07 23:59:59": date(2024, 3, 7),
    }
    rows = [
        claim(text, date_of_service=text) for text in (*expected_dates, "31/2/2024")
    ]
    rows += [
        claim("open", units="pending"),
        claim("odd", date_of_service="20240307", units="1,0"),
    ]
    (inbox / "a.csv").write_text(to_csv_text(rows))
    ingest_claims(str(inbox), output)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(ingest.Location, "write_json", stop)
        recover_quarantine(output, LENIENT_FORMAT)

    for _ in range(2):
        result = recover_quarantine(output, LENIENT_FORMAT)
        actual = collect_by_key(result.claims(), "claim_id", "date_of_service")
        assert actual == expected_dates | {"open": date(2024, 1, 1)}
        reasons = collect_by_key(result.quarantine(), "line_no", "reject_reason")
        assert reasons == {7: "bad_date", 9: "bad_number"}


def test_each_quarantined_line_is_recovered_or_rejected_again(spark, small_data):
    lines_pdf = recover_quarantined_lines(spark, small_data).toPandas()
    assert lines_pdf.line_id.is_unique and lines_pdf.old_reason.notna().all()
    assert (lines_pdf.new_reason.isna() == lines_pdf.claim_id.notna()).all()
    assert 0 < lines_pdf.claim_id.count() < len(lines_pdf)


def test_line_numbers_are_preserved_across_file_splits(spark, either_scale, inbox):
    line_counts = {"a.csv": 3000, "b.csv": 2}
    for name, count in line_counts.items():
        (inbox / name).write_text("".join(f"{i + 1}\n" for i in range(count)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_deliveries(spark, str(inbox))
    expected = [
        (name, n, str(n))
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    ]
    actual = collect_by_key(lines_df, "line_id", "file_name", "line_no", "line_text")
    assert actual == dict(enumerate(expected, start=1))


def test_unknown_columns_can_be_kept_with_inferred_types(inbox, output):
    header, line = to_csv_text([claim("a")]).splitlines()
    (inbox / "a.csv").write_text(
        f"{header},Stay (days),Region\n{line},3,north\n{line},NA,7\n"
    )
    claims_df = ingest_claims(str(inbox), output, keep_extra_columns=True).claims()
    assert collect_by_key(claims_df, "line_no", "extra_stay_days", "extra_region") == {
        2: (3.0, "north"),
        3: (None, "7"),
    }


def test_rerun_is_idempotent_and_raises_on_new_input(inbox, output, monkeypatch):
    (inbox / "a.csv").write_text(to_csv_text([claim("a"), claim("a")]))
    ingest_claims(str(inbox), output)
    monkeypatch.setattr(ingest, "read_deliveries", pytest.fail)
    result = ingest_claims(str(inbox), output)
    assert (result.claims().count(), result.quarantine().count()) == (2, 0)

    (inbox / "b.csv").write_text(to_csv_text([claim("b")]))
    with pytest.raises(OutputConflictError):
        ingest_claims(str(inbox), output)


@pytest.mark.parametrize(
    "name, said", [("nowhere", "does not exist"), ("inbox", "no CSV lines")]
)
def test_missing_input_raises_descriptive_error(inbox, output, name, said):
    with pytest.raises(MissingInputError, match=said):
        ingest_claims(str(inbox.parent / name), output)


def test_strict_date_parsing_reports_first_invalid_line(spark, inbox):
    (inbox / "a.csv").write_text(
        to_csv_text([claim("a"), claim("b", date_of_service="31/1/2024")])
    )
    lines_df = read_deliveries(spark, str(inbox))
    with pytest.raises(
        InvalidDataError, match="Line 3 of a.csv.*'31/1/2024' is invalid"
    ):
        validation.parse_service_dates(lines_df, strict=True)
    assert (
        validation.parse_service_dates(
            lines_df.where("line_no < 3"), strict=True
        ).count()
        == 1
    )
