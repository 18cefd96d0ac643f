"""CLI commands that do not require a trained model. The claims in the CSV file are synthetic."""

import pytest

from claimsift import cli
from tests.helpers import claim, to_csv_text


def test_ingest_reports_accepted_and_rejected_lines(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text(to_csv_text([claim("a"), claim("b", units="many")]))
    assert cli.main(["ingest", str(tmp_path / "a.csv"), str(tmp_path / "output")]) == 0
    stdout = capsys.readouterr().out
    assert "Accepted lines: 1" in stdout and "bad_number" in stdout


def test_stream_rerun_without_new_data_prints_same_table(
    spark, small_data, tmp_path, capsys
):
    outputs = []
    for _ in range(2):
        assert cli.main(["stream", "review-queue", small_data, str(tmp_path)]) == 0
        outputs.append(capsys.readouterr().out)
    assert outputs[0] == outputs[1] and "queue_rank" in outputs[0]


def test_query_saves_result_as_parquet(spark, small_data, tmp_path):
    output_path = str(tmp_path / "preview")
    assert cli.main(["query", "preview_claims", small_data, "--save", output_path]) == 0
    assert spark.read.parquet(output_path).count() == 5


@pytest.mark.parametrize(
    "arguments, said",
    [
        (["detect", "/no/such/folder", "unused"], "Cannot find the delivered claims"),
        (["query", "nonsense", "unused"], "label_claims"),
        (["stream", "live-scoring", "unused", "unused"], "--model"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, said):
    assert cli.main(arguments) == 1
    assert said in capsys.readouterr().err
