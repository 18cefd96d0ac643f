"""Command-line interface: ``python -m claimsift COMMAND``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from claimsift.errors import ClaimsiftError
from claimsift.functions.csv_fields import MISSING_TOKENS, CsvFormat
from claimsift.plans.detection import DetectionSettings, detect_fraud, train_detector
from claimsift.plans.ingest import IngestOutput, ingest_claims, recover_quarantine
from claimsift.plans.maintenance import ClaimStore
from claimsift.plans.retraining import retrain_and_backtest
from claimsift.plans.scoring import (
    FraudScorer,
    explain_new_claims,
    score_new_claims,
    train_verdict_model,
)
from claimsift.plans.tuning import FULL_GRID, QUICK_GRID
from claimsift.queries.catalog import get_named_queries
from claimsift.schema import PROBABILITY
from claimsift.session import build_session
from claimsift.sources.deliveries import stream_deliveries
from claimsift.sources.files import Location
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.tables import AUDITS, CLAIMS, FEED, SCORES
from claimsift.streaming import history, loading, monitoring, rules, scoring
from claimsift.streaming.job import StreamJob

_STREAM_JOB_NAMES = (
    "csv-ingest",
    "current-claims",
    "rule-alerts",
    "suspicious-providers",
    "provider-volumes",
    "patient-history",
    "billed-deviations",
    "message-scores",
    "live-scoring",
    "monthly-confusion",
    "review-queue",
)

# Tables printed after a training run, mapped to their sort columns.
_REPORT_SORT_COLUMNS = {
    "class_balance": ("stage", "is_fraud"),
    "evaluation": ("setting",),
    "class_reports": ("setting", "report_row"),
    "feature_importance": ("importance_rank",),
    "review_lists": ("list_name", "list_rank"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("claimsift").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except ClaimsiftError as error:
        print(f"claimsift: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "claimsift", description="Find suspicious insurance claims."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, /, **positional: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for arg_name, help_text in positional.items():
            command.add_argument(arg_name, help=help_text)
        return command

    csv_help = "folder of delivered CSV files"
    data_help = "folder of the Parquet tables"
    output_help = "output folder; name it again to resume after a stop"
    model_help = "output folder of detect or train"
    detect = add_command("detect", _detect, input=csv_help, output=output_help)
    ingest = add_command("ingest", _ingest, input=csv_help, output=output_help)
    recover = add_command("recover", _recover, output="output folder of ingest")
    train = add_command("train", _train, data=data_help, output=output_help)
    add_command("train-verdicts", _train_verdicts, data=data_help, output=output_help)
    add_command("backtest", _backtest, data=data_help, output=output_help)
    add_command("score", _score, model=model_help, data=data_help, output=output_help)
    add_command(
        "explain", _explain, model=model_help, data=data_help, output=output_help
    )
    add_command(
        "merge", _merge, data=data_help, store="folder of the maintained tables"
    )
    stream = add_command(
        "stream",
        _stream,
        job=", ".join(_STREAM_JOB_NAMES),
        data=data_help,
        output=output_help,
    )
    query = add_command(
        "query", _query, name="a function of claimsift.queries", data=data_help
    )

    for command in (detect, ingest):
        command.add_argument(
            "--keep-extra-columns",
            action="store_true",
            help="also load unknown columns",
        )
    for command in (detect, ingest, recover, stream):
        command.add_argument(
            "--date-format",
            action="append",
            default=[],
            help="also read dates like 'd/M/yyyy'",
        )
        command.add_argument(
            "--missing-token",
            action="append",
            default=[],
            help="also take this text as missing",
        )
        command.add_argument(
            "--keep-time-of-day",
            action="store_true",
            help="order claims by time, not by day",
        )
    for command in (detect, train):
        command.add_argument(
            "--quick", action="store_true", help="try 4 settings instead of 64"
        )
    stream.add_argument(
        "--interval", help="keep running, as in '1 minute'; else catch up and stop"
    )
    stream.add_argument(
        "--model",
        help="output of train-verdicts for message-scores, of detect for live-scoring",
    )
    query.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    return parser


def _detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """From CSV files to a tuned model, its evaluation, a threshold and review lists."""
    options = (
        _build_detection_settings(args),
        args.keep_extra_columns,
        _build_csv_format(args),
    )
    detect_fraud(spark, args.input, args.output, *options)
    _print_run_report(OutputFolder(spark, args.output))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into a claims table, and set bad lines aside."""
    options = args.keep_extra_columns, _build_csv_format(args)
    _print_ingest_summary(
        ingest_claims(args.input, OutputFolder(spark, args.output), *options)
    )


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the quarantined lines that further date formats or missing tokens make readable."""
    _print_ingest_summary(
        recover_quarantine(OutputFolder(spark, args.output), _build_csv_format(args))
    )


def _print_ingest_summary(result: IngestOutput) -> None:
    print(f"Accepted lines: {result.claims().count()}")
    result.quarantine().groupBy("reject_reason").count().show()


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """As detect, but from the stored claims table."""
    output = OutputFolder(spark, args.output)
    train_detector(
        CLAIMS.read_as_stored(spark, args.data), output, _build_detection_settings(args)
    )
    _print_run_report(output)


def _train_verdicts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn the auditors' verdicts from the claims' own numbers, for message-scores."""
    train_verdict_model(AUDITS.read(spark, args.data), OutputFolder(spark, args.output))


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the claims of the feed with a saved model."""
    scorer = FraudScorer.load(OutputFolder(spark, args.model))
    claims = CLAIMS.read(spark, args.data)
    feed = FEED.read_as_stored(spark, args.data)
    scored = score_new_claims(scorer, claims, feed, OutputFolder(spark, args.output))
    scored.orderBy(PROBABILITY, ascending=False).show()


def _explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store what each feature adds to the score of each claim of the feed."""
    scorer = FraudScorer.load(OutputFolder(spark, args.model))
    claims = CLAIMS.read(spark, args.data)
    feed = FEED.read_as_stored(spark, args.data)
    contributions = explain_new_claims(
        scorer, claims, feed, OutputFolder(spark, args.output)
    )
    contributions.filter("contribution_rank = 1").orderBy(
        PROBABILITY, ascending=False
    ).show()


def _backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain on the auditors' verdicts every half-year, and measure each model on the next."""
    output = OutputFolder(spark, args.output)
    retrain_and_backtest(AUDITS.read_as_stored(spark, args.data), output)
    output.read("measures").orderBy("period_start").show()


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the feed into the stored claims, and refresh labels and provider counts."""
    store = ClaimStore(OutputFolder(spark, args.store))
    store.load(CLAIMS.read(spark, args.data))
    version = store.merge(FEED.read(spark, args.data))
    store.refresh_labels()
    store.refresh_provider_days()
    n_changed = store.claims.changes(version).count()
    n_flipped = store.flipped_labels(version).count()
    print(
        f"Version {version}: {n_changed} claims added or corrected, {n_flipped} labels turned."
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job. For csv-ingest, the data folder is where the CSV files land."""
    job, source = _build_stream_job(spark, args)
    job.start(source, args.interval).awaitTermination()
    job.result().show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries."""
    queries = get_named_queries()
    if args.name not in queries:
        raise ClaimsiftError(
            f"No query '{args.name}'. There are: {', '.join(queries)}."
        )
    result = queries[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _build_detection_settings(args: argparse.Namespace) -> DetectionSettings:
    return DetectionSettings(grid=QUICK_GRID if args.quick else FULL_GRID)


def _build_csv_format(args: argparse.Namespace) -> CsvFormat:
    missing_tokens = (*MISSING_TOKENS, *args.missing_token)
    return CsvFormat(missing_tokens, args.date_format, args.keep_time_of_day)


def _print_run_report(output: OutputFolder) -> None:
    print("best candidate")
    output.read("candidates").filter("is_best = 1").show()
    for table, sort_columns in _REPORT_SORT_COLUMNS.items():
        print(table)
        output.read(table).orderBy(*sort_columns).show(30, truncate=40)


def _build_stream_job(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[StreamJob, DataFrame]:
    output = OutputFolder(spark, args.output)
    data_dir = args.data
    match args.job:
        case "csv-ingest":
            return loading.CsvIngest(
                output, _build_csv_format(args)
            ), stream_deliveries(spark, data_dir)
        case "provider-volumes":
            return history.ProviderVolumes(output), CLAIMS.stream(spark, data_dir)
        case "patient-history":
            return history.PatientHistory(output), CLAIMS.stream(spark, data_dir)
        case "review-queue":
            return monitoring.ReviewQueue(output), SCORES.stream(spark, data_dir)
        case "monthly-confusion":
            audits = AUDITS.stream(spark, data_dir)
            return monitoring.MonthlyConfusion(output, audits), SCORES.stream(
                spark, data_dir
            )
        case "current-claims":
            job = loading.CurrentClaims(output)
        case "rule-alerts":
            job = rules.RuleAlerts(output, CLAIMS.read(spark, data_dir))
        case "suspicious-providers":
            job = rules.SuspiciousProviders(output, CLAIMS.read(spark, data_dir))
        case "billed-deviations":
            job = history.BilledDeviations(output, CLAIMS.read(spark, data_dir))
        case "message-scores" | "live-scoring" if not args.model:
            raise ClaimsiftError(f"{args.job} needs --model.")
        case "message-scores":
            job = scoring.MessageScores(output, Location(spark, args.model) / "model")
        case "live-scoring":
            model_folder = OutputFolder(spark, args.model)
            job = scoring.LiveScoring(
                output, CLAIMS.read(spark, data_dir), model_folder
            )
            return job, FEED.stream(spark, data_dir, as_stored=True)
        case unknown:
            raise ClaimsiftError(
                f"No job '{unknown}'. There are: {', '.join(_STREAM_JOB_NAMES)}."
            )
    return job, FEED.stream(spark, data_dir)
