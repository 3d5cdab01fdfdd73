"""The command line: one subcommand per job, each working under a lake root."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from presslake.errors import PresslakeError
from presslake.features.embeddings import TokenEmbedder
from presslake.features.neural import NeuralEmbedder
from presslake.jobs.dashboard import DashboardJob
from presslake.jobs.everything import run_everything
from presslake.jobs.exploration import write_exploration_reports
from presslake.jobs.gold import Gold, query_lake
from presslake.jobs.lake import LAKE_STAGES, DataLake
from presslake.jobs.leakage import check_subject_leak
from presslake.jobs.learning import LEARNERS, LEARNING_STAGES, STACKS, Learning
from presslake.jobs.scoring import Probes, TextScorer, request_verdicts
from presslake.operators.exploration import with_derived_columns
from presslake.plans.lake import build_silver
from presslake.schemas import LOGISTIC, MODELS, SPLITS
from presslake.session import build_session, object_store_settings
from presslake.settings import LearningSettings
from presslake.sources.csv_export import export_csv
from presslake.sources.landing import read_landing_folder
from presslake.sources.tables import (
    create_local_dataframe,
    read_articles,
    read_table,
    stream_table,
)
from presslake.streaming.landing import watch_landing_folder
from presslake.streaming.monthly_counts import keep_monthly_counts
from presslake.streaming.scoring import score_arriving_requests
from presslake.streaming.silver import keep_silver_current

TABLES_HELP = "folder of the input tables"
LANDING_HELP = "folder of uploaded files"
ENCODER_HELP = "function that loads your sentence encoder, as module:function"
FOLLOW_HELP = (
    "keep polling every 15 seconds instead of stopping when the input is drained"
)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring bronze, silver and gold up to date with the landing zone."""
    if args.tables:
        lake = DataLake(spark, args.root, read_table(spark, args.tables, "subject_map"))
        lake.refresh(read_table(spark, args.tables, "landing_files"), args.stage)
    else:
        DataLake(spark, args.root).refresh(
            read_landing_folder(spark, args.landing), args.stage
        )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build silver from the two class tables and publish it as gold."""
    Gold(spark, args.root).publish(build_silver(spark, args.tables, args.root))


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Request each new file of a landing folder and copy it to bronze."""
    watch_landing_folder(
        spark, args.landing, args.root, continuous=args.follow
    ).awaitTermination()


def curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the files that the class tables gain into silver and the live monthly counts."""
    subject_map = read_table(spark, args.tables, "subject_map")
    arriving = read_articles(spark, args.tables, stream_table)
    streams = [
        keep_current(arriving, subject_map, args.root, continuous=args.follow)
        for keep_current in (keep_silver_current, keep_monthly_counts)
    ]
    if args.follow:
        spark.streams.awaitAnyTermination()
    for stream in streams:
        stream.awaitTermination()


def explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the exploration reports on the raw class tables."""
    raw = read_articles(spark, args.tables)
    write_exploration_reports(
        raw, read_table(spark, args.tables, "stop_words"), args.root
    )
    if args.export:
        export_csv(with_derived_columns(raw), f"{args.root}/exploration/articles_csv")


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every dashboard panel from the gold table."""
    DashboardJob(spark, args.root).refresh(Gold(spark, args.root), args.report_date)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the result of a SQL statement on gold.news_dataset."""
    query_lake(spark, args.root, args.statement).show(args.rows, truncate=False)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn, evaluate and publish models from the silver table."""
    _create_learning_pipeline(spark, args).run(args.models, args.stage)


def leak(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train one model with and without the subject and print both sets of metrics."""
    _show_rows(
        check_subject_leak(_create_learning_pipeline(spark, args), args.model)[1],
        len(SPLITS),
    )


def everything(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the lake from a landing folder, then train, publish and probe the models."""
    uploads = read_landing_folder(spark, args.landing)
    cases = read_table(spark, args.tables, "probe_cases")
    run_everything(
        DataLake(spark, args.root),
        _create_learning_pipeline(spark, args),
        uploads,
        cases,
    ).show(truncate=False)


def probe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Put the probe cases to the saved models and compare their verdicts."""
    probes = Probes(spark, args.root)
    probes.run(read_table(spark, args.tables, "probe_cases"), args.models)
    for report in ("summary", "agreement_matrix", "full_agreement"):
        _show_rows(probes.report(report), len(args.models) ** 2)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give each submitted text that has no verdict yet one from the published model."""
    requests = stream_table(spark, args.tables, "check_requests")
    scorer = TextScorer(spark, args.root)
    score_arriving_requests(
        requests, scorer, args.root, continuous=args.follow
    ).awaitTermination()


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the published model's verdict on texts given on the command line."""
    texts = create_local_dataframe(
        spark, enumerate(args.texts, 1), "request_id bigint, text string"
    )
    requests = texts.withColumn("submitted_at", current_timestamp())
    _show_rows(
        request_verdicts(requests, TextScorer(spark, args.root)), len(args.texts)
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands; the chosen one's function is the parsed `run`."""
    parser = argparse.ArgumentParser(
        prog="presslake", description="A news lake on Spark."
    )
    parser.add_argument(
        "--s3-endpoint", help="address of the S3-compatible store behind s3a:// paths"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.add_argument(
            "root", help="the lake's folder, local or on a shared store"
        )
        options.set_defaults(run=run)
        return options

    def add_embedder(options: argparse.ArgumentParser) -> None:
        source = options.add_mutually_exclusive_group(required=True)
        source.add_argument("--tables", help="folder with the token_vectors table")
        source.add_argument("--encoder", help=ENCODER_HELP)

    options = command(refresh)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help=LANDING_HELP)
    source.add_argument("--tables", help=TABLES_HELP)
    options.add_argument("--stage", choices=LAKE_STAGES, help="run this stage only")

    command(load).add_argument("--tables", required=True, help=TABLES_HELP)

    options = command(watch)
    options.add_argument("--landing", required=True, help=LANDING_HELP)
    options.add_argument("--follow", action="store_true", help=FOLLOW_HELP)

    options = command(curate)
    options.add_argument("--tables", required=True, help=TABLES_HELP)
    options.add_argument("--follow", action="store_true", help=FOLLOW_HELP)

    options = command(explore)
    options.add_argument("--tables", required=True, help=TABLES_HELP)
    options.add_argument(
        "--export", action="store_true", help="also export the explored rows as CSV"
    )

    command(dashboard).add_argument(
        "--report-date", type=datetime.date.fromisoformat, help="default: today"
    )

    options = command(sql)
    options.add_argument("statement")
    options.add_argument("--rows", type=int, default=100, help="how many rows to print")

    options = command(train)
    add_embedder(options)
    trainable = [*LEARNERS, *STACKS]
    options.add_argument(
        "--models",
        nargs="+",
        choices=trainable,
        default=MODELS,
        help="the last is published",
    )
    options.add_argument("--stage", choices=LEARNING_STAGES, help="run this stage only")

    options = command(leak)
    add_embedder(options)
    options.add_argument("--model", choices=trainable, default=LOGISTIC)

    options = command(everything)
    options.add_argument("--landing", required=True, help=LANDING_HELP)
    options.add_argument(
        "--tables",
        required=True,
        help="folder with the probe_cases and token_vectors tables",
    )
    options.add_argument("--encoder", help=ENCODER_HELP)

    options = command(probe)
    options.add_argument("--tables", required=True, help=TABLES_HELP)
    options.add_argument("--models", nargs="+", default=MODELS)

    options = command(score)
    options.add_argument("--tables", required=True, help=TABLES_HELP)
    options.add_argument("--follow", action="store_true", help=FOLLOW_HELP)

    command(check).add_argument("texts", nargs="+")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. A missing or unusable input ends it with a one-line message."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("presslake").setLevel(logging.INFO)
    spark = build_session(
        settings=object_store_settings(args.s3_endpoint) if args.s3_endpoint else None
    )
    try:
        args.run(spark, args)
    except PresslakeError as error:
        raise SystemExit(f"presslake: {error}") from error


def _create_learning_pipeline(
    spark: SparkSession, args: argparse.Namespace
) -> Learning:
    if args.encoder:
        embedder = NeuralEmbedder(args.encoder)
    else:
        embedder = TokenEmbedder(read_table(spark, args.tables, "token_vectors"))
    return Learning(spark, args.root, embedder, LearningSettings.from_environment())


def _show_rows(rows: DataFrame, count: int) -> None:
    rows.orderBy(*rows.columns[:2]).show(count, truncate=False)
