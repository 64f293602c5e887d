"""Command line: ``python -m fareline <job>`` or ``spark-submit fareline/__main__.py <job>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fareline.models.price_model import PriceModel
from fareline.models.price_ranges import write_price_ranges
from fareline.operators import cleaning, run_metrics
from fareline.operators.topic_audit import audit_topics
from fareline.plans.backfill import backfill_predictions
from fareline.plans.batch_regression import compare_layouts, run_batch_regression
from fareline.plans.deliveries import CurrentFares, infer_file_types
from fareline.plans.lakehouse import Lakehouse, train_from_csv
from fareline.plans.log_report import write_log_report
from fareline.plans.publish import publish_fares
from fareline.plans.retraining import retrain
from fareline.queries import (
    encoding,
    jobs,
    layers,
    monitoring,
    regression,
    runs,
    streams,
)
from fareline.schema import ENCODED_FARE_SCHEMA, FARE_COLUMNS, FARE_SCHEMA
from fareline.session import build_session, get_format_settings
from fareline.sources.experiments import ExperimentStore
from fareline.sources.folders import read_csv_files, read_numbered_lines
from fareline.sources.tables import overwrite_table
from fareline.sources.topics import (
    ENCODED_TOPIC,
    METRIC_TOPIC,
    RAW_TOPIC,
    RESULT_TOPIC,
    open_topic,
)
from fareline.streaming.application import Application
from fareline.streaming.comparison import ModelComparison
from fareline.streaming.encoder import StreamingEncoder
from fareline.streaming.flights import FlightTrends, FrequentFlights
from fareline.streaming.health import TopicHealth
from fareline.streaming.ingest import CsvIngest
from fareline.streaming.lakehouse import TopicLakehouse
from fareline.streaming.model import ALL_FIELDS, MODES, OFFER_FEATURES, OnlineModel
from fareline.streaming.monitor import ErrorSeries, Monitor
from fareline.streaming.runner import await_queries
from fareline.streaming.scoring import start_scoring
from fareline.streaming.summaries import (
    AirlineCounts,
    ErrorQuantiles,
    HourlyErrors,
    LatestPredictions,
)

Arguments = argparse.Namespace
Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_HELP = "a folder, or kafka://host:port/name"
_OUTPUT_TOPIC_HELP = f"{_TOPIC_HELP} (default: a folder under root)"

# Streaming jobs that each maintain a summary of a single topic (result, metric or raw).
_SUMMARIES = {
    "airline-counts": AirlineCounts,
    "hourly-errors": HourlyErrors,
    "error-quantiles": ErrorQuantiles,
    "latest-predictions": LatestPredictions,
    "error-series": ErrorSeries,
    "flight-trends": FlightTrends,
    "frequent-flights": FrequentFlights,
}

# ``add_argument`` options for every job argument, keyed by argument name.
_ARGUMENTS = {
    "input": {"help": "folder of fare CSV files"},
    "fares": {"help": "Parquet table of typed fares"},
    "root": {"help": "folder for the job's tables and state"},
    "table": {"help": "folder of the table to write"},
    "merged": {"help": "folder of a table that 'upsert' keeps"},
    "log": {"help": "text file to which the run's time and memory are appended"},
    "logs": {"help": "folder of timing logs"},
    "tracking": {"help": "folder of the experiment store"},
    "model": {"help": "folder of a saved price model"},
    "raw": {"type": open_topic, "help": f"topic of raw offers: {_TOPIC_HELP}"},
    "encoded": {"type": open_topic, "help": f"topic of encoded offers: {_TOPIC_HELP}"},
    "results": {"type": open_topic, "help": f"topic of predictions: {_TOPIC_HELP}"},
    "metrics": {"type": open_topic, "help": f"topic of squared errors: {_TOPIC_HELP}"},
    "summary": {"choices": list(_SUMMARIES), "help": "what to keep current"},
    "topic": {"type": open_topic, "help": f"topic to summarise: {_TOPIC_HELP}"},
    "name": {"help": "name of a query; 'queries' lists them"},
    "data": {"help": "folder of captured tables"},
    "--csv": {
        "action": "store_true",
        "help": "read the fares from a folder of CSV files instead",
    },
    "--encoded": {
        "type": open_topic,
        "help": f"topic for encoded offers: {_OUTPUT_TOPIC_HELP}",
    },
    "--every": {
        "help": "keep running, with a micro-batch this often, e.g. '10 seconds'"
    },
    "--format": {
        "default": "parquet",
        "help": "table format of the layers, e.g. delta",
    },
    "--messages": {
        "type": int,
        "help": "expected number of messages (default: one per fare)",
    },
    "--metrics": {
        "type": open_topic,
        "help": f"topic for squared errors: {_OUTPUT_TOPIC_HELP}",
    },
    "--mode": {
        "choices": MODES,
        "default": "in_sample",
        "help": "which fit prices a message",
    },
    "--nodes": {
        "type": int,
        "default": 1,
        "help": "cluster size, for the names of the logs",
    },
    "--optimized": {"action": argparse.BooleanOptionalAction, "default": True},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--repeats": {"type": int, "default": 5, "help": "runs per layout"},
    "--results": {
        "type": open_topic,
        "help": f"topic for predictions: {_OUTPUT_TOPIC_HELP}",
    },
    "--row-number": {
        "action": "store_true",
        "help": "use the row number as a feature too",
    },
    "--seed": {"type": int, "help": "makes the random draws repeatable"},
    "--set-aside": {"help": "folder of a table for the rows that lack a number"},
    "--start-from": {"choices": ("earliest", "latest"), "default": "earliest"},
    "--state": {"help": "folder for the stream's own state (default: under root)"},
    "--target": {
        "choices": ("label", "price"),
        "default": "label",
        "help": "label: price's rank",
    },
    "--warmup": {"help": "CSV file of coded offers to learn before the first message"},
}

_JOBS: dict[str, tuple[Callable, Sequence[str]]] = {}


def _register_job(*arg_names: str) -> Callable:
    """Register the decorated function as a subcommand named after it, with the given arguments."""

    def register(func: Callable) -> Callable:
        _JOBS[func.__name__.strip("_").replace("_", "-")] = func, arg_names
        return func

    return register


def get_all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: func
        for module in (jobs, layers, encoding, regression, streams, monitoring, runs)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_fares(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.csv:
        return cleaning.cast_fares(read_csv_files(spark, args.fares))
    return spark.read.schema(FARE_SCHEMA).parquet(args.fares)


@_register_job("input", "log", "--optimized", "--target", "--seed", "--set-aside")
def _regress(spark: SparkSession, args: Arguments) -> None:
    """Encode CSV files, fit on a 75/25 train/test split, print error metrics and log run time."""
    run = run_batch_regression(
        spark,
        args.input,
        args.log,
        args.optimized,
        args.target,
        args.seed,
        args.set_aside,
    )
    print(
        f"MSE {run.errors['mse']}, MAE {run.errors['mae']}, {run.seconds:.2f} seconds"
    )


@_register_job("input", "logs", "--nodes", "--repeats", "--output")
def _compare_layouts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Benchmark the regression with and without persisting the parsed files."""
    return compare_layouts(spark, args.input, args.logs, args.nodes, args.repeats)


@_register_job("logs", "root")
def _log_report(spark: SparkSession, args: Arguments) -> None:
    """Write mean run time, mean memory usage and density curves per cluster configuration."""
    write_log_report(spark, args.logs, args.root)


@_register_job("input", "--output")
def _infer_types(spark: SparkSession, args: Arguments) -> DataFrame:
    """Infer the column types of each CSV file."""
    return infer_file_types(spark, args.input)


@_register_job("input", "root", "--format")
def _layers(spark: SparkSession, args: Arguments) -> None:
    """Build the bronze, silver and gold layers from CSV files."""
    Lakehouse(spark, args.root, args.format).build(args.input)


@_register_job("input", "root", "tracking", "--format", "--seed")
def _train(spark: SparkSession, args: Arguments) -> None:
    """Build the layers, fit a price regression on gold, and log the model and metrics as a run."""
    store = ExperimentStore(spark, args.tracking)
    run = train_from_csv(
        Lakehouse(spark, args.root, args.format), args.input, store, args.seed
    )
    print(
        f"MSE {run.errors['mse']}, MAE {run.errors['mae']}, model {store.model_path(run.run_id)}"
    )


@_register_job("tracking", "--output")
def _best_runs(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the three runs with the lowest MSE in each experiment."""
    return run_metrics.get_best_runs(ExperimentStore(spark, args.tracking).reports())


@_register_job("input", "table")
def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Quarantine the CSV lines excluded from the gold layer, each with its rejection reason."""
    overwrite_table(
        cleaning.get_rejected_lines(read_numbered_lines(spark, args.input)), args.table
    )


@_register_job("input", "table")
def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert CSV files into a table that holds the latest record for each row number."""
    CurrentFares(args.table).merge(read_numbered_lines(spark, args.input))


@_register_job("merged", "table")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact an upserted table into a new table, dropping superseded revisions."""
    CurrentFares(args.merged).compact_into(spark, args.table)


@_register_job("fares", "model", "--csv")
def _fit(spark: SparkSession, args: Arguments) -> None:
    """Fit the price model on all valid fares and save it."""
    PriceModel.fit(_read_fares(spark, args)).save(args.model)


@_register_job("fares", "input", "model", "--output")
def _retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain with new CSV data and replace the saved model if the error on that data improves."""
    existing_df = spark.read.schema(FARE_SCHEMA).parquet(args.fares)
    incoming_df = cleaning.cast_fares(read_csv_files(spark, args.input))
    return retrain(args.model, existing_df, incoming_df).table(spark)


@_register_job("fares", "model", "--csv", "--output")
def _predict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict fare prices with a saved model."""
    predictions_df = PriceModel.load(spark, args.model).predict(
        _read_fares(spark, args)
    )
    return predictions_df.select(*FARE_COLUMNS, "prediction")


@_register_job("fares", "root", "--output")
def _price_ranges(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write calibrated prediction intervals for held-out fares and report coverage per class."""
    return write_price_ranges(
        spark.read.schema(FARE_SCHEMA).parquet(args.fares), args.root
    )[1]


@_register_job("fares", "--output")
def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill the online model's predictions for stored fares in a single batch."""
    return backfill_predictions(spark.read.schema(FARE_SCHEMA).parquet(args.fares))


@_register_job("fares", "raw", "--csv", "--messages", "--seed")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Sample fares with replacement and publish them as JSON messages from three producers."""
    publish_fares(_read_fares(spark, args), args.raw, args.messages, seed=args.seed)


@_register_job("input", "root", "--every")
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Append CSV files to bronze and silver as they arrive."""
    await_queries(CsvIngest(args.root).start(spark, args.input, args.every))


@_register_job("raw", "encoded", "root", "--start-from", "--every")
def _encode(spark: SparkSession, args: Arguments) -> None:
    """Encode the categorical columns of streamed offers in order of first appearance."""
    await_queries(
        StreamingEncoder(args.root).start(
            spark, args.raw, args.encoded, args.start_from, args.every
        )
    )


@_register_job(
    "encoded",
    "results",
    "metrics",
    "root",
    "--mode",
    "--row-number",
    "--warmup",
    "--every",
)
def _learn(spark: SparkSession, args: Arguments) -> None:
    """Train the online price regression on encoded offers and publish its predictions."""
    warmup_df = (
        args.warmup
        and spark.read.csv(args.warmup, ENCODED_FARE_SCHEMA, header=True).dropna()
    )
    features = ALL_FIELDS if args.row_number else OFFER_FEATURES
    model = OnlineModel(args.root, features, args.mode, warmup_df)
    await_queries(
        model.start(spark, args.encoded, args.results, args.metrics, args.every)
    )


@_register_job("model", "raw", "results", "root", "--every")
def _score(spark: SparkSession, args: Arguments) -> None:
    """Score streamed offers with a saved price model."""
    await_queries(
        start_scoring(spark, args.model, args.raw, args.results, args.root, args.every)
    )


@_register_job("results", "metrics", "root", "--every")
def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Keep the five dashboard tables up to date."""
    await_queries(
        Monitor(args.root).start(spark, args.results, args.metrics, args.every)
    )


@_register_job("raw", "root", "--encoded", "--results", "--metrics", "--every")
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run the encoder, online model and monitor as a single streaming query."""
    application = Application(args.root, args.encoded, args.results, args.metrics)
    await_queries(application.start(spark, args.raw, args.every))


@_register_job("raw", "encoded", "results", "metrics", "root", "--output")
def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Process the application's backlog, then audit every field on its three output topics."""
    application = Application(args.root, args.encoded, args.results, args.metrics)
    await_queries(application.start(spark, args.raw))
    return audit_topics(
        {name: topic.read(spark) for name, topic in application.outputs.items()}
    )


@_register_job("raw", "root", "--state")
def _topic_layers(spark: SparkSession, args: Arguments) -> None:
    """Append the raw topic's new messages to bronze and silver, then rebuild gold."""
    lakehouse = TopicLakehouse(args.root, args.state)
    await_queries(lakehouse.start(spark, args.raw))
    lakehouse.refresh_gold(spark)


@_register_job("model", "raw", "root", "--every", "--output")
def _compare_models(spark: SparkSession, args: Arguments) -> DataFrame:
    """Track hourly error metrics for a saved model and the online model on the same offers."""
    comparison = ModelComparison(args.root, args.model)
    await_queries(comparison.start(spark, args.raw, args.every))
    return comparison.table.read(spark)


@_register_job("summary", "topic", "root", "--every")
def _summarise(spark: SparkSession, args: Arguments) -> None:
    """Maintain the selected streaming summary of a topic."""
    await_queries(
        _SUMMARIES[args.summary](args.root).start(spark, args.topic, args.every)
    )


@_register_job("raw", "encoded", "results", "metrics", "root", "--every", "--output")
def _health(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count messages, unparsable payloads and retries per hour on the four topics."""
    topics = {
        RAW_TOPIC: args.raw,
        ENCODED_TOPIC: args.encoded,
        RESULT_TOPIC: args.results,
        METRIC_TOPIC: args.metrics,
    }
    health = TopicHealth(args.root)
    await_queries(health.start(spark, topics, args.every))
    return health.table.read(spark)


@_register_job("name", "data", "--output")
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query against a directory of captured tables."""
    return get_all_queries()[args.name](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fareline", description="Fare price prediction on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (func, arg_names) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    subparsers.add_parser("queries", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job == "queries":
        for name, query in get_all_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    if args.job == "query" and args.name not in get_all_queries():
        parser.error(f"there is no query {args.name!r}")
    settings = get_format_settings(getattr(args, "format", None))
    result_df = _JOBS[args.job][0](
        build_session(f"fareline {args.job}", settings=settings), args
    )
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(50, truncate=40)
