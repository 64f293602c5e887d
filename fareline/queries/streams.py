"""Queries that replay captured topics through the streaming jobs.

Each job is recreated for the second half of its input, so it must recover from persisted state.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fareline.functions.json_fields import parse_payloads
from fareline.models.price_model import PriceModel
from fareline.operators.running import Span
from fareline.operators.topic_audit import audit_topics
from fareline.sources import messages
from fareline.sources.catalog import read_table
from fareline.sources.topics import (
    ENCODED_TOPIC,
    METRIC_TOPIC,
    RAW_TOPIC,
    RESULT_TOPIC,
    FolderTopic,
)
from fareline.streaming.application import Application
from fareline.streaming.comparison import ModelComparison
from fareline.streaming.encoder import StreamingEncoder
from fareline.streaming.flights import FlightTrends, FrequentFlights
from fareline.streaming.health import TopicHealth
from fareline.streaming.ingest import (
    BatchAuditConsumer,
    read_offer_table,
    start_offer_table,
)
from fareline.streaming.lakehouse import TopicLakehouse
from fareline.streaming.model import ALL_FIELDS, FEATURE_FIELD_MAP, OnlineModel
from fareline.streaming.monitor import ErrorSeries, Monitor
from fareline.streaming.quarantine import Quarantine, start_validation_stream
from fareline.streaming.replay import Replay, replay_messages
from fareline.streaming.scoring import start_scoring
from fareline.streaming.summaries import (
    AirlineCounts,
    ErrorQuantiles,
    HourlyErrors,
    LatestPredictions,
)
from fareline.workspace import alongside, run_concurrently, new_folder

# Maps each topic to the table of its captured messages.
CAPTURE_TABLES = {
    RAW_TOPIC: "fare_messages",
    ENCODED_TOPIC: "encoded_messages",
    RESULT_TOPIC: "result_messages",
    METRIC_TOPIC: "metric_messages",
}


def _prepare_replay(
    spark: SparkSession, data_dir: str, topic: str, span: Span | None = None
) -> Replay:
    captured_messages = read_table(spark, data_dir, CAPTURE_TABLES[topic])
    return Replay.prepare(captured_messages, new_folder(spark, topic), span)


def _prepare_replays(
    spark: SparkSession, data_dir: str, *topics: str
) -> dict[str, Replay]:
    replays = run_concurrently(
        spark, *(partial(_prepare_replay, spark, data_dir, name) for name in topics)
    )
    return dict(zip(topics, replays, strict=True))


def _replay_through_job(
    spark: SparkSession, data_dir: str, topic: str, job_cls: type, **options
):
    """Replay a topic through a job that stores its state under one root path; return the job."""
    replay = _prepare_replay(spark, data_dir, topic)
    root = new_folder(spark, "job")
    replay_messages(lambda: job_cls(root, **options).start(spark, replay.topic), replay)
    return job_cls(root, **options)


def stream_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw topic into a typed table of offers.

    Analysts can then query live offers without parsing JSON themselves.
    """
    replay = _prepare_replay(spark, data_dir, RAW_TOPIC)
    root = new_folder(spark, "offers")
    replay_messages(lambda: start_offer_table(spark, replay.topic, root), replay)
    return read_offer_table(spark, root)


def quarantine_bad_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return raw and encoded messages that are not JSON objects; forward the rest.

    Malformed payloads are retained for the producer to inspect and never block a consumer.
    """
    root = new_folder(spark, "screening")
    quarantine = Quarantine(f"{root}/quarantine")
    replays = _prepare_replays(spark, data_dir, RAW_TOPIC, ENCODED_TOPIC)

    def start_validation(name: str):
        valid_topic = FolderTopic(f"{root}/{name}/passed")
        return start_validation_stream(
            spark, replays[name].topic, name, valid_topic, quarantine, f"{root}/{name}"
        )

    replay_messages(
        lambda: [start_validation(name) for name in replays], *replays.values()
    )
    return quarantine.read(spark)


def stream_start_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consumers that start from the earliest and latest offsets and are then restarted.

    ``latest`` skips only the initial backlog, not messages that arrive while the consumer is down.
    """
    offset_bounds = Span.of(
        read_table(spark, data_dir, CAPTURE_TABLES[RAW_TOPIC]), "msg_offset"
    )
    replay = _prepare_replay(spark, data_dir, RAW_TOPIC, offset_bounds)
    root = new_folder(spark, "consumers")
    consumers = {
        position: BatchAuditConsumer(f"{root}/{position}")
        for position in ("earliest", "latest")
    }
    replay_messages(
        lambda: [
            c.start(spark, replay.topic, position) for position, c in consumers.items()
        ],
        replay,
    )
    earliest, latest = (
        consumer.summary(spark).select(lit(position).alias("start_from"), "*")
        for position, consumer in consumers.items()
    )
    return earliest.union(latest)


def stream_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode raw offers with first-seen codes and read them back from the output topic.

    Frequencies are not known up front in a stream, so a value permanently gets the next free code.
    """
    replay = _prepare_replay(spark, data_dir, RAW_TOPIC)
    root = new_folder(spark, "encoder")
    encoded_topic = FolderTopic(f"{root}/{ENCODED_TOPIC}")
    replay_messages(
        lambda: StreamingEncoder(root).start(spark, replay.topic, encoded_topic), replay
    )
    return messages.unpack_envelopes(encoded_topic.read(spark))


def stream_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoder's persisted dictionary after it has consumed the raw topic.

    ``first_offset`` is the offset of the first message that contained the value.
    """
    replay = _prepare_replay(spark, data_dir, RAW_TOPIC)
    root = new_folder(spark, "encoder")
    replay_messages(
        lambda: StreamingEncoder(root).start(spark, replay.topic, None), replay
    )
    return StreamingEncoder(root).dictionary.entries(spark)


def stream_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete encoded message with a model fitted on it and all earlier ones.

    The row index is included as a feature. The job also publishes each prediction and its squared
    error to the topics that the monitor consumes.
    """
    replay = _prepare_replay(spark, data_dir, ENCODED_TOPIC)
    root = new_folder(spark, "model")
    output_topics = FolderTopic(f"{root}/{RESULT_TOPIC}"), FolderTopic(
        f"{root}/{METRIC_TOPIC}"
    )
    replay_messages(
        lambda: OnlineModel(root, ALL_FIELDS).start(
            spark, replay.topic, *output_topics
        ),
        replay,
    )
    return OnlineModel(root).predictions.read(spark).drop("n_fitted", "fit_through")


def stream_fit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the online model's final coefficients from its persisted sufficient statistics.

    The state size is constant regardless of how many messages have been processed.
    """
    model = _replay_through_job(
        spark, data_dir, ENCODED_TOPIC, OnlineModel, mode="learn_only"
    )
    return model.regression(spark).table(spark, FEATURE_FIELD_MAP)


def stream_predict_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample predictions by scoring each message before training on it.

    A prediction is null until the earlier messages determine all eleven coefficients.
    """
    model = _replay_through_job(
        spark, data_dir, ENCODED_TOPIC, OnlineModel, mode="predict_first"
    )
    return model.predictions.read(spark).selectExpr(
        "msg_offset", "n_fitted AS n_before", "true_value", "predicted_value"
    )


def stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online model's predictions after a warm start from a few encoded offers.

    Without warm-up data, the first fits interpolate every message and report zero error.
    """
    warmup = read_table(spark, data_dir, "warmup_fares")
    model = _replay_through_job(
        spark, data_dir, ENCODED_TOPIC, OnlineModel, warmup=warmup
    )
    return model.predictions.read(spark).select(
        "msg_offset", "n_fitted", "true_value", "predicted_value"
    )


def _get_refit_bounds(encoded_messages: DataFrame) -> Span | None:
    """Return the bounds of the complete messages if they all fall in one half of the offset range.

    Only then would the default replay split leave a single batch with training data. Otherwise,
    return None.
    """
    offers = messages.parse_encoded_offers(encoded_messages)
    complete_offers = offers.filter(
        messages.all_present_expr(list(messages.ENCODED_FIELDS))
    )
    in_first_half = col("msg_offset") <= Span.of(encoded_messages, "msg_offset").middle
    empty_checks = (
        complete_offers.filter(condition).isEmpty
        for condition in (in_first_half, ~in_first_half)
    )
    has_empty_half = any(run_concurrently(encoded_messages.sparkSession, *empty_checks))
    return Span.of(complete_offers, "msg_offset") if has_empty_half else None


def stream_microbatch_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online model's predictions when it is refitted once per micro-batch.

    This is the cheapest mode. ``fit_through`` is the last offset that a row's fit includes.
    """
    offset_bounds = _get_refit_bounds(
        read_table(spark, data_dir, CAPTURE_TABLES[ENCODED_TOPIC])
    )
    replay = _prepare_replay(spark, data_dir, ENCODED_TOPIC, offset_bounds)
    root = new_folder(spark, "model")
    result_topic = FolderTopic(f"{root}/{RESULT_TOPIC}")
    replay_messages(
        lambda: OnlineModel(root, mode="per_batch").start(
            spark, replay.topic, result_topic
        ),
        replay,
    )
    return (
        OnlineModel(root)
        .predictions.read(spark)
        .select(
            "msg_offset", "fit_through", "n_fitted", "true_value", "predicted_value"
        )
    )


def stream_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live offers with a saved model trained on the fares table.

    The stream does not update codes or coefficients. Categories unseen in training are treated as
    null.
    """
    fares = read_table(spark, data_dir, "fares")
    root = new_folder(spark, "scoring")
    with alongside(spark, lambda: PriceModel.fit(fares).save(f"{root}/model")):
        replay = _prepare_replay(spark, data_dir, RAW_TOPIC)
    result_topic = FolderTopic(f"{root}/{RESULT_TOPIC}")
    replay_messages(
        lambda: start_scoring(spark, f"{root}/model", replay.topic, result_topic, root),
        replay,
    )
    price_fields = {
        name: messages.RESULT_FIELDS[name] for name in ("true_value", "predicted_value")
    }
    return parse_payloads(result_topic.read(spark), price_fields).select(
        "msg_offset", *price_fields
    )


def stream_flight_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each offer with a running regression over the offers for the same flight.

    Price is regressed on days left to track how a flight's price rises as departure approaches.
    """
    return _replay_through_job(spark, data_dir, RAW_TOPIC, FlightTrends).table.read(
        spark
    )


def stream_frequent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights that make up at least 1% of the raw topic, using a 1,000-counter sketch.

    Estimates never overcount, and undercount by at most 0.1% of all messages with a flight.
    """
    return _replay_through_job(spark, data_dir, RAW_TOPIC, FrequentFlights).report(
        spark
    )


def stream_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five dashboard panels after consuming the result and metric topics.

    For ``series``, ``last`` and ``mse``, ``item`` is the offset, ``n`` the sequence number, and
    ``x`` and ``y`` the actual and predicted price or the error. For ``airlines`` and ``histogram``,
    ``n`` is the result count for an airline or for the price bin from ``x`` to ``y``.
    """
    result_replay, metric_replay = _prepare_replays(
        spark, data_dir, RESULT_TOPIC, METRIC_TOPIC
    ).values()
    root = new_folder(spark, "monitor")
    replay_messages(
        lambda: Monitor(root).start(spark, result_replay.topic, metric_replay.topic),
        result_replay,
        metric_replay,
    )
    return Monitor(root).panels(spark)


def stream_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete raw offer after processing by the encoder, model and monitor.

    ``airline_count`` is the airline's running count, as shown on the dashboard at that point.
    """
    return _replay_through_job(spark, data_dir, RAW_TOPIC, Application).feed.read(spark)


def stream_output_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and totals for every field in the application's output topics.

    These reveal schema mismatches as well as lost or duplicated messages.
    """
    output_topics = _replay_through_job(spark, data_dir, RAW_TOPIC, Application).outputs
    return audit_topics(
        {name: topic.read(spark) for name, topic in output_topics.items()}
    )


def stream_lakehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw topic into the lakehouse and return the gold table.

    Bronze keeps every message; silver excludes producer retries and invalid offers.
    """
    return _replay_through_job(spark, data_dir, RAW_TOPIC, TopicLakehouse).refresh_gold(
        spark
    )


def stream_model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly error metrics for the saved and online models on the same live offers.

    If the online model is clearly better, the saved model should be retrained.
    """
    model_path = new_folder(spark, "model")
    PriceModel.fit(read_table(spark, data_dir, "fares")).save(model_path)
    return _replay_through_job(
        spark, data_dir, RAW_TOPIC, ModelComparison, model_path=model_path
    ).table.read(spark)


def last_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest predictions for each airline.

    ``recency`` is 1 for the newest. Rows are ranked by arrival because producer clocks may lag.
    """
    return _replay_through_job(
        spark, data_dir, RESULT_TOPIC, LatestPredictions
    ).table.read(spark)


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per airline, updating incrementally as they arrive."""
    return _replay_through_job(spark, data_dir, RESULT_TOPIC, AirlineCounts).table.read(
        spark
    )


def error_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the squared errors in arrival order, with the running MSE.

    Individual errors are noisy; the running mean shows whether the model is improving.
    """
    return _replay_through_job(spark, data_dir, METRIC_TOPIC, ErrorSeries).table.read(
        spark
    )


def stream_hourly_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate error metrics by event-time hour, including late messages.

    An hour's row is updated whenever more messages arrive for that hour.
    """
    return _replay_through_job(spark, data_dir, RESULT_TOPIC, HourlyErrors).table.read(
        spark
    )


def stream_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of absolute error for each airline.

    Using one sketch per airline avoids storing the individual results.
    """
    return _replay_through_job(
        spark, data_dir, RESULT_TOPIC, ErrorQuantiles
    ).table.read(spark)


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, malformed payloads and retries per hour for each of the four topics.

    A retry duplicates the key, payload and timestamp of an earlier message at a new offset.
    """
    replays = _prepare_replays(spark, data_dir, *CAPTURE_TABLES)
    topics = {name: replay.topic for name, replay in replays.items()}
    root = new_folder(spark, "health")
    replay_messages(lambda: TopicHealth(root).start(spark, topics), *replays.values())
    return TopicHealth(root).table.read(spark)
