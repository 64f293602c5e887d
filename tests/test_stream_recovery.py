"""Streams that are stopped at the worst moment, and streams that keep running."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from fareline.cli import main
from fareline.models.price_model import PriceModel
from fareline.plans.dictionaries import StoredDictionary
from fareline.queries import monitoring_sql, streams, streams_sql
from fareline.schema import CATEGORICAL_COLUMNS, MESSAGE_SCHEMA
from fareline.sources import folders, messages, topics
from fareline.sources.catalog import read_table, table_path
from fareline.sources.tables import CompactedTable
from fareline.sources.topics import FolderTopic, KafkaTopic, open_topic
from fareline.streaming import flights, replay
from fareline.streaming.application import Application
from fareline.streaming.comparison import ModelComparison
from fareline.streaming.encoder import StreamingEncoder
from fareline.streaming.flights import FlightTrends, FrequentFlights
from fareline.streaming.health import TopicHealth
from fareline.streaming.ingest import BatchAuditConsumer
from fareline.streaming.lakehouse import TopicLakehouse
from fareline.streaming.model import OnlineModel
from fareline.streaming.monitor import Monitor
from fareline.streaming.quarantine import Quarantine, start_validation_stream
from fareline.streaming.runner import await_queries
from fareline.streaming.summaries import AirlineCounts, HourlyErrors, LatestPredictions
from fareline.workspace import create_local_df
from tests import brute_force as brute
from tests.support import assert_same_rows, collect_records


@pytest.fixture
def built(open_tables):
    return open_tables("built")


def deliveries(spark, tables, name, count):
    offsets = sorted(message["msg_offset"] for message in tables.rows(name))
    cuts = [offsets[len(offsets) * part // count] for part in range(count)] + [
        offsets[-1] + 1
    ]
    capture = read_table(spark, str(tables.folder), name)
    return [
        capture.filter(f"msg_offset >= {a} AND msg_offset < {b}")
        for a, b in zip(cuts, cuts[1:])
    ]


def delete_last_commit(root):
    """Leave things as a crash would after a batch's last write but before Spark noted it."""
    for commits in root.rglob("progress/commits"):
        last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
        for name in (str(last), f".{last}.crc"):
            (commits / name).unlink(missing_ok=True)


def run_with_a_replayed_batch(spark, tables, root, start, *names):
    """Three deliveries, the second of which is processed twice."""
    sources = [FolderTopic(str(root / "topics" / name)) for name in names]
    parts = zip(*(deliveries(spark, tables, name, 3) for name in names))
    for number, delivered in enumerate(parts):
        for topic, part in zip(sources, delivered):
            topic.publish(part)
        await_queries(start(*sources))
        if number == 1:
            delete_last_commit(root)


def test_replayed_batches_change_no_table(spark, built, tmp_path):
    def check(job, names, read, statement):
        root = tmp_path / job.__name__

        def start(*given):
            sources = [{"raw_data": given[0]}] if job is TopicHealth else given
            return job(str(root)).start(spark, *sources)

        run_with_a_replayed_batch(spark, built, root, start, *names)
        return collect_records(read(job(str(root)))), statement

    def table(job):
        return job.table.read(spark)

    raw = ["fare_messages"]
    results = ["result_messages"]
    cases = [
        (
            Monitor,
            [*results, "metric_messages"],
            lambda m: m.panels(spark),
            streams_sql.MONITOR_PANELS,
        ),
        (FlightTrends, raw, table, streams_sql.FLIGHT_TRENDS),
        (AirlineCounts, results, table, monitoring_sql.AIRLINE_COUNTS),
        (HourlyErrors, results, table, streams_sql.HOURLY_ERRORS),
        (LatestPredictions, results, table, streams_sql.LATEST_PREDICTIONS),
        (
            TopicHealth,
            raw,
            table,
            f"FROM ({streams_sql.TOPIC_HEALTH}) WHERE topic = 'raw_data'",
        ),
    ]
    with ThreadPoolExecutor(len(cases)) as pool:
        for rows, statement in pool.map(lambda case: check(*case), cases):
            assert_same_rows(rows, built.sql(statement).to_pylist())


class FailOnceTopic(FolderTopic):
    """A topic whose second publication fails, after the stages before it have stored their work."""

    publications = 0

    def publish(self, rows, segment=None):
        self.publications += 1
        if self.publications == 2:
            raise ConnectionError("the topic is unreachable")
        super().publish(rows, segment)


def test_the_application_survives_a_failure_in_mid_batch(spark, built, tmp_path):
    steady = Application(str(tmp_path / "steady"))
    steady_raw = FolderTopic(str(tmp_path / "whole"))
    steady_raw.publish(read_table(spark, str(built.folder), "fare_messages"))
    unbroken = steady.start(spark, steady_raw)

    raw = FolderTopic(str(tmp_path / "raw"))
    results = FailOnceTopic(str(tmp_path / "results"))
    broken = Application(str(tmp_path / "broken"), results=results)
    first, second = deliveries(spark, built, "fare_messages", 2)
    raw.publish(first)
    await_queries(broken.start(spark, raw))
    raw.publish(second)
    with pytest.raises(StreamingQueryException, match="unreachable"):
        await_queries(broken.start(spark, raw))
    await_queries(
        [
            Application(str(tmp_path / "broken"), results=results).start(spark, raw),
            unbroken,
        ]
    )

    def outputs(application):
        return [
            application.feed.read(spark).drop("sq_error"),
            application.encoder.dictionary.entries(spark),
            application.encoder.quarantine.read(spark),
            application.monitor.panels(spark).filter("panel != 'mse'"),
            application.monitor.errors.table.read(spark).drop("sq_error"),
            application.encoded.read(spark).drop("sent_at"),
            messages.results(application.results.read(spark)).drop("sent_at"),
            messages.extract_squared_errors(application.metrics.read(spark)).select(
                "msg_offset"
            ),
        ]

    for after_failure, expected in zip(outputs(broken), outputs(steady)):
        assert_same_rows(
            collect_records(after_failure), collect_records(expected), 1e-7
        )
    assert broken.model.regression(spark).n == steady.feed.read(spark).count() > 0


def test_replayed_batches_change_neither_layers_nor_comparison(spark, built, tmp_path):
    def replayed(name, start):
        run_with_a_replayed_batch(spark, built, tmp_path / name, start, "fare_messages")

    def layers():
        root = str(tmp_path / "lake")
        replayed("lake", lambda raw: TopicLakehouse(root).start(spark, raw))
        main(["topic-layers", f"{root}/topics/fare_messages", root])
        sent = built.rows("fare_messages")
        assert_same_rows(collect_records(TopicLakehouse(root).bronze.read(spark)), sent)
        broken = (
            TopicLakehouse(root).quarantine.read(spark).filter("reason != 'incomplete'")
        )
        assert broken.count() == len(sent) - len(brute.parse_json_messages(sent))
        return spark.read.parquet(f"{root}/gold")

    def comparison():
        paths = str(tmp_path / "comparison"), str(tmp_path / "model")
        PriceModel.fit(read_table(spark, str(built.folder), "fares")).save(paths[1])
        replayed("comparison", lambda raw: ModelComparison(*paths).start(spark, raw))
        return ModelComparison(*paths).table.read(spark)

    cases = {
        layers: streams.stream_lakehouse_job,
        comparison: streams.stream_model_comparison_job,
    }
    with ThreadPoolExecutor(4) as pool:
        pairs = [
            (pool.submit(job), pool.submit(query, spark, str(built.folder)))
            for job, query in cases.items()
        ]
    for found, expected in pairs:
        assert_same_rows(
            collect_records(found.result()), collect_records(expected.result()), 1e-6
        )


def test_a_backlog_is_committed_in_ordered_steps_and_resumed(
    spark, built, monkeypatch, tmp_path
):
    monkeypatch.setattr(topics, "STEP_SPLITS_PER_CORE", 0.25)
    raw = FolderTopic(str(tmp_path / "raw"))
    encoded = FailOnceTopic(str(tmp_path / "encoded"))
    raw.publish(read_table(spark, str(built.folder), "fare_messages").repartition(4))
    with pytest.raises(StreamingQueryException, match="unreachable"):
        await_queries(
            StreamingEncoder(str(tmp_path / "state")).start(spark, raw, encoded)
        )
    assert len(list((tmp_path / "encoded").iterdir())) == 1
    await_queries(StreamingEncoder(str(tmp_path / "state")).start(spark, raw, encoded))

    steps = [
        spark.read.parquet(str(path))
        for path in sorted((tmp_path / "encoded").iterdir())
    ]
    offsets = [
        sorted(message["msg_offset"] for message in collect_records(step))
        for step in steps
    ]
    assert len(steps) == 4 and encoded.publications == 5
    assert all(earlier[-1] < later[0] for earlier, later in zip(offsets, offsets[1:]))
    expected = built.sql(streams_sql.ENCODED_OFFERS).to_pylist()
    assert_same_rows(
        collect_records(messages.unpack_envelopes(encoded.read(spark))), expected
    )


def test_a_job_that_needs_no_order_takes_a_backlog_by_bytes(
    spark, built, monkeypatch, tmp_path
):
    monkeypatch.setattr(folders, "BATCH_BYTES", 1)
    results = FolderTopic(str(tmp_path / "results"))
    job = AirlineCounts(str(tmp_path / "job"))
    results.publish(
        read_table(spark, str(built.folder), "result_messages").repartition(3)
    )
    await_queries(query := job.start(spark, results))
    assert query.lastProgress["batchId"] == 2
    expected = built.sql(monitoring_sql.AIRLINE_COUNTS).to_pylist()
    assert_same_rows(collect_records(job.table.read(spark)), expected)


@pytest.mark.parametrize(
    "job, state", [(FlightTrends, "flights"), (TopicHealth, "fingerprints")]
)
def test_one_more_message_adds_one_row_of_state(spark, built, tmp_path, job, state):
    def catch_up(arrivals):
        raw.publish(arrivals)
        await_queries(
            job(str(tmp_path)).start(spark, {"raw": raw} if job is TopicHealth else raw)
        )
        return {
            str(p): p.stat().st_mtime_ns for p in (tmp_path / state).rglob("*.parquet")
        }

    raw = FolderTopic(str(tmp_path / "raw"))
    before = catch_up(read_table(spark, str(built.folder), "fare_messages"))
    offer = json.dumps({"flight": "NEW-1", "days_left": 3, "price": 90})
    message = 2**62, "1", offer, datetime(2030, 1, 1)
    after = catch_up(create_local_df(spark, [message], MESSAGE_SCHEMA))
    assert before.items() < after.items()
    assert spark.read.parquet(*after.keys() - before.keys()).count() == 1


def test_flight_totals_survive_being_folded(spark, built, monkeypatch, tmp_path):
    monkeypatch.setattr(flights, "FOLD_BATCHES", 2)
    raw = FolderTopic(str(tmp_path / "raw"))
    for number, part in enumerate(deliveries(spark, built, "fare_messages", 5)):
        raw.publish(part)
        await_queries(FlightTrends(str(tmp_path)).start(spark, raw))
        if number == 2:
            delete_last_commit(tmp_path)
    trends = FlightTrends(str(tmp_path)).table.read(spark)
    assert_same_rows(
        collect_records(trends), built.sql(streams_sql.FLIGHT_TRENDS).to_pylist()
    )
    assert len(list(max((tmp_path / "flights").iterdir()).iterdir())) == 2


def test_a_running_stream_keeps_few_versions_and_a_small_summary(
    spark, built, tmp_path
):
    raw = FolderTopic(str(tmp_path / "raw"))
    job = FrequentFlights(str(tmp_path / "job"), counters=9)
    query = job.start(spark, raw, every="100 milliseconds")
    try:
        for part in deliveries(spark, built, "fare_messages", 5):
            raw.publish(part)
            query.processAllAvailable()
    finally:
        query.stop()
    assert len(list((tmp_path / "job" / "summary").glob("version=*"))) == 3
    offers = brute.parse_json_messages(built.rows("fare_messages"))
    sent = [f for _, offer in offers if (f := brute.text(offer, "flight")) is not None]
    reported = {
        row["flight"]: row for row in collect_records(job.report(spark, share=0.15))
    }
    assert {f for f in sent if sent.count(f) >= 0.15 * len(sent)} <= set(reported)
    for flight, row in reported.items():
        assert row["n_total"] == len(sent)
        assert 0 <= sent.count(flight) - row["n_estimate"] <= len(sent) / 10


def test_a_dictionary_keeps_its_codes_through_compactions_and_replays(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(CompactedTable, "SEGMENT_LIMIT", 2)

    def learn(*arrivals):
        others = (
            f"string(NULL) AS {name}"
            for name in CATEGORICAL_COLUMNS
            if name != "flight"
        )
        offers = create_local_df(spark, arrivals, "msg_offset bigint, flight string")
        entries = (
            StoredDictionary(str(tmp_path))
            .learn(offers.selectExpr("*", *others))
            .entries
        )
        return {entry["category"]: entry["code"] for entry in collect_records(entries)}

    assert learn((0, None)) == {}
    assert learn((1, "b"), (2, "a"), (3, "b")) == {"b": 0, "a": 1}
    # Only the entries that a batch needs come back, whatever else is stored.
    assert learn((5, "c"), (4, "a")) == {"a": 1, "c": 2}
    assert learn((7, "d"), (6, "e")) == learn((7, "d"), (6, "e")) == {"e": 3, "d": 4}
    stored = StoredDictionary(str(tmp_path)).entries(spark)
    assert [
        entry["category"] for entry in collect_records(stored.orderBy("code"))
    ] == list("baced")
    assert len({path.rsplit("/", 1)[0] for path in stored.inputFiles()}) == 2


def test_a_saved_position_overrides_the_starting_position(spark, built, tmp_path):
    raw = FolderTopic(str(tmp_path / "raw"))
    consumer = BatchAuditConsumer(str(tmp_path / "consumer"))
    backlog, later = deliveries(spark, built, "fare_messages", 2)
    raw.publish(backlog)
    await_queries(consumer.start(spark, raw, "latest"))
    raw.publish(later)
    await_queries(consumer.start(spark, raw, "earliest"))
    assert consumer.summary(spark).first().n_messages == later.count()


def test_a_large_capture_is_replayed_in_more_deliveries(spark, built, monkeypatch):
    monkeypatch.setattr(
        replay, "DELIVERY_MESSAGES", len(built.rows("metric_messages")) // 3
    )
    series = streams.error_series(spark, str(built.folder))
    assert len({file.split("/")[-2] for file in series.inputFiles()}) > 2
    assert_same_rows(
        collect_records(series), built.sql(streams_sql.ERROR_SERIES).to_pylist()
    )


def test_two_usable_messages_make_two_batches_wherever_they_lie(spark, tmp_path):
    envelope = json.dumps({"transformed": dict.fromkeys(brute.MESSAGE_FIELDS, 1)})
    sent = [(0, "{}"), (90, envelope), (91, envelope), (100, None)]
    rows = [(offset, "1", payload, datetime(2026, 1, 1)) for offset, payload in sent]
    create_local_df(spark, rows, MESSAGE_SCHEMA).write.parquet(
        table_path(tmp_path, "encoded_messages")
    )
    refitted = streams.stream_microbatch_refit(spark, str(tmp_path))
    assert_same_rows(
        collect_records(refitted), [(90, 90, 1, 1.0, 1.0), (91, 91, 2, 1.0, 1.0)]
    )


def test_screening_passes_on_exactly_what_it_does_not_set_aside(spark, built, tmp_path):
    raw = FolderTopic(str(tmp_path / "raw"))
    passed = FolderTopic(str(tmp_path / "passed"))
    quarantine = Quarantine(str(tmp_path / "quarantine"))
    raw.publish(read_table(spark, str(built.folder), "fare_messages"))
    await_queries(
        start_validation_stream(
            spark, raw, "raw", passed, quarantine, str(tmp_path / "state")
        )
    )
    sent = built.rows("fare_messages")
    objects = [
        message
        for message in sent
        if brute.parse_json_object(message["payload"]) is not None
    ]
    assert_same_rows(collect_records(passed.read(spark)), objects)
    assert quarantine.read(spark).count() == len(sent) - len(objects) > 0


def test_the_model_quarantines_every_message_that_it_cannot_learn_from(
    spark, built, tmp_path
):
    encoded = FolderTopic(str(tmp_path / "encoded"))
    model = OnlineModel(str(tmp_path / "model"))
    encoded.publish(read_table(spark, str(built.folder), "encoded_messages"))
    await_queries(model.start(spark, encoded))
    sent = built.rows("encoded_messages")
    complete = {offset for offset, _, _ in brute.parse_complete_envelopes(sent)}
    objects = dict(brute.parse_json_messages(sent))
    expected = [
        (message["msg_offset"], message["payload"], message["msg_offset"] in objects)
        for message in sent
        if message["msg_offset"] not in complete
    ]
    rejected = model.quarantine.read(spark)
    found = rejected.selectExpr("msg_offset", "payload", "reason = 'incomplete'")
    assert {row[2] for row in expected} == {True, False}
    assert_same_rows(collect_records(found), expected)


def test_kafka_records_become_messages_with_unique_offsets(spark):
    topic = open_topic("kafka://a:9092,b:9092/raw_data/3")
    assert topic == KafkaTopic("a:9092,b:9092", "raw_data", 3)
    received = create_local_df(
        spark, [(0, 5), (2, 5), (1, 6)], "partition int, offset bigint"
    ).selectExpr(
        "*",
        "binary('1') AS key",
        "binary('{}') AS value",
        "timestamp_seconds(60) AS timestamp",
    )
    expected = [
        (offset, "1", "{}", datetime(1970, 1, 1, 0, 1)) for offset in (15, 17, 19)
    ]
    assert_same_rows(collect_records(topic.as_messages(received)), expected)


class RecordedKafkaTopic(KafkaTopic):
    """Takes the connector's records from the folder that ``servers`` names, without a broker."""

    RECORDS = (
        "partition int, offset bigint, key binary, value binary, timestamp timestamp"
    )

    def subscribe(self, spark, *position, **order):
        return self.as_messages(
            spark.readStream.schema(self.RECORDS).parquet(self.servers)
        )


def test_the_latest_predictions_include_those_of_a_lagging_partition(spark, tmp_path):
    topic = RecordedKafkaTopic(str(tmp_path / "records"), "model_results", partitions=2)
    assert (
        topic.read_options(spark)["minPartitions"]
        == spark.sparkContext.defaultParallelism
    )
    results = (
        {"airline": "A", "true_value": n, "predicted_value": 0} for n in range(7)
    )
    for batch in ([(0, 500), (0, 501), (0, 502)], [(1, 0), (1, 1)], [(1, 2), (0, 503)]):
        rows = [
            (*place, b"1", json.dumps(next(results)).encode(), None) for place in batch
        ]
        create_local_df(spark, rows, topic.RECORDS).write.mode("append").parquet(
            topic.servers
        )
        job = LatestPredictions(str(tmp_path / "job"), count=3)
        await_queries(job.start(spark, topic))
    latest = job.table.read(spark).orderBy("recency")
    assert [row["true_value"] for row in collect_records(latest)] == [6, 5, 4]
