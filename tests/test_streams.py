"""Test streaming job correctness across micro-batches, crashes, restarts and out-of-order data."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.joins import prefilter
from tallyhouse.plans.catalog import Catalog
from tallyhouse.plans.load import initialize_raw_layer, load_delivery
from tallyhouse.session import create_summary_df
from tallyhouse.sources.table import Part, Table
from tallyhouse.sources.warehouse import MARTS
from tallyhouse.sql_definitions import build_sql_definition
from tallyhouse.streaming import queries, sinks
from tallyhouse.streaming.attribution import AttributionConsumer
from tallyhouse.streaming.consumer import EventConsumer
from tallyhouse.streaming.delivery_times import DeliveryTimes, join_new_milestones
from tallyhouse.streaming.horizon import HorizonDeduplicator
from tallyhouse.streaming.orders import OrderState, OrderStatus, OverdueOrders
from tallyhouse.streaming.topics import FolderTopic, replay_topic
from tallyhouse.streaming.totals import DailyCustomers, EventTypeCounts, RevenueByState
from tests.messages import day, event_id, create_messages_df, payload, send_payloads
from tests.support import (
    assert_matches_definition,
    rows_of,
    count_scanned_rows,
    run_sql,
    write_files,
)


@pytest.fixture
def topic(tmp_path):
    folder = tmp_path / "topic"
    folder.mkdir()
    return FolderTopic(str(folder), max_files_per_batch=1)


def crash_before_checkpoint_commit(job, topic, batch_number):
    """Run a job and fail it after the given batch is written but before its checkpoint commit."""
    original_store = job.store

    def store_then_crash(batch):
        original_store(batch)
        if batch.number == batch_number:
            raise RuntimeError("made-up crash")

    job.store = store_then_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up(topic)


def test_restart_replays_only_uncommitted_batch_without_duplicates(
    spark, warehouse, topic
):
    send_payloads(spark, topic, payload(1))
    send_payloads(spark, topic, payload(2), "bad{", "bad{")
    crash_before_checkpoint_commit(EventConsumer(warehouse), topic, batch_number=1)
    consumer = EventConsumer(warehouse)
    rows_before_restart = rows_of(consumer.read())

    send_payloads(
        spark, topic, payload(1, value=99), payload(2, value=99), payload(3), at=400
    )
    query = consumer.start(topic, poll_seconds=None)
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [1, 2]
    assert rows_of(consumer.read())[:2] == rows_before_restart
    assert consumer.read().filter("ingested_at IS NOT NULL").count() == 3
    assert rows_of(consumer.quarantine.read(), "kafka_offset") == [(2,), (3,)]

    version = consumer.table.current()
    send_payloads(spark, topic, payload(3), at=401)
    consumer.catch_up(topic)
    consumer.catch_up(topic)
    assert consumer.table.current() == version
    assert not consumer.table.unused_folders()


def test_new_consumer_group_rereads_topic_and_inserts_only_missing_events(
    spark, warehouse, topic
):
    send_payloads(spark, topic, payload(1), "")
    EventConsumer(warehouse).catch_up(topic)
    send_payloads(spark, topic, payload(2))
    new_consumer = EventConsumer(warehouse, group="again")
    new_consumer.catch_up(topic)
    assert rows_of(new_consumer.read_with_origin(), "event_id", "is_new") == [
        (event_id(1), False),
        (event_id(2), True),
    ]
    assert new_consumer.quarantine.read().count() == 1


def test_strict_consumer_does_not_advance_past_invalid_message(spark, warehouse, topic):
    send_payloads(spark, topic, payload(1))
    send_payloads(spark, topic, payload(2), "{}")
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="missing_field at partition 0, offset 2"
        ):
            EventConsumer(warehouse, strict=True).catch_up(topic)
    assert EventConsumer(warehouse).read().count() == 1
    assert EventConsumer(warehouse).catch_up(topic).count() == 2


def test_running_job_processes_new_messages(spark, warehouse, topic):
    job = EventTypeCounts(warehouse)
    query = job.start(topic, poll_seconds=0.2)
    try:
        for event_number in (1, 2):
            send_payloads(spark, topic, payload(1), payload(event_number))
            query.processAllAvailable()
            assert rows_of(job.read(), "total", "total_value") == [
                (event_number, Decimal(10 * event_number))
            ]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("job_type", "definition"),
    [(OrderState, "stream_order_state"), (DeliveryTimes, "stream_delivery_times")],
)
def test_live_tables_above_merge_threshold_recover_from_crash(
    awkward, awkward_data, warehouse, tmp_path, monkeypatch, job_type, definition
):
    monkeypatch.setattr(sinks, "ALWAYS_MERGED_ROWS", 0)
    monkeypatch.setattr(sinks, "MAX_APPENDED_PARTS", 2)
    messages_df = awkward.sources.source("order_event_topic")
    topic = replay_topic(messages_df, str(tmp_path / "t"), batches=4)
    crash_before_checkpoint_commit(job_type(warehouse), topic, batch_number=2)
    assert_matches_definition(
        job_type(warehouse).catch_up(topic), definition, awkward_data
    )


def test_crash_between_table_commits_does_not_duplicate_pairs(spark, warehouse, topic):
    send_payloads(spark, topic, payload(1, "order_delivered", at=5), payload(2, at=1))
    job = DeliveryTimes(warehouse)
    job.declare()
    job.milestones.publish = None
    with pytest.raises(StreamingQueryException):
        job.catch_up(topic)
    assert job.read().count() == 1

    send_payloads(spark, topic, payload(3, at=3), at=900)
    assert rows_of(DeliveryTimes(warehouse).catch_up(topic), "days_to_deliver") == [
        (2.0,),
        (4.0,),
    ]


@pytest.mark.parametrize("job_type", [EventConsumer, DeliveryTimes, RevenueByState])
def test_reused_batch_is_computed_only_once(spark, awkward, warehouse, topic, job_type):
    warehouse.table(MARTS, "dim_customers").replace(awkward.dim_customers)
    EventConsumer(warehouse).table.replace(awkward.sources.source("landed_events"))
    send_payloads(spark, topic, payload(1), payload(2))
    send_payloads(spark, topic, payload(3, "order_delivered"), payload(4), "bad{")
    query = job_type(warehouse).start(topic, poll_seconds=None)
    query.awaitTermination()
    assert [progress.sources[0].numInputRows for progress in query.recentProgress] == [
        2,
        3,
    ]
    updated_counts = [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ]
    # The consumer's state is seeded with five previously landed IDs, including events 1 and 3.
    assert updated_counts == ([6, 2] if job_type is EventConsumer else [2, 2])


def test_state_store_contains_only_deduplication_keys(spark, warehouse, topic):
    send_payloads(spark, topic, payload(1), "bad{")
    consumer = EventConsumer(warehouse)
    consumer.catch_up(topic)
    state_df = spark.read.format("statestore").load(consumer.checkpoint)
    assert rows_of(state_df, "key.identity") == [("0:1",), (event_id(1),)]
    assert [dtype for _, dtype in state_df.select("value.*").dtypes] == ["void"]


def test_later_batches_do_not_reread_existing_events_or_dimension(
    spark, awkward, warehouse, topic
):
    dimension = warehouse.table(MARTS, "dim_customers")
    consumer = EventConsumer(warehouse)
    dimension.replace(awkward.dim_customers)
    consumer.table.replace(awkward.sources.source("landed_events"))
    static_files = dimension.read().inputFiles() + consumer.read().inputFiles()
    revenue_job = RevenueByState(warehouse)
    send_payloads(spark, topic, payload(1), payload(2))
    streams = [job.start(topic, poll_seconds=0.2) for job in (consumer, revenue_job)]
    try:
        for stream in streams:
            stream.processAllAvailable()
        for file in static_files:
            Path(urlparse(file).path).write_text(
                "corrupted on purpose, so that any read fails"
            )
        send_payloads(spark, topic, payload(3), payload(4))
        for stream in streams:
            stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()
    assert consumer.table.current().rows == 5 + 2
    assert rows_of(revenue_job.read(), "placed_events") == [(4,)]


def test_very_late_event_does_not_trigger_full_milestone_scan(
    spark, warehouse, topic, monkeypatch
):
    job = DeliveryTimes(warehouse)
    job.milestones.replace(
        spark.range(0, 600_000, numPartitions=1).selectExpr(
            "'other' AS order_id",
            "true AS is_placed",
            "string(id) AS event_id",
            "localtimestamp() AS time",
            "id DIV 1000 AS period",
        )
    )
    scanned_row_counts = []

    def prefilter_spy(candidates_df, *args):
        scanned_row_counts.append(count_scanned_rows(candidates_df))
        return prefilter(candidates_df, *args)

    monkeypatch.setattr("tallyhouse.streaming.delivery_times.prefilter", prefilter_spy)
    send_payloads(spark, topic, payload(1), payload(2, at=-17_000))
    job.catch_up(topic)
    assert 0 < sum(scanned_row_counts) <= 60_000


def test_registered_views_stay_current_after_ingestion_compaction_and_loads(
    spark, warehouse, topic, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_APPENDED_PARTS", 2)
    monkeypatch.setattr(sinks, "READER_GRACE", timedelta())
    consumer = EventConsumer(warehouse)
    consumer.declare()
    initialize_raw_layer(warehouse)
    Catalog(warehouse, "live_").register_models(warehouse)

    query = consumer.start(topic, poll_seconds=0.2)
    try:
        for event_number in (1, 2, 3):
            send_payloads(spark, topic, payload(event_number))
            query.processAllAvailable()
            assert spark.table("live_staging.stg_order_events").count() == event_number
    finally:
        query.stop()
    assert (
        len(consumer.table.current().parts) == 2 and not consumer.table.unused_folders()
    )

    for seller_id in ("s1", "s2"):
        delivery = write_files(
            tmp_path / seller_id, {"raw_sellers.csv": f"h\n{seller_id},1,a,AA\n"}
        )
        load_delivery(warehouse, delivery, day(0).date())
        assert rows_of(spark.table("live_staging.stg_sellers"), "seller_id") == [
            (seller_id,)
        ]


def test_attributions_recover_from_crash_and_preserve_landing_schema(
    spark, warehouse, topic
):
    for entity in ("seller", "product"):
        dim_df = create_summary_df(
            spark, [("a", "key")] * 2, f"{entity}_id string, {entity}_sk string"
        )
        warehouse.table(MARTS, f"dim_{entity}s").replace(dim_df)
    send_payloads(
        spark,
        topic,
        payload(1, seller_id="a", product_id=7),
        payload(2, seller_id=None),
    )
    crash_before_checkpoint_commit(
        AttributionConsumer(warehouse), topic, batch_number=0
    )
    send_payloads(
        spark,
        topic,
        payload(2, seller_id="a"),
        payload(3, seller_id="", product_id="a"),
    )
    consumer = AttributionConsumer(warehouse)
    landed_df = consumer.catch_up(topic)
    assert (landed_df.count(), landed_df.columns) == (3, EventConsumer.columns.names)
    assert rows_of(consumer.attributions.read().drop("event_type", "order_id")) == [
        (event_id(1), "a", None, "key", None),
        (event_id(3), "", "a", None, "key"),
    ]


@pytest.fixture
def attributing(spark, warehouse):
    for entity in ("seller", "product"):
        dim_rows = [("a", entity), ("a", entity), (None, "nobody")]
        dim_df = create_summary_df(
            spark, dim_rows, f"{entity}_id string, {entity}_sk string"
        )
        warehouse.table(MARTS, f"dim_{entity}s").replace(dim_df)
    return AttributionConsumer(warehouse)


def test_storing_batch_triggers_no_spark_jobs_except_writes(
    spark, attributing, topic, monkeypatch
):
    # All messages, including the malformed one, are synthetic test data.
    send_payloads(
        spark, topic, payload(1, seller_id="a", product_id="a"), payload(2), "bad{"
    )
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    original_store = attributing.store
    write_targets, extra_job_counts = [], []

    def fake_write_part(table, df, writer):
        write_targets.append(table)
        return Part("unwritten", 0, writer)

    def store_spy(batch):
        job_count_before = scheduler.numTotalJobs()
        original_store(batch)
        extra_job_counts.append(scheduler.numTotalJobs() - job_count_before)

    monkeypatch.setattr(Table, "write_part", fake_write_part)
    attributing.store = store_spy
    attributing.catch_up(topic)
    assert (len(write_targets), extra_job_counts) == (3, [0])


def test_empty_batch_output_leaves_no_part_folder(spark, attributing, topic):
    # All messages, including the malformed ones, are synthetic test data.
    send_payloads(
        spark, topic, None, "bad{", payload(1, seller_id="a", total_value="ten")
    )
    send_payloads(spark, topic, payload(2, seller_id=None), payload(2, seller_id="a"))
    send_payloads(spark, topic, payload(2, product_id="a"))
    send_payloads(
        spark,
        topic,
        payload(3, product_id="a"),
        payload(4, seller_id="a", product_id="b"),
    )
    attributing.catch_up(topic)
    assert rows_of(attributing.attributions.read().drop("event_type", "order_id")) == [
        (event_id(3), None, "a", None, "product"),
        (event_id(4), "a", "b", "seller", None),
    ]
    tables = (attributing.table, attributing.quarantine, attributing.attributions)
    assert [[part.rows for part in table.current().parts] for table in tables] == [
        [1, 2],
        [3],
        [2],
    ]
    assert not any(table.unused_folders() for table in tables)


def test_batch_is_stored_after_cache_eviction(spark, warehouse, topic):
    send_payloads(spark, topic, payload(1), payload(1, value=99))
    send_payloads(spark, topic, payload(1, value=99), payload(2), "bad{")
    consumer = EventConsumer(warehouse)
    original_store = consumer.store

    def clear_cache_then_store(batch):
        spark.catalog.clearCache()
        original_store(batch)

    consumer.store = clear_cache_then_store
    landed_df = consumer.catch_up(topic)
    assert rows_of(landed_df, "event_id", "total_value") == [
        (event_id(1), 10),
        (event_id(2), 10),
    ]
    assert consumer.quarantine.read().count() == 1


def test_milestone_join_is_time_bounded_for_skewed_order_key(spark):
    # A cross join of these placed and delivered events would take over a billion comparisons.
    milestones_df = spark.range(100_000).selectExpr(
        "'busy' AS order_id",
        "id % 2 = 0 AS is_placed",
        "string(id) AS event_id",
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(int(id * 20)) AS time",
        "id * 20 DIV 30 AS period",
    )
    pairs_df = join_new_milestones(
        milestones_df.filter("id % 3 = 0"), milestones_df.filter("id % 3 != 0")
    )
    new_pair_count = sum(n % 3 == 0 or (n + 1) % 3 == 0 for n in range(0, 100_000, 2))
    assert rows_of(pairs_df.groupBy("days_to_deliver").count()) == [
        (20.0, new_pair_count)
    ]


def test_small_parts_are_compacted_without_changing_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_APPENDED_PARTS", 4)
    table = warehouse.table(MARTS, "numbers")
    table.declare("id bigint")
    batch_sizes = [100, 1, 1, 1, 1, 1]
    for batch_number, batch_size in enumerate(batch_sizes):
        df = spark.range(batch_size)
        sinks.append_batch(
            table, sinks.MicroBatch(df, batch_size, "stream", batch_number), df
        )
    assert [part.rows for part in table.current().parts] == [100, 3, 2]
    assert table.current().parts[0] == table.history()[1].parts[0]
    assert table.read().count() == sum(batch_sizes)


def test_totals_reject_new_checkpoint_to_prevent_double_counting(
    spark, warehouse, topic
):
    send_payloads(spark, topic, payload(1))
    job = DailyCustomers(warehouse)
    job.catch_up(topic)
    job.checkpoint += "-lost"
    with pytest.raises(StreamingQueryException, match="count events twice"):
        job.catch_up(topic)
    assert rows_of(job.read()) == [(day(0).date(), 1, 1)]


def test_order_becomes_overdue_and_is_cleared_by_late_event(spark, warehouse, topic):
    job = OverdueOrders(warehouse)
    send_payloads(spark, topic, payload(1), at=7)
    assert job.catch_up(topic).isEmpty()
    send_payloads(spark, topic, "only moves the clock", at=8)
    assert rows_of(job.catch_up(topic)) == [("o1", day(0), day(7), None)]
    send_payloads(spark, topic, payload(2, "order_shipped", at=7), at=60)
    assert job.catch_up(topic).isEmpty()


def test_redeliveries_advance_stream_time_without_rereading_topic(
    spark, warehouse, topic
):
    send_payloads(spark, topic, payload(1))
    duplicates = [
        (offset, 0, day(at), payload(1, at=5))
        for offset, at in [(1, 3), (2, 8), (3, 4)]
    ]
    topic.append(create_messages_df(spark, duplicates), files=1)
    job = OverdueOrders(warehouse)
    query = job.start(topic, poll_seconds=None)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 3]
    assert rows_of(job.read()) == [("o1", day(0), day(7), None)]


def test_revenue_uses_current_dimension_version_for_each_batch(spark, warehouse, topic):
    job = RevenueByState(warehouse)
    for event_number, state in enumerate(["AA", "BB"]):
        schema = "customer_sk string, customer_state string"
        customer_df = create_summary_df(spark, [("someone", state)], schema)
        warehouse.table(MARTS, "dim_customers").replace(customer_df)
        send_payloads(spark, topic, payload(event_number))
        job.catch_up(topic)
    assert rows_of(job.read(), "customer_state", "placed_events") == [
        ("AA", 1),
        ("BB", 1),
    ]


def test_reseeding_order_status_preserves_processed_events(spark, warehouse, topic):
    def create_orders_df(*orders):
        return create_summary_df(spark, orders, "order_id string, order_status string")

    job = OrderStatus(warehouse)
    job.seed(create_orders_df(("o1", "approved")))
    send_payloads(
        spark, topic, payload(1, "order_shipped"), payload(2, "order_shipped", "o2")
    )
    assert rows_of(job.catch_up(topic)) == [
        ("o1", "approved", "shipped", "updated"),
        ("o2", None, "shipped", "inserted"),
    ]
    job.seed(create_orders_df(("o1", "canceled"), ("o2", "invoiced")))
    assert rows_of(job.catch_up(topic)) == [
        ("o1", "canceled", "canceled", "unchanged"),
        ("o2", "invoiced", "shipped", "updated"),
    ]


def test_horizon_dedup_evicts_expired_ids_without_dropping_late_events(
    spark, warehouse, topic
):
    send_payloads(spark, topic, payload(1), payload(1), at=0)
    send_payloads(spark, topic, payload(1), at=0.999)
    send_payloads(spark, topic, payload(2), at=10)
    crash_before_checkpoint_commit(
        HorizonDeduplicator(warehouse), topic, batch_number=2
    )
    query = HorizonDeduplicator(warehouse).start(topic, poll_seconds=None)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1

    send_payloads(spark, topic, payload(3), payload(3), at=2)
    send_payloads(spark, topic, payload(1), at=11)
    output_df = HorizonDeduplicator(warehouse).catch_up(topic)
    assert rows_of(output_df, "event_id") == [
        (event_id(number),) for number in (1, 1, 2, 3)
    ]


def test_horizon_dedup_removes_duplicates_from_lagging_partition(
    spark, warehouse, topic
):
    send_payloads(spark, topic, payload(1), at=10)
    for event_number, at in [(2, 2), (2, 2.01), (3, 8.99), (3, 9.01)]:
        send_payloads(spark, topic, payload(event_number), at=at)
    output_df = HorizonDeduplicator(warehouse).catch_up(topic)
    assert rows_of(output_df, "event_id") == [
        (event_id(event_number),) for event_number in (1, 2, 3)
    ]


def test_horizon_dedup_emits_duplicates_only_after_one_day(spark, medium_data):
    _, expected = run_sql(
        medium_data,
        f"""SELECT event_id, list(appended_at ORDER BY appended_at)
            FROM ({build_sql_definition("decoded_messages")}) WHERE reason IS NULL GROUP BY ALL""",
    )
    output_df = queries.stream_dedup_horizon(spark, medium_data)
    rows_by_id = {row.event_id: row for row in output_df.collect()}
    assert len(rows_by_id) == len(expected)
    for expected_id, timestamps in expected:
        past_horizon_count = sum(
            (timestamp - timestamps[0]).days >= 1 for timestamp in timestamps
        )
        assert rows_by_id[expected_id].messages == len(timestamps)
        assert 1 <= rows_by_id[expected_id].copies <= 1 + past_horizon_count


def test_monitoring_results_are_sorted(spark, awkward_data):
    latest_events = queries.latest_landed_events(spark, awkward_data).collect()
    assert [row.event_id for row in latest_events] == [
        event_id(50),
        event_id(51),
        "not a uuid",
        event_id(3).upper(),
        event_id(1),
    ]
    event_counts = queries.landed_event_counts(spark, awkward_data).collect()
    assert [row.total for row in event_counts] == [2, 2, 1]
