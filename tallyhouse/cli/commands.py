"""CLI subcommand handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import json
import time
from argparse import Namespace
from enum import IntEnum

from pyspark.sql import DataFrame

from tallyhouse.learning.learners import build_learners
from tallyhouse.models.dimensions import Calendar
from tallyhouse.models.graph import Models
from tallyhouse.plans.build import MART_TABLES, build_warehouse
from tallyhouse.plans.catalog import Catalog
from tallyhouse.plans.daily import get_mart_status, run_daily_batch
from tallyhouse.plans.load import load_delivery
from tallyhouse.quality.audits import AUDITS, FailureCounts, get_failure_counts
from tallyhouse.registry import QUERIES
from tallyhouse.session import get_session
from tallyhouse.sources.deliveries import SourceConfig
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.parquet import write_parquet
from tallyhouse.sources.warehouse import ANALYTICS, Sources, Warehouse, open_sources
from tallyhouse.streaming import monitoring
from tallyhouse.streaming.attribution import AttributionConsumer
from tallyhouse.streaming.consumer import EventConsumer
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.live import LIVE_TABLES, register_live_views
from tallyhouse.streaming.orders import OrderStatus
from tallyhouse.streaming.publisher import publish_orders
from tallyhouse.streaming.topics import FolderTopic, KafkaTopic, Topic


class ExitCode(IntEnum):
    """Process exit codes. Unexpected errors exit with 1 and usage errors with 2."""

    OK = 0
    LOAD_FAILED = 3
    CHECK_FAILED = 4


def daily(options: Namespace) -> ExitCode:
    """Load a day's CSV extracts, rebuild the warehouse and run the checks."""
    run = run_daily_batch(
        get_session(),
        options.extracts,
        options.warehouse,
        options.run_date,
        calendar=_build_calendar(options),
        strict=options.strict,
        source_list=_load_source_list(options),
    )
    if options.register:
        _register_tables(options)
    return (
        _report_findings(get_failure_counts(run.checks))
        if run.built
        else ExitCode.LOAD_FAILED
    )


def load(options: Namespace) -> ExitCode:
    """Load a day's CSV extracts into the raw layer."""
    warehouse = _get_warehouse(options)
    source_config = _load_source_list(options)
    load_results = load_delivery(
        warehouse, options.extracts, options.run_date, source_config
    )
    return (
        ExitCode.LOAD_FAILED
        if any(result.failed for result in load_results)
        else ExitCode.OK
    )


def build(options: Namespace) -> None:
    """Rebuild the dimensions, facts, marts and reports."""
    build_warehouse(
        _sources(options),
        _get_warehouse(options),
        options.only,
        calendar=_build_calendar(options),
        run_date=options.run_date,
        build_id=options.build_id,
        strict=options.strict,
    )
    if options.register:
        _register_tables(options)


def check(options: Namespace) -> ExitCode:
    """Run data quality checks and write the results to the audit tables."""
    warehouse = _get_warehouse(options)
    models = Models.from_folder(warehouse.spark, options.sources or warehouse.folder)
    failure_counts: FailureCounts = {}
    for name in options.audits:
        failure_counts |= AUDITS[name](models, warehouse)
    return _report_findings(failure_counts)


def publish(options: Namespace) -> None:
    """Publish the order fact table to the topic as lifecycle events."""
    publish_orders(_get_warehouse(options), _build_topic(options), options.limit)


def consume(options: Namespace) -> None:
    """Ingest and deduplicate events from the topic."""
    consumer_cls = AttributionConsumer if options.attribute else EventConsumer
    _stream(
        consumer_cls(_get_warehouse(options), options.group, options.strict), options
    )


def live(options: Namespace) -> None:
    """Stream updates from the topic into a live table, and print the table if the job ends."""
    job = LIVE_TABLES[options.table](_get_warehouse(options))
    if isinstance(job, OrderStatus):
        job.seed(Models(_sources(options)).int_orders)
    _stream(job, options)
    job.read().show(options.rows, truncate=False)


def monitor(options: Namespace) -> None:
    """Compare the landed events with the topic's current messages."""
    warehouse = _get_warehouse(options)
    landed = warehouse.source("landed_events")
    messages = _build_topic(options).read(warehouse.spark)
    if options.report == "lag":
        result = monitoring.compute_consumer_lag(messages, landed)
    elif options.report == "lineage":
        result = monitoring.trace_event_lineage(landed, messages)
    else:
        fct_orders = Models.from_warehouse(warehouse).fct_orders
        result = monitoring.reconcile_batch_and_stream(landed, messages, fct_orders)
    _show_or_write(result, options)


def train(options: Namespace) -> None:
    """Train a model on warehouse data and save it to a new folder."""
    learner = build_learners(options.cutoff)[options.model]
    examples = learner.stored_examples(Models(_sources(options)))
    learner.train(examples, options.model_folder)


def score(options: Namespace) -> None:
    """Score with a saved model, overwriting the table analytics.MODEL_scores."""
    learner = build_learners(options.cutoff)[options.model]
    scores = learner.score(
        learner.examples(Models(_sources(options))), options.model_folder
    )
    table = _get_warehouse(options).table(ANALYTICS, f"{options.model}_scores")
    table.replace(scores, model_folder=options.model_folder)


def refresh(options: Namespace) -> None:
    """Run named queries on the warehouse, each overwriting the table analytics.NAME."""
    warehouse = _get_warehouse(options)
    for name in options.names:
        warehouse.table(ANALYTICS, name).replace(
            QUERIES[name](warehouse.spark, warehouse.folder)
        )


def query(options: Namespace) -> None:
    """Run a named query, and print or store its result."""
    _show_or_write(QUERIES[options.name](get_session(), options.data), options)


def queries(_: Namespace) -> None:
    """List the named queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name}: {query_fn.__doc__}")


def sql(options: Namespace) -> None:
    """Refresh the warehouse's views in the catalog and, if a statement is given, run it."""
    _register_tables(options)
    if options.statement:
        register_live_views(_get_warehouse(options), options.prefix)
        get_session().sql(options.statement).show(options.rows, truncate=False)


def status(options: Namespace) -> None:
    """Show when each table was built, its size, and how many checks failed."""
    get_mart_status(_get_warehouse(options)).show(len(MART_TABLES), truncate=False)


def unused(options: Namespace) -> None:
    """List folders not referenced by any current table version. Nothing is deleted."""
    for folder in _get_warehouse(options).unused_folders():
        print(folder)


def _get_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(get_session(), options.warehouse)


def _sources(options: Namespace) -> Sources:
    return (
        open_sources(get_session(), options.sources)
        if options.sources
        else _get_warehouse(options)
    )


def _load_source_list(options: Namespace) -> SourceConfig:
    path = options.source_list
    config = json.loads(FileSystem(get_session(), path).read_text(path)) if path else {}
    return SourceConfig(**config)


def _register_tables(options: Namespace) -> None:
    Catalog(_get_warehouse(options), options.prefix).register_all(_sources(options))


def _build_calendar(options: Namespace) -> Calendar:
    return Calendar(*options.calendar)


def _build_topic(options: Namespace, batch_size: int | None = None) -> Topic:
    if options.brokers:
        return KafkaTopic(
            options.brokers, options.topic, batch_size, dict(options.kafka_option)
        )
    return FolderTopic(options.topic, batch_size)


def _stream(job: StreamJob, options: Namespace) -> None:
    poll_seconds = None if options.once else options.poll_seconds
    stream = job.start(_build_topic(options, options.batch_size), poll_seconds)
    try:
        # Poll instead of blocking in Spark so the connection stays free to stop the stream.
        while stream.isActive:
            time.sleep(0.2)
    except KeyboardInterrupt:
        stream.stop()
    else:
        stream.awaitTermination()


def _show_or_write(result: DataFrame, options: Namespace) -> None:
    if options.output:
        write_parquet(result, options.output)
    else:
        result.show(options.rows, truncate=False)


def _report_findings(failure_counts: FailureCounts) -> ExitCode:
    for audit_table, count in failure_counts.items():
        if count:
            print(f"FAIL {audit_table}: {count}")
    return ExitCode.CHECK_FAILED if any(failure_counts.values()) else ExitCode.OK
