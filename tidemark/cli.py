"""Command-line interface for ``spark-submit`` and ``python -m tidemark``."""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidemark.feeds import DEFAULT_BATCH_LENGTH
from tidemark.jobs.backfill import backfill
from tidemark.jobs.history import recover_marks
from tidemark.jobs.retention import (
    DEFAULT_RETENTION,
    MaintainedTopic,
    expire_and_compact,
)
from tidemark.operators.codec import SENSOR_PAYLOAD, Payload
from tidemark.operators.dedup import Rule
from tidemark.plans.catalog import named_queries
from tidemark.sources.kafka import (
    LOGIN_MODULES,
    SASL_PROTOCOLS,
    KafkaTopic,
    sasl_settings,
)
from tidemark.sources.outputs import marks_table, quarantine_table
from tidemark.sources.topics import FolderTopic, StartingOffsets, StoredTopic
from tidemark.streaming.dedup import replay_backlog, start_dedup_job
from tidemark.streaming.marks import read_checkpoint_watermarks
from tidemark.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER
from tidemark.streaming.transport import start_archiving, start_test_load

# Credentials are read from the environment to keep them out of the process list.
USERNAME_VARIABLE = "TIDEMARK_SASL_USERNAME"
PASSWORD_VARIABLE = "TIDEMARK_SASL_PASSWORD"

_KAFKA_SCHEME = "kafka://"
_TOPIC_HELP = f"{_KAFKA_SCHEME}HOST:PORT[,HOST:PORT]/TOPIC, or a folder"


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    # Recording a call site for every column expression would slow each micro-batch down.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    args.run(builder.getOrCreate(), args)


def _run_dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate one topic into another."""
    offsets = args.starting_offsets
    has_sentinel_offsets = (
        isinstance(offsets, dict) and min(offsets.values(), default=0) < 0
    )
    if has_sentinel_offsets and not args.source.startswith(_KAFKA_SCHEME):
        raise ValueError("only Kafka takes -2 and -1 for the two ends of a partition")
    payload = _build_payload(args)
    sink = _build_sink(spark, args)
    initial_marks = None
    if args.marks_from_sink:
        initial_marks = recover_marks(sink.read(), payload)
    elif args.marks:
        initial_marks = marks_table(spark, args.marks, payload.feed).read()
    start_dedup_job(
        _build_source(spark, args),
        sink,
        quarantine_table(spark, args.quarantine, payload.feed),
        args.checkpoint,
        starting_offsets=offsets,
        trigger=args.trigger,
        rule=args.rule,
        batch_length=timedelta(seconds=args.batch_seconds),
        payload=payload,
        initial_marks=initial_marks,
    ).awaitTermination()


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay a stored topic in bounded chunks, resuming where the previous run stopped."""
    payload = _build_payload(args)
    replay_backlog(
        StoredTopic(spark, args.input),
        _build_sink(spark, args),
        quarantine_table(spark, args.quarantine, payload.feed),
        args.checkpoint,
        f"{args.checkpoint}/steps",
        rule=args.rule,
        batch_length=timedelta(seconds=args.batch_seconds),
        payload=payload,
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate a stored topic in a single batch job."""
    backfill(
        spark,
        args.input,
        args.output,
        rule=args.rule,
        batch_length=timedelta(seconds=args.batch_seconds),
        payload=_build_payload(args),
    )


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive a topic to a date-partitioned folder."""
    source = _build_source(spark, args)
    start_archiving(
        source, args.output, args.checkpoint, trigger=args.trigger
    ).awaitTermination()


def _run_test_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish synthetic, out-of-order sensor readings."""
    start_test_load(
        spark,
        _build_sink(spark, args),
        args.checkpoint,
        rows_per_second=args.rows_per_second,
        sensors=args.sensors,
        seed=args.seed,
        trigger=args.trigger,
    ).awaitTermination()


def _run_export_marks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the high-water marks from a job's checkpoint to a marks table."""
    feed = _build_payload(args).feed
    marks_table(spark, args.output, feed).upsert(
        read_checkpoint_watermarks(spark, args.checkpoint, feed)
    )


def _run_maintenance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expire and compact a folder topic, and print the folders that may now be deleted."""
    retention = timedelta(days=args.retention_days)
    for folder in expire_and_compact(FolderTopic(spark, args.topic), retention):
        print(folder)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of tables."""
    result = named_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_source(
    spark: SparkSession, args: argparse.Namespace
) -> KafkaTopic | StoredTopic:
    options = dict(args.source_option)
    if args.source.startswith(_KAFKA_SCHEME):
        return _build_kafka_topic(
            spark, args, args.source, partitions=args.partitions, **options
        )
    return StoredTopic(spark, args.source, **options)


def _build_sink(
    spark: SparkSession, args: argparse.Namespace
) -> KafkaTopic | FolderTopic:
    if args.sink.startswith(_KAFKA_SCHEME):
        return _build_kafka_topic(spark, args, args.sink)
    if args.retention_days is None:
        return FolderTopic(spark, args.sink)
    return MaintainedTopic(spark, args.sink, timedelta(days=args.retention_days))


def _build_kafka_topic(
    spark: SparkSession, args: argparse.Namespace, uri: str, **options
) -> KafkaTopic:
    servers, _, topic = uri.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {_TOPIC_HELP}: {uri}")
    sasl_args = {"mechanism": args.sasl_mechanism, "protocol": args.security_protocol}
    sasl_overrides = {key: value for key, value in sasl_args.items() if value}
    client_config = {}
    if (
        sasl_overrides
        or USERNAME_VARIABLE in os.environ
        or PASSWORD_VARIABLE in os.environ
    ):
        credentials = os.environ.get(USERNAME_VARIABLE), os.environ.get(
            PASSWORD_VARIABLE
        )
        if None in credentials:
            raise ValueError(
                f"a login needs both {USERNAME_VARIABLE} and {PASSWORD_VARIABLE}"
            )
        client_config = sasl_settings(*credentials, **sasl_overrides)
    return KafkaTopic(
        spark, servers, topic, client_config | dict(args.kafka_option), **options
    )


def _build_payload(args: argparse.Namespace) -> Payload:
    schema = StructType.fromDDL(args.schema) if args.schema else SENSOR_PAYLOAD.schema
    payload = Payload(schema, tuple(args.keys), args.time)
    for field in StructType.fromDDL(args.extra_fields) if args.extra_fields else ():
        payload = payload.with_field(field.name, field.dataType)
    return payload.with_exact_times() if args.exact_times else payload


def _parse_starting_offsets(text: str) -> StartingOffsets:
    """Parse ``earliest``, ``latest`` or a JSON map of partition to offset.

    The map may be flat or, as in Spark's format, nested under the topic name.
    """
    if text in ("earliest", "latest"):
        return text
    offsets = dict(json.loads(text))
    if any(isinstance(value, dict) for value in offsets.values()):
        (offsets,) = offsets.values()
    return {int(partition): int(offset) for partition, offset in offsets.items()}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    job, source, sink, fields, rule = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    job.add_argument("--checkpoint", required=True, help="shared folder to resume from")
    job.add_argument("--sasl-mechanism", choices=LOGIN_MODULES, help="default: PLAIN")
    job.add_argument(
        "--security-protocol", choices=SASL_PROTOCOLS, help="default: SASL_SSL"
    )
    kv_kwargs = {
        "action": "append",
        "type": _parse_key_value,
        "default": [],
        "metavar": "NAME=VALUE",
    }
    job.add_argument(
        "--kafka-option", help="client setting, such as for TLS", **kv_kwargs
    )
    stream = argparse.ArgumentParser(add_help=False, parents=[job])
    stream.add_argument(
        "--trigger", default=DEFAULT_TRIGGER, help=f"interval, or {AVAILABLE_NOW}"
    )
    source.add_argument("--source", required=True, help=_TOPIC_HELP)
    source.add_argument(
        "--source-option", help="such as Spark's maxOffsetsPerTrigger", **kv_kwargs
    )
    source.add_argument(
        "--partitions", type=int, default=0, help="how many the Kafka topic has"
    )
    sink.add_argument("--sink", required=True, help=_TOPIC_HELP)
    sink.add_argument(
        "--retention-days", type=float, help="expire and compact a folder sink"
    )
    fields.add_argument(
        "--schema", help="payload fields as DDL, if not sensor readings"
    )
    fields.add_argument(
        "--keys", nargs="+", default=SENSOR_PAYLOAD.keys, help="sender fields"
    )
    fields.add_argument("--time", default=SENSOR_PAYLOAD.time, help="event time field")
    fields.add_argument(
        "--extra-fields", help="DDL of fields that never make a message invalid"
    )
    fields.add_argument(
        "--exact-times", action="store_true", help="publish microseconds"
    )
    rule.add_argument(
        "--rule", choices=[r.value for r in Rule], default=Rule.BATCHED.value
    )
    rule.add_argument(
        "--batch-seconds", type=float, default=DEFAULT_BATCH_LENGTH.total_seconds()
    )

    parser = argparse.ArgumentParser(
        prog="tidemark", description="Deduplicate keyed event feeds."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    dedup_cmd = add_command("dedup", _run_dedup, source, sink, stream, fields, rule)
    dedup_cmd.add_argument(
        "--quarantine", required=True, help="folder for invalid messages"
    )
    dedup_cmd.add_argument(
        "--starting-offsets",
        type=_parse_starting_offsets,
        default="earliest",
        help='earliest, latest, or JSON like {"0": 120, "1": 87}',
    )
    marks_group = dedup_cmd.add_mutually_exclusive_group()
    marks_group.add_argument(
        "--marks", help="marks table that a new checkpoint starts from"
    )
    marks_group.add_argument(
        "--marks-from-sink", action="store_true", help="rebuild lost marks"
    )

    replay_cmd = add_command("replay", _run_replay, sink, job, fields, rule)
    replay_cmd.add_argument("--input", required=True)
    replay_cmd.add_argument(
        "--quarantine", required=True, help="folder for invalid messages"
    )

    backfill_cmd = add_command("backfill", _run_backfill, fields, rule)
    backfill_cmd.add_argument("--input", required=True)
    backfill_cmd.add_argument("--output", required=True)

    add_command("archive", _run_archive, source, stream).add_argument(
        "--output", required=True
    )

    load_cmd = add_command("test-load", _run_test_load, sink, stream)
    load_cmd.add_argument("--rows-per-second", type=int, default=1)
    load_cmd.add_argument("--sensors", type=int, default=10)
    load_cmd.add_argument("--seed", type=int, default=0)

    export_cmd = add_command("export-marks", _run_export_marks, fields)
    export_cmd.add_argument("--checkpoint", required=True)
    export_cmd.add_argument("--output", required=True)

    maintenance_cmd = add_command("upkeep", _run_maintenance)
    maintenance_cmd.add_argument("--topic", required=True)
    maintenance_cmd.add_argument(
        "--retention-days", type=float, default=DEFAULT_RETENTION.days
    )

    query_cmd = add_command("query", _run_query)
    query_cmd.add_argument(
        "name", choices=sorted(named_queries()), metavar="NAME", help="%(choices)s"
    )
    query_cmd.add_argument("--data", required=True, help="folder that holds the tables")
    query_cmd.add_argument(
        "--output", help="new Parquet folder; without it, the first rows are shown"
    )
    return parser
