"""Tests for the CLI commands, run against local directories."""

from unittest.mock import patch

import pytest

from tests.support import (
    at,
    column,
    data_dir,
    write_input_file,
    messages,
    collect_tuples,
)
from tidemark import cli
from tidemark.sources.topics import FolderTopic
from tidemark.sources.versioned import VersionedTable

METER_ARGS = [
    "--schema=meter string, kwh double, read timestamp",
    "--keys=meter",
    "--time=read",
]


def make_meter_reading(second, extra=""):
    return f'{{"meter":"m1","kwh":2.5,"read":"{at(second).isoformat()}"{extra}}}'


def test_dedup_export_marks_and_upkeep_with_custom_schema(spark, tmp_path, capsys):
    raw_path = f"{tmp_path}/raw"
    clean_path = f"{tmp_path}/clean"

    def run_dedup(checkpoint, *extra_args):
        path_args = [
            "--quarantine",
            f"{tmp_path}/bad",
            "--checkpoint",
            f"{tmp_path}/{checkpoint}",
        ]
        topic_args = [
            "--source",
            raw_path,
            "--sink",
            clean_path,
            "--trigger",
            "available-now",
        ]
        cli.main(["dedup", *topic_args, *path_args, *METER_ARGS, *extra_args])

    write_input_file(
        messages(
            spark, *((n, n, make_meter_reading(t)) for n, t in enumerate([99, 10, 5]))
        ),
        raw_path,
    )
    run_dedup("first", "--rule", "strict", "--starting-offsets", '{"0": 1}')
    marks_path = f"{tmp_path}/marks"
    cli.main(
        [
            "export-marks",
            "--checkpoint",
            f"{tmp_path}/first",
            "--output",
            marks_path,
            *METER_ARGS,
        ]
    )
    assert collect_tuples(VersionedTable(spark, marks_path).read()) == [("m1", at(10))]

    write_input_file(
        messages(spark, (3, 3, make_meter_reading(11, ',"volts":230'))), raw_path
    )
    run_dedup(
        "second",
        "--marks",
        marks_path,
        "--starting-offsets",
        '{"0": 1}',
        "--extra-fields=volts int",
    )
    cli.main(["upkeep", "--topic", clean_path])
    assert len(capsys.readouterr().out.splitlines()) == 2
    assert column(FolderTopic(spark, clean_path).read(), "msg_value") == [
        b'{"meter":"m1","kwh":2.5,"read":"2025-03-03T00:00:10.000Z"}',
        b'{"meter":"m1","kwh":2.5,"read":"2025-03-03T00:00:11.000Z","volts":230}',
    ]


def test_backfill_from_archive(spark, tmp_path):
    raw_path, archive_path, clean_path = (
        f"{tmp_path}/{name}" for name in ("raw", "archive", "clean")
    )
    write_input_file(
        messages(spark, (1, 0, make_meter_reading(10)), (2, 1, make_meter_reading(10))),
        raw_path,
    )
    stream_args = ["--checkpoint", f"{tmp_path}/copy", "--trigger", "available-now"]
    cli.main(["archive", "--source", raw_path, "--output", archive_path, *stream_args])
    cli.main(["backfill", "--input", archive_path, "--output", clean_path, *METER_ARGS])
    assert column(spark.read.parquet(f"{clean_path}/readings"), "msg_offset") == [1]


def test_kafka_job_reads_credentials_from_environment(spark, monkeypatch, tmp_path):
    # These are dummy credentials.
    monkeypatch.setenv(cli.USERNAME_VARIABLE, "demo")
    monkeypatch.setenv(cli.PASSWORD_VARIABLE, "not-a-secret")
    topic_args = [
        "--source",
        "kafka://a:9093,b:9093/raw",
        "--sink",
        "kafka://a:9093/clean",
    ]
    path_args = ["--quarantine", f"{tmp_path}/bad", "--checkpoint", f"{tmp_path}/job"]
    with patch.object(cli, "start_dedup_job") as mock_start, patch.object(
        cli, "KafkaTopic"
    ) as mock_topic:
        cli.main(
            ["dedup", *topic_args, *path_args, "--sasl-mechanism", "SCRAM-SHA-256"]
        )
    _, servers, topic_name, client_config = mock_topic.call_args.args
    assert (servers, topic_name, client_config["sasl.mechanism"]) == (
        "a:9093,b:9093",
        "raw",
        "SCRAM-SHA-256",
    )
    assert mock_start.call_args.kwargs["trigger"] == "2 minutes"
    assert mock_start.call_args.kwargs["starting_offsets"] == "earliest"


@pytest.mark.parametrize(
    "option", ["--security-protocol=SASL_SSL", "--sasl-mechanism=PLAIN"]
)
def test_security_option_without_credentials_raises(
    spark, monkeypatch, tmp_path, option
):
    monkeypatch.delenv(cli.USERNAME_VARIABLE, raising=False)
    path_args = ["--output", f"{tmp_path}/archive", "--checkpoint", f"{tmp_path}/job"]
    with pytest.raises(ValueError, match=cli.USERNAME_VARIABLE):
        cli.main(["archive", "--source", "kafka://a:9093/raw", *path_args, option])


def test_replay_is_idempotent(spark, tmp_path):
    raw_path = f"{tmp_path}/raw"
    clean_path = f"{tmp_path}/clean"
    write_input_file(
        messages(
            spark, (1, 0, make_meter_reading(10)), (2, 500, make_meter_reading(9))
        ),
        raw_path,
    )
    path_args = ["--quarantine", f"{tmp_path}/bad", "--checkpoint", f"{tmp_path}/job"]
    for _ in range(2):
        cli.main(
            [
                "replay",
                "--input",
                raw_path,
                "--sink",
                clean_path,
                *path_args,
                *METER_ARGS,
            ]
        )
        assert FolderTopic(spark, clean_path).read().count() == 1


def test_kafka_options_and_spark_format_offsets_are_passed_to_job(spark, tmp_path):
    args = ["--quarantine", f"{tmp_path}/bad", "--checkpoint", f"{tmp_path}/job"]
    args += [
        "--sink",
        "kafka://a:9093/clean",
        "--kafka-option",
        "security.protocol=SSL",
    ]
    args += ["--starting-offsets", '{"raw": {"0": 23, "1": -2}}']
    with patch.object(cli, "start_dedup_job") as mock_start, patch.object(
        cli, "KafkaTopic"
    ) as mock_topic:
        cli.main(["dedup", "--source", "kafka://a:9093/raw", *args])
    assert [call.args[3] for call in mock_topic.call_args_list] == 2 * [
        {"security.protocol": "SSL"}
    ]
    assert mock_start.call_args.kwargs["starting_offsets"] == {0: 23, 1: -2}
    with pytest.raises(ValueError, match="only Kafka"):
        cli.main(["dedup", "--source", f"{tmp_path}/raw", *args])


def test_query_runs_by_name_and_rejects_unknown_name(spark, tmp_path):
    output_path = f"{tmp_path}/health"
    cli.main(
        [
            "query",
            "partition_health",
            "--data",
            data_dir("sf0.001"),
            "--output",
            output_path,
        ]
    )
    assert "missing_offsets" in spark.read.parquet(output_path).columns
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "--data", data_dir("sf0.001")])
