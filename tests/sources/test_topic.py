import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from skytally.sources.topic import FolderTopic, KafkaTopic
from tests.building import at, make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows


def test_publishing_twice_assigns_unique_partition_offset_pairs(spark, tmp_path: Path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(spark.range(50).selectExpr("binary(string(id)) AS payload"))
    assert (
        topic.read().count()
        == topic.read().select("msg_partition", "msg_offset").distinct().count()
        == 100
    )


@pytest.fixture
def connector(spark, monkeypatch) -> dict:
    """Mock the Kafka connector to return one record and capture the options and DataFrame passed to it."""
    captured = {}
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = make_df(
        spark, schema, [(None, b"text", "flights", 2, 40, at("2023-01-10 07:00"))]
    )
    for reader_cls in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(
            reader_cls,
            "options",
            lambda self, **options: captured.update(options) or self,
        )
        monkeypatch.setattr(reader_cls, "load", lambda self: records_df)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda self, **options: captured.update(options, rows=self._df),
    )
    return captured


def test_kafka_records_are_mapped_to_message_schema(spark, connector):
    messages_df = KafkaTopic(
        spark, "broker:9092", "flights", {"startingOffsets": "latest"}
    ).stream()
    assert_rows_equal(messages_df, [(40, 2, at("2023-01-10 07:00"), b"text")])
    assert (
        connector.items()
        >= {"subscribe": "flights", "startingOffsets": "latest"}.items()
    )


def test_kafka_batch_read_always_starts_from_earliest_offsets(spark, connector):
    KafkaTopic(spark, "broker:9092", "flights", {"startingOffsets": "latest"}).read()
    assert connector["startingOffsets"] == "earliest"


def test_starting_offsets_determine_kafka_partition_assignment(spark, connector):
    KafkaTopic(spark, "broker:9092", "flights").stream({2: 40, 0: 7})
    assert "subscribe" not in connector
    assert json.loads(connector["assign"]) == {"flights": [0, 2]}
    assert json.loads(connector["startingOffsets"]) == {"flights": {"0": 7, "2": 40}}


def test_kafka_publish_omits_keys_and_requires_all_acks(spark, connector):
    KafkaTopic(spark, "broker:9092", "flights").publish(
        make_df(spark, "payload binary", [(b"text",)])
    )
    assert (
        connector.items()
        >= {"format": "kafka", "topic": "flights", "kafka.acks": "all"}.items()
    )
    assert (connector["rows"].columns, collect_sorted_rows(connector["rows"])) == (
        ["value"],
        [(b"text",)],
    )
