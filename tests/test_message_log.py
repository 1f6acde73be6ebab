import pytest
from pyspark.sql import functions as F

from forgetide.operators.audits import find_offset_gaps
from forgetide.schemas import BINARY, LONG, MESSAGE_SCHEMA, make_schema
from forgetide.sources.message_log import (
    FileLog,
    KafkaTopic,
    from_kafka_records,
    open_log,
)
from tests.support import at, create_df, collect_sorted_rows


def test_segment_publish_is_ordered_and_idempotent(spark, tmp_path):
    log = FileLog(spark, str(tmp_path))
    batch_df = create_df(
        spark,
        [(2, b"b", b"2"), (3, b"c", b"3"), (1, b"a", b"1")],
        make_schema(n=LONG, key=BINARY, value=BINARY),
    )
    for _ in range(2):
        log.publish(batch_df.orderBy("n"), "first")
    assert len(list(tmp_path.glob("segment-*"))) == 1
    assert collect_sorted_rows(log.read(), "message_offset", "key") == [
        (0, b"a"),
        (1, b"b"),
        (2, b"c"),
    ]


def test_multi_partition_segment_preserves_order_without_offset_gaps(spark, tmp_path):
    log = FileLog(spark, str(tmp_path))
    ids_df = spark.range(40, numPartitions=4).filter("id NOT BETWEEN 8 AND 21")
    for segment in ("first", "second"):
        log.publish(
            ids_df.selectExpr("binary(string(id)) AS key", "binary('') AS value"),
            segment,
        )
    expected = [str(number).encode() for number in (*range(8), *range(22, 40))]
    assert collect_sorted_rows(log.read_segment("second"), "position", "key") == list(
        enumerate(expected, 1)
    )
    assert [
        key
        for *_, key in collect_sorted_rows(
            log.read(), "topic_partition", "message_offset", "key"
        )
    ] == 2 * expected
    assert find_offset_gaps(log.read()).isEmpty()


def test_open_log_selects_backend_from_uri(spark, tmp_path):
    assert isinstance(open_log(spark, str(tmp_path)), FileLog)
    assert isinstance(open_log(spark, "kafka://a:9092,b:9092/events"), KafkaTopic)
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_log(spark, "kafka://a:9092")


def test_kafka_writes_require_acks_and_reads_tolerate_data_loss(spark):
    topic = open_log(spark, "kafka://a:9092/events", {"kafka.security.protocol": "SSL"})
    connection_options = {
        "kafka.bootstrap.servers": "a:9092",
        "kafka.security.protocol": "SSL",
    }
    producer_options = {
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.retry.backoff.ms": "500",
    }
    consumer_options = {
        "subscribe": "events",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert topic.write_options() == {
        "topic": "events",
        **producer_options,
        **connection_options,
    }
    assert topic.read_options("latest") == {**consumer_options, **connection_options}
    with pytest.raises(ValueError, match="middle"):
        topic.read_options("middle")


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = spark.range(1).select(
        F.lit(3).alias("partition"),
        F.col("id").alias("offset"),
        F.lit("2024-01-01T12:00:00Z").cast("timestamp").alias("timestamp"),
        F.lit(b"k").alias("key"),
        F.lit(b"v").alias("value"),
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert collect_sorted_rows(messages_df) == [(3, 0, at("12:00"), b"k", b"v")]
