"""Sinks for JSON messages. Each takes a DataFrame with string columns ``key`` and ``value``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

MessageSink = Callable[[DataFrame], None]


def folder_sink(location: str, mode: str = "errorifexists") -> MessageSink:
    """Return a sink that writes messages to a folder, one per line."""
    return lambda messages: messages.select("value").write.mode(mode).text(location)


def kafka_sink(bootstrap_servers: str, topic: str) -> MessageSink:
    """Return a sink that publishes to a Kafka topic from the executors. Requires Spark's Kafka connector."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    return lambda messages: messages.write.format("kafka").options(**options).save()
