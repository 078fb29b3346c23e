"""Deduplication of keyed event feeds on Spark, for tables and streams."""

from tidemark.feeds import Feed
from tidemark.operators.codec import SENSOR_PAYLOAD, Payload
from tidemark.operators.dedup import Rule, dedup, first_arrivals

__all__ = ["SENSOR_PAYLOAD", "Feed", "Payload", "Rule", "dedup", "first_arrivals"]
