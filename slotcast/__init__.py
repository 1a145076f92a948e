"""Measure and forecast video ad inventory and audience reach on Apache Spark."""

from slotcast.session import build_session
from slotcast.settings import Settings, Source

__all__ = ["Settings", "Source", "build_session"]
