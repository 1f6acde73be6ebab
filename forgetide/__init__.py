"""Batch and streaming analytics for the public activity feed of a code host, on Apache Spark."""

from forgetide.config import WindowSpec
from forgetide.session import build_session

__all__ = ["WindowSpec", "build_session"]
