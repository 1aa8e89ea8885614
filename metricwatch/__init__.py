"""Threshold alerting for host metrics, as Spark batch and streaming jobs."""

from metricwatch.rule import AlertRule
from metricwatch.schemas import SENTINEL, Sample

__all__ = ["SENTINEL", "AlertRule", "Sample"]
