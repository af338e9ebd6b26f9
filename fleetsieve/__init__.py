"""Turn unreliable vehicle telemetry into trustworthy tables with Spark."""

from fleetsieve.operators.classify import classify
from fleetsieve.operators.decode import decode
from fleetsieve.policy import Policy

__all__ = ["Policy", "classify", "decode"]
