"""Usage, alerts and analytics for household electricity meters, on Apache Spark."""

from kilowatch.rules import UsageRules
from kilowatch.session import build_session

__all__ = ["UsageRules", "build_session"]
