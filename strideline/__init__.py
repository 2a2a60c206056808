"""strideline: wearable-health analytics on Spark.

Turns landed vendor payloads (activities, heart rate, sleep, daily totals,
stress, body composition) into typed staging tables, rolls them up per user
and day, scores each day with heuristic (non-medical) fitness measures, and
serves dashboards, insights and data-quality reports for many users at once,
in batch or incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
