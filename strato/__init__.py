"""Weather-observation ingest and normalization on Apache Spark.

Locations are turned into provider requests, provider answers are checked and
reshaped into a JSON envelope, and raw envelope messages are normalized into
flat, typed observation rows.  Every step is a ``DataFrame -> DataFrame``
function that works on batch and streaming DataFrames alike; jobs that read
whole tables and write results live in :mod:`strato.plans` and
:mod:`strato.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
