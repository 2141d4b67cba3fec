"""emberlake: an event lakehouse on Spark.

JSON event envelopes arrive from a partitioned record log, ingest batches, file
drops and relational tables.  They are decoded and strictly validated, bad
records are set aside as dead letters, and the rest is refined through landing,
bronze, silver and gold zones.  Reports, quality checks, pipeline KPIs, alerts
and ad-hoc SQL are served from those zones.  Every transform is a
``DataFrame -> DataFrame`` function, so batch jobs and Structured Streaming
queries share the same logic.
"""
