"""leadline: delivery lead time analytics on Spark.

Loads issue, commit, build and deployment feeds into per-tenant tables, joins them into
per-change milestones and lead time in hours, and keeps a per-issue figure current from a
mixed live event topic. Everything runs as DataFrame / Spark SQL / Structured Streaming plans.
"""

__version__ = "0.1.0"
