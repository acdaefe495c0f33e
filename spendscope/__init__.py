"""spendscope: request-log observability and cloud-cost analytics on Apache Spark.

The library turns HTTP request logs into per-request enrichment (latency
percentiles, rolling cost z-scores, wasted spend, health status), per-service
reports, anomaly feeds and data-quality results.  Every function takes and
returns Spark DataFrames, so batch jobs, SQL users and Structured Streaming
micro-batches share the same code.
"""

__version__ = "0.1.0"
