"""candleworks: a Spark pipeline for one-second market candles.

Feed frames become keyed topic records, the topic lands in a Parquet lake
partitioned by 60-second close-time buckets with watermark-driven commits,
committed buckets load into an append-only raw table, deduplicated staging
and fact tables are kept current by incremental upserts, and reports give
24-hour volume share by symbol and category and five-minute volume.
"""

__version__ = "0.1.0"
