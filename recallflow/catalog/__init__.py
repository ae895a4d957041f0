"""Ready-to-run jobs: each takes a Spark session and the folder holding the
tables (``practice_traces.parquet``, ``trace_messages.parquet``,
``object_listing.parquet``, ``review_requests.parquet``) and returns a
DataFrame. SQL constants beside them state the same results for
DuckDB over views of those tables.
"""
