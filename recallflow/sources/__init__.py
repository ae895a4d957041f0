"""Readers and writers: stored tables, CSV files, raw batches, the warehouse and the topic."""
