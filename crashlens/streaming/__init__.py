"""Structured Streaming jobs over folders of incoming Parquet files.

Each job returns its configured writers, so the caller picks the trigger: `feed.start` runs one continuously, and
`feed.run_available_batches` processes the available data and stops. Checkpoints are kept in the job's store.
"""
