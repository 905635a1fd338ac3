"""Structured Streaming jobs that ingest new files and keep a warehouse table up to date.

Each job takes a streaming DataFrame, usually from ``feeds.read_parquet_stream``, and returns its running query. Without
``every`` it processes the available files and stops; with a trigger interval such as ``"5 minutes"`` it runs until
stopped. The checkpoint is stored with the table, so restarting on the same warehouse resumes the job without losing or
duplicating rows.

No job sets a watermark, because rows may arrive weeks late and must still be included.
"""
