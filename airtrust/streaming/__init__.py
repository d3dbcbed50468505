"""Incremental Structured Streaming jobs. Each call processes the data that has arrived since the last run, then stops.

No job uses a watermark: the health layer exists to report late data, so late rows must never be dropped.
Each job keeps its checkpoint and tables in one folder. Batch writes are idempotent, so replaying a batch
after a failure gives the same result as processing it once.
"""
