"""Structured Streaming jobs that update tables incrementally as files arrive.

No job uses a watermark, so late data is never dropped. Results are independent of arrival order
and of how the input is split into batches.
"""
