"""eventide: event-time analytics on Spark.

Tumbling, sliding and session windows over sensor readings and recorded
stream logs, with watermark-aware handling of late and out-of-order data,
sessions that report early when a completion record arrives, and
Structured Streaming jobs that give the same answers as the batch jobs.
"""

__version__ = "0.1.0"
