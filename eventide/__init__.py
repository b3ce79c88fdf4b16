"""eventide: event-stream analytics on Spark SQL and Structured Streaming.

Operators are plain functions from DataFrame to DataFrame. Each has a batch
form that audits a recorded log in arrival order and, where it applies, a
streaming form whose final result equals the batch one.
"""

__version__ = "0.1.0"
