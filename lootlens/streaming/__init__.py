"""Structured Streaming jobs that incrementally update stored tables as log files land.

Late data is always accepted, so there is no watermark. State that grows with the number of players is
therefore kept in stored tables rather than Spark's state store. Results do not depend on row order or
micro-batch boundaries, and replaying a batch after a failure is idempotent.
"""
