"""Structured Streaming jobs that update the warehouse as files arrive.

Corrections can arrive weeks late and a new roll rewrites a product's entire history, so no stream uses
a watermark. Every batch handler is idempotent: replaying a micro-batch after a restart has no effect.
"""
