"""Streaming queries that keep warehouse tables up to date.

No query uses a watermark, because late records are corrections and must never be dropped. Spark may
replay a micro-batch after a restart, so every sink is idempotent.
"""
