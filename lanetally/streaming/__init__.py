"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Sensor data can arrive days late, and a watermark would silently drop it. These jobs therefore keep their state in
tables instead of the state store. Each micro-batch appends partial aggregates that are merged on read, so its cost
depends only on its own size. Each commit records its batch number, so replaying a batch after a restart is idempotent.
"""
