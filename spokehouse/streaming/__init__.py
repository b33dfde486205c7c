"""Structured Streaming jobs that update tables as files arrive.

Feed data can be late, duplicated or out of order. A watermark would drop rows depending on
arrival order, so these jobs determine lateness from each row's own timestamps and use idempotent,
order-independent merges. This also makes a micro-batch safe to replay after a failure.
"""
