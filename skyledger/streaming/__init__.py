"""Tables updated incrementally from streams of staged loads and landed messages.

Observations can be revised days later and none may be dropped, so no watermark would be safe.
State is therefore stored in warehouse tables, partitioned by day, and micro-batch merges are
idempotent and order-independent.
"""
