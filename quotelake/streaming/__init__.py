"""Structured Streaming jobs.

Results are unaffected by redeliveries, restarts and late event times. No watermark is set, so late
messages are never dropped. `SilverStream` and `LateMessagesJob` depend on offset order and order
any backlog themselves; the other jobs accept batches in any order.
"""
