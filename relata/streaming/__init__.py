"""Streaming versions of the marketplace jobs (Structured Streaming, restartable)."""

from relata.streaming.jobs import (
    bid_leader_updates,
    purchases_per_day_updates,
    stream_bid_leaders,
    stream_new_usernames,
    stream_purchases_per_day,
    stream_quarantine_source_rows,
    username_updates,
)

__all__ = [
    "bid_leader_updates",
    "purchases_per_day_updates",
    "stream_bid_leaders",
    "stream_new_usernames",
    "stream_purchases_per_day",
    "stream_quarantine_source_rows",
    "username_updates",
]
