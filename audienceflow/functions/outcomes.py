"""Classification of send results and membership answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Membership statuses that count as subscribed to the channel.
SUBSCRIBED_STATUSES = ["member", "administrator", "creator"]


def send_outcome(status: Column, error_code: Column) -> Column:
    """'blocked' for a forbidden send, else 'sent' or 'failed'."""
    return (F.when(error_code == "forbidden", "blocked")
            .when(status == "sent", "sent")
            .otherwise("failed"))


def is_subscribed(status: Column) -> Column:
    """True for a subscribed answer; false otherwise, including null."""
    return F.coalesce(status.isin(SUBSCRIBED_STATUSES), F.lit(False))


def reachable(is_active: Column, is_blocked: Column) -> Column:
    """The bot can still message the user: active and not blocked."""
    return F.coalesce(is_active & ~is_blocked, F.lit(False))
