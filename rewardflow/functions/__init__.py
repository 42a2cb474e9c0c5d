"""Column expressions: points, balance keys, record times and JSON codecs."""

from rewardflow.functions.columns import (
    balance_key,
    day_of,
    key_text,
    lateness_seconds,
    month_of,
    period_key_text,
    period_of,
    points,
    position,
    utf8_text,
    wall_clock_seconds,
)
from rewardflow.functions.wire import (
    balance_is_valid,
    encode_balance,
    encode_transaction,
    or_fail,
    parse_payload,
    parse_once,
    transaction_is_valid,
)

__all__ = [
    "balance_is_valid",
    "balance_key",
    "day_of",
    "encode_balance",
    "encode_transaction",
    "key_text",
    "lateness_seconds",
    "month_of",
    "or_fail",
    "parse_payload",
    "parse_once",
    "period_key_text",
    "period_of",
    "points",
    "position",
    "transaction_is_valid",
    "utf8_text",
    "wall_clock_seconds",
]
