"""Streaming queries built from the batch operators."""

from rewardflow.streaming.balances import (
    publish_rewards,
    published_balances,
    run_rewards,
    stream_rewards,
    use_rocksdb_state,
)
from rewardflow.streaming.current import read_current_records, snapshot_current_records, stream_current_records
from rewardflow.streaming.intake import published_lines, quarantined_lines, read_drops, stream_intake
from rewardflow.streaming.lookup import answer_requests, read_answers, read_requests, stream_answers
from rewardflow.streaming.ledger import read_ledger, stream_ledger

__all__ = [
    "answer_requests",
    "publish_rewards",
    "published_lines",
    "quarantined_lines",
    "read_answers",
    "read_drops",
    "read_ledger",
    "read_requests",
    "published_balances",
    "read_current_records",
    "run_rewards",
    "snapshot_current_records",
    "stream_answers",
    "stream_current_records",
    "stream_intake",
    "stream_ledger",
    "stream_rewards",
    "use_rocksdb_state",
]
