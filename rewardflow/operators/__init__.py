"""DataFrame operators: decoding, balances, ledgers, feeds, lookups, intake, reports."""

from rewardflow.operators.accrual import (
    all_grain_sums,
    balances,
    daily_rewards,
    monthly_rewards,
    key_by_day,
    key_by_month,
    key_by_period,
    period_balances,
    total_rewards,
)
from rewardflow.operators.decode import (
    decode_rewards,
    decode_transactions,
    require_date,
    transaction_points,
    with_points,
)
from rewardflow.operators.feeds import (
    encode_rewards,
    encode_transactions,
    latest,
    latest_rewards,
    latest_records,
    repeated_records,
)
from rewardflow.operators.ledger import rewards_ledger, running_balance
from rewardflow.operators.lookup import lookup_reward, lookup_rewards
from rewardflow.operators.quality import ISSUES, quality_report
from rewardflow.operators.reports import (
    active_accounts_per_day,
    balance_quantiles,
    busiest_keys,
    closing_balances,
    key_account_mismatches,
    keys_in_many_partitions,
    late_records,
    lateness_by_partition,
    monthly_key_balances,
    negative_balances,
    partition_positions,
    repeated_transaction_ids,
    top_keys_per_month,
    with_lateness,
)

__all__ = [
    "ISSUES",
    "active_accounts_per_day",
    "all_grain_sums",
    "balance_quantiles",
    "balances",
    "daily_rewards",
    "monthly_rewards",
    "busiest_keys",
    "closing_balances",
    "decode_rewards",
    "decode_transactions",
    "encode_rewards",
    "encode_transactions",
    "key_by_day",
    "key_by_month",
    "key_by_period",
    "key_account_mismatches",
    "keys_in_many_partitions",
    "late_records",
    "latest",
    "latest_rewards",
    "latest_records",
    "lateness_by_partition",
    "lookup_reward",
    "lookup_rewards",
    "monthly_key_balances",
    "negative_balances",
    "partition_positions",
    "period_balances",
    "quality_report",
    "repeated_records",
    "repeated_transaction_ids",
    "require_date",
    "rewards_ledger",
    "running_balance",
    "top_keys_per_month",
    "total_rewards",
    "transaction_points",
    "with_lateness",
    "with_points",
]
