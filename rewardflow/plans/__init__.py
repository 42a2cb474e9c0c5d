"""The named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.

``JOBS`` maps each job name to its function; ``python -m rewardflow`` runs one.
"""

from rewardflow.plans import audits, balances, feeds, landing, repairs, reports, streams

JOBS = {
    "transaction_points": balances.transaction_points,
    "key_by_day": balances.key_by_day,
    "key_by_month": balances.key_by_month,
    "total_points": balances.total_points,
    "daily_points": balances.daily_points,
    "monthly_points": balances.monthly_points,
    "total_points_backfill": balances.total_points_backfill,
    "daily_points_backfill": balances.daily_points_backfill,
    "monthly_points_backfill": balances.monthly_points_backfill,
    "lifetime_total_points": balances.lifetime_total_points,
    "total_points_as_of": balances.total_points_as_of,
    "negative_balances": balances.negative_balances,
    "grain_reconciliation": balances.grain_reconciliation,
    "balance_lookup": balances.balance_lookup,
    "monthly_top_accounts": balances.monthly_top_accounts,
    "daily_closing_balances": balances.daily_closing_balances,
    "total_points_quantiles": balances.total_points_quantiles,
    "total_ledger": balances.total_ledger,
    "daily_ledger": balances.daily_ledger,
    "monthly_ledger": balances.monthly_ledger,
    "busiest_keys": reports.busiest_keys,
    "daily_active_accounts": reports.daily_active_accounts,
    "daily_active_accounts_approx": reports.daily_active_accounts_approx,
    "lateness_quantiles": reports.lateness_quantiles,
    "late_expenses": reports.late_expenses,
    "expense_quality_report": reports.expense_quality_report,
    "key_account_mismatch": reports.key_account_mismatch,
    "duplicate_transactions": reports.duplicate_transactions,
    "keys_in_many_partitions": reports.keys_in_many_partitions,
    "partition_positions": reports.partition_positions,
    "archive_overlap": reports.archive_overlap,
    "encode_total_points": feeds.encode_total_points,
    "encode_daily_points": feeds.encode_daily_points,
    "encode_monthly_points": feeds.encode_monthly_points,
    "decode_total_points": feeds.decode_total_points,
    "decode_daily_points": feeds.decode_daily_points,
    "decode_monthly_points": feeds.decode_monthly_points,
    "latest_total_points": feeds.latest_total_points,
    "latest_daily_points": feeds.latest_daily_points,
    "latest_monthly_points": feeds.latest_monthly_points,
    "feed_repeats": feeds.feed_repeats,
    "feed_reconciliation": feeds.feed_reconciliation,
    "land_expenses": landing.land_expenses,
    "archive_replay": landing.archive_replay,
    "total_points_stream": streams.total_points_stream,
    "daily_points_stream": streams.daily_points_stream,
    "monthly_points_stream": streams.monthly_points_stream,
    "all_grains_stream": streams.all_grains_stream,
    "migrate_to_streams": streams.migrate_to_streams,
    "current_points_table": streams.current_points_table,
    "total_ledger_stream": streams.total_ledger_stream,
    "daily_ledger_stream": streams.daily_ledger_stream,
    "monthly_ledger_stream": streams.monthly_ledger_stream,
    "expense_intake_stream": streams.expense_intake_stream,
    "balance_answers_stream": streams.balance_answers_stream,
    "replay_round_trip": audits.replay_round_trip,
    "restated_months": audits.restated_months,
    "balance_at_request": audits.balance_at_request,
    "extend_archive": audits.extend_archive,
    "corrected_points": audits.corrected_points,
    "backfill_feeds": audits.backfill_feeds,
    "balance_history": repairs.balance_history,
    "correct_balances": repairs.correct_balances,
    "repartition_topic": repairs.repartition_topic,
    "count_once_stream": streams.count_once_stream,
}
