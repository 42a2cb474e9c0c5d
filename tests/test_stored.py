"""Stored balances, statements and the clean topic. All records are made up for the tests."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rewardflow.operators import balances, decode_transactions
from rewardflow.operators.increments import update_balances
from rewardflow.plans import streams
from rewardflow.streaming import balances as balance_streams
from tests.fixtures import F1_DAILY, F1_MONTHLY, F1_TOTAL, f1_envelope


@pytest.mark.parametrize("cuts", [[], [4], [0, 3, 3, 9]])
def test_runs_add_up_whatever_their_cutoffs(spark, workdir, cuts):
    records, last = f1_envelope(spark), {}
    for run, cut in enumerate([*cuts, None], 1):
        for _ in range(2 if run == 2 else 1):  # the second run is repeated, as after a failure
            changed = update_balances(records, workdir, run, None if cut is None else F.col("offset") <= cut).collect()
        for r in changed:
            before = last.get((r["grain"], r["key"]), (None, 0))[1]
            assert before + r["points_added"] == r["rewards_point"]
        last |= {(r["grain"], r["key"]): (r["account_id"], r["rewards_point"]) for r in changed}
    expected = {"total": F1_TOTAL, "daily": F1_DAILY, "monthly": F1_MONTHLY}
    assert last == {(grain, key): value for grain, rows in expected.items() for key, value in rows.items()}


def test_a_run_without_new_records_changes_nothing(spark, workdir):
    update_balances(f1_envelope(spark), workdir, 1)
    assert update_balances(f1_envelope(spark), workdir, 2).count() == 0
    assert update_balances(f1_envelope(spark).limit(0), f"{workdir}/none", 1).count() == 0


def test_streams_go_on_from_the_archive(spark, workdir):
    """An account id comes from the topic if the key is there, even at a smaller position."""
    spark.sql(
        "SELECT 'A' AS key, 'a1' AS transaction_id, timestamp_ntz'2024-01-31 08:00:00' AS ts, 'Z' AS account_id,"
        " CAST(5.5 AS decimal(18,4)) AS amount, 9 AS partition, 7L AS offset"
    ).write.parquet(f"{workdir}/card_transactions.parquet")
    f1_envelope(spark).write.parquet(f"{workdir}/expenses.parquet")
    found = {(r["grain"], r["key"]): (r["account_id"], r["rewards_point"]) for r in streams.migrate_to_streams(spark, workdir).collect()}
    assert found["total", "A"] == ("A", F1_TOTAL["A"][1] + 5)
    assert found["daily", "A#2024-01-31"] == ("A", F1_DAILY["A#2024-01-31"][1] + 5)
    assert len(found) == len(F1_TOTAL) + len(F1_DAILY) + len(F1_MONTHLY)


@pytest.mark.parametrize("job, runs", [(streams.migrate_to_streams, 1)])
def test_balance_streams_share_one_decoding(spark, data_root, monkeypatch, job, runs):
    decoded = []
    for module in (balance_streams, streams):
        monkeypatch.setattr(module, "decode_transactions", lambda records: decoded.append(1) or decode_transactions(records))
    assert job(spark, f"{data_root}/sf0.001").count() > 0
    assert len(decoded) == runs
