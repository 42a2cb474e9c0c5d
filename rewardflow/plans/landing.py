"""Landing jobs: the typed transaction table from the topic, and topic records
from the typed archive.

Both write their output (under the session's shared checkpoint folder unless a
path is given), replacing an earlier run, and return it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardflow.operators.decode import decode_transactions
from rewardflow.operators.feeds import encode_transactions
from rewardflow.plans.common import ARCHIVE, EXPENSE_TEXT_SQL, expenses
from rewardflow.schemas import TRANSACTION_SCHEMA
from rewardflow.sources.feeds import read_records, write_records
from rewardflow.sources.storage import dataset_dir, write_table
from rewardflow.sources.tables import read_table


def land_expenses(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Decode the ``expenses`` topic into the typed transaction table.

    One row per record: partition, offset, key, transaction_id, ts, account_id,
    amount. Decoding uses a fixed schema and fails on a bad record.
    """
    path = out_path or dataset_dir(spark, data_dir, "tables", "transactions")
    tx = decode_transactions(expenses(spark, data_dir)).select(*TRANSACTION_SCHEMA.fieldNames())
    write_table(tx, path)
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(path)


LAND_EXPENSES_SQL = f"""
SELECT "partition", "offset", decode(key) AS key,
       json_extract_string(j, '$.transactionId') AS transaction_id,
       strptime(json_extract_string(j, '$.date'), '%Y-%m-%d %H:%M:%S') AS ts,
       json_extract_string(j, '$.accountId') AS account_id,
       CAST(json_extract_string(j, '$.amount') AS DECIMAL(38, 18)) AS amount
FROM (SELECT *, {EXPENSE_TEXT_SQL} AS j FROM expenses)
"""


def archive_replay(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Encode the typed archive as keyed JSON ``expenses`` records.

    One record per archive row, repeats included; written as UTF-8 key and value
    bytes. Returns key and value as text.
    """
    path = out_path or dataset_dir(spark, data_dir, "replay", "expenses")
    write_records(encode_transactions(read_table(spark, data_dir, ARCHIVE)), path)
    return read_records(spark, path)


ARCHIVE_REPLAY_SQL = """
SELECT key, '{"transactionId":' || coalesce(to_json(transaction_id), 'null')
       || ',"date":"' || strftime(ts, '%Y-%m-%d %H:%M:%S')
       || '","accountId":' || to_json(account_id)
       || ',"amount":' || CAST(amount AS VARCHAR) || '}' AS value
FROM card_transactions
"""
