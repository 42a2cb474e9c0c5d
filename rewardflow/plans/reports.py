"""Report jobs over the ``expenses`` topic, the feeds and the archive.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame; the
``*_SQL`` constants state exact results in DuckDB SQL over the dataset tables.
Jobs whose result is an estimate (sketch-based counts and quantiles) have no SQL
and are checked against exact answers within their stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.operators.decode import decode_transactions, require_date
from rewardflow.operators.quality import quality_report
from rewardflow.operators.reports import (
    active_accounts_per_day,
    busiest_keys as top_keys,
    key_account_mismatches,
    keys_in_many_partitions as keys_across_partitions,
    late_records,
    lateness_by_partition,
    partition_positions as positions,
    repeated_transaction_ids,
)
from rewardflow.plans.common import (
    DECODED_EXPENSES_SQL,
    EXPENSE_TEXT_SQL,
    archive_transactions,
    expenses,
    points_feed,
    topic_transactions,
)

# How late a record may reach the topic, in seconds, before late_expenses lists it.
LATE_AFTER_SECONDS = 86400
# Number of keys busiest_keys reports.
BUSIEST_KEYS = 20


def busiest_keys(spark: SparkSession, data_dir: str, k: int = BUSIEST_KEYS) -> DataFrame:
    """The ``k`` record keys with the most ``expenses`` records: rank, key,
    records, share of all records."""
    return top_keys(expenses(spark, data_dir), k)


BUSIEST_KEYS_SQL = f"""
WITH c AS (SELECT decode(key) AS key, count(*) AS records FROM expenses WHERE key IS NOT NULL GROUP BY 1),
     n AS (SELECT count(*) AS total FROM expenses)
SELECT CAST(rank AS INTEGER) AS rank, key, records, share FROM (
  SELECT row_number() OVER (ORDER BY records DESC, key ASC) AS rank, key, records,
         CAST(records AS DOUBLE) / total AS share
  FROM c, n)
WHERE rank <= {BUSIEST_KEYS}
"""


def daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload day: accounts (distinct non-null record keys), records."""
    tx = require_date(decode_transactions(expenses(spark, data_dir)))
    return active_accounts_per_day(tx)


DAILY_ACTIVE_ACCOUNTS_SQL = f"""
SELECT CAST(ts AS DATE) AS date, count(DISTINCT key) AS accounts, count(*) AS records
FROM ({DECODED_EXPENSES_SQL}) GROUP BY 1
"""


def daily_active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`daily_active_accounts`, with the account count estimated by a
    HyperLogLog++ sketch (2 % standard error); records stay exact."""
    tx = require_date(decode_transactions(expenses(spark, data_dir)))
    return active_accounts_per_day(tx, approximate=True)


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, p50 and p99 lateness in seconds, max_lateness."""
    return lateness_by_partition(topic_transactions(spark, data_dir))


def late_expenses(spark: SparkSession, data_dir: str, threshold_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Records that reached the topic more than ``threshold_seconds`` after their
    payload date: partition, offset, key, date, timestamp, lateness_seconds."""
    return late_records(topic_transactions(spark, data_dir), threshold_seconds)


LATE_EXPENSES_SQL = f"""
SELECT "partition", "offset", key, ts AS date, timezone('UTC', "timestamp") AS "timestamp", lateness_seconds FROM (
  SELECT *, CAST(floor(epoch("timestamp")) AS BIGINT) - CAST(epoch(ts) AS BIGINT) AS lateness_seconds
  FROM ({DECODED_EXPENSES_SQL}))
WHERE lateness_seconds > {LATE_AFTER_SECONDS}
"""


def expense_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of ``expenses`` records per irregularity the decoder accepts:
    issue, records; all nine issues always listed."""
    return quality_report(expenses(spark, data_dir))


EXPENSE_QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT decode(key) AS key, try(decode(value)) IS NULL AS bad_utf8,
         json_extract_string(j, '$.transactionId') AS transaction_id,
         json_extract_string(j, '$.accountId') AS account_id,
         json_type(j, '$.amount') AS amount_type, json_type(j, '$.accountId') AS account_type,
         CAST(TRUNC(CAST(json_extract_string(j, '$.amount') AS DECIMAL(38, 18))) AS BIGINT) AS points
  FROM (SELECT *, {EXPENSE_TEXT_SQL} AS j FROM expenses)),
ids AS (SELECT transaction_id, count(*) AS n FROM r WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT 'null_key' AS issue, count(*) FILTER (WHERE key IS NULL) AS records FROM r
UNION ALL SELECT 'key_differs', count(*) FILTER (WHERE key IS NOT NULL AND key <> account_id) FROM r
UNION ALL SELECT 'missing_transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM r
UNION ALL SELECT 'amount_as_text', count(*) FILTER (WHERE amount_type = 'VARCHAR') FROM r
UNION ALL SELECT 'account_as_number', count(*) FILTER (WHERE account_type IN ('UBIGINT', 'BIGINT', 'DOUBLE')) FROM r
UNION ALL SELECT 'repeated_transaction_id', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM ids
UNION ALL SELECT 'zero_points', count(*) FILTER (WHERE points = 0) FROM r
UNION ALL SELECT 'negative_points', count(*) FILTER (WHERE points < 0) FROM r
UNION ALL SELECT 'invalid_utf8', count(*) FILTER (WHERE bad_utf8) FROM r
"""


def key_account_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose record key differs from the payload accountId: partition,
    offset, key, account_id."""
    return key_account_mismatches(decode_transactions(expenses(spark, data_dir)))


KEY_ACCOUNT_MISMATCH_SQL = f"""
SELECT "partition", "offset", key, account_id FROM ({DECODED_EXPENSES_SQL})
WHERE key IS NOT NULL AND key <> account_id
"""


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids carried by two or more ``expenses`` records:
    transaction_id, records, points."""
    return repeated_transaction_ids(topic_transactions(spark, data_dir))


DUPLICATE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, count(*) AS records, CAST(sum(points) AS BIGINT) AS points
FROM ({DECODED_EXPENSES_SQL}) WHERE transaction_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""


def keys_in_many_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys whose records lie in two or more partitions: key, partitions, records."""
    return keys_across_partitions(expenses(spark, data_dir))


KEYS_IN_MANY_PARTITIONS_SQL = """
SELECT decode(key) AS key, count(DISTINCT "partition") AS partitions, count(*) AS records
FROM expenses WHERE key IS NOT NULL GROUP BY 1 HAVING count(DISTINCT "partition") >= 2
"""


def partition_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (topic, partition) of ``expenses`` and the feeds: records,
    first_offset, last_offset."""
    return positions(expenses(spark, data_dir), points_feed(spark, data_dir))


PARTITION_POSITIONS_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset
FROM (SELECT topic, "partition", "offset" FROM expenses
      UNION ALL SELECT topic, "partition", "offset" FROM points_feed)
GROUP BY 1, 2
"""


def archive_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids found both in the archive and in the ``expenses`` topic:
    transaction_id, archive_rows, topic_records.

    Both sides are counted per id first (partial aggregates), then joined on the
    id; the join reuses the partitioning of the two aggregates.
    """
    archive = (
        archive_transactions(spark, data_dir)
        .where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("archive_rows"))
    )
    topic = (
        decode_transactions(expenses(spark, data_dir))
        .where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("topic_records"))
    )
    return archive.join(topic, "transaction_id", "inner")


ARCHIVE_OVERLAP_SQL = f"""
WITH a AS (SELECT transaction_id, count(*) AS archive_rows FROM card_transactions
           WHERE transaction_id IS NOT NULL GROUP BY 1),
     t AS (SELECT transaction_id, count(*) AS topic_records FROM ({DECODED_EXPENSES_SQL})
           WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT a.transaction_id, archive_rows, topic_records FROM a JOIN t ON a.transaction_id = t.transaction_id
"""
