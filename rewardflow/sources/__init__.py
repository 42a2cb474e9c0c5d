"""Readers and writers: topics, dataset tables, feeds and shared storage."""
from rewardflow.sources.storage import (
    checkpoint_root,
    new_run_dir,
    work_dir,
    write_table,
)
from rewardflow.sources.tables import read_table, read_topic_table, table_path
from rewardflow.sources.topics import KafkaTopic, read_expenses, read_topic

__all__ = [
    "KafkaTopic",
    "checkpoint_root",
    "new_run_dir",
    "read_expenses",
    "read_table",
    "read_topic",
    "read_topic_table",
    "table_path",
    "work_dir",
    "write_table",
]
