"""Sources, sinks and storage: Kafka option maps, Parquet locations, the shared checkpoint folder."""

import shutil

import pytest

from rewardflow.sources import KafkaTopic, checkpoint_root, read_topic, work_dir
from rewardflow.sources.storage import dataset_dir
from rewardflow.sources.tables import table_path
from rewardflow.sources.topics import read_expenses, stream_location


def test_kafka_read_options_start_from_earliest():
    # Made-up broker address and credentials.
    topic = KafkaTopic(
        "expenses",
        {"kafka.bootstrap.servers": "broker:9092", "kafka.security.protocol": "SASL_SSL",
         "kafka.sasl.mechanism": "PLAIN", "kafka.sasl.jaas.config": "user=u password=p"},
    )
    opts = topic.read_options()
    assert opts["subscribe"] == "expenses"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "broker:9092", "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN", "kafka.sasl.jaas.config": "user=u password=p", "topic": "expenses",
    }


def test_application_settings_are_left_out():
    topic = KafkaTopic("expenses", {"kafka.bootstrap.servers": "b:9092", "kafka.replication.factor": "3",
                                    "kafka.application.id": "rewards"})
    assert "kafka.replication.factor" not in topic.read_options()
    assert "kafka.application.id" not in topic.write_options()


def test_kafka_settings_need_the_prefix():
    with pytest.raises(ValueError):
        KafkaTopic("expenses", {"replication.factor": "3"}).read_options()


def test_read_expenses_refuses_other_topics(spark):
    with pytest.raises(ValueError):
        read_expenses(spark, KafkaTopic("daily_points", {"kafka.bootstrap.servers": "b:9092"}))


@pytest.mark.parametrize("as_folder", [True, False])
def test_streams_read_tables_stored_as_a_file_or_a_folder(spark, workdir, data_root, as_folder):
    rows = spark.read.parquet(table_path(f"{data_root}/sf0.001", "expenses"))
    if as_folder:
        rows.repartition(3).write.parquet(f"{workdir}/expenses.parquet")
    else:
        shutil.copyfile(table_path(f"{data_root}/sf0.001", "expenses"), f"{workdir}/expenses.parquet")
    rows.limit(5).write.parquet(f"{workdir}/expenses.parquet_old")  # a neighbour that isn't read
    stream = read_topic(spark, f"{workdir}/expenses.parquet", streaming=True)
    stream.writeStream.format("parquet").option("checkpointLocation", f"{workdir}/c").trigger(availableNow=True).start(
        f"{workdir}/out"
    ).awaitTermination()
    assert spark.read.parquet(f"{workdir}/out").count() == rows.count()


def test_locations():
    assert stream_location("/d/topic/") == "/d/topic"
    assert table_path("/d/", "expenses") == "/d/expenses.parquet"


def test_stored_topic_reads_as_an_envelope(spark, data_root):
    env = read_topic(spark, table_path(f"{data_root}/sf0.001", "expenses"))
    assert env.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type"]
    stream = read_topic(spark, table_path(f"{data_root}/sf0.001", "expenses"), streaming=True)
    assert stream.isStreaming


def test_outputs_go_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert work_dir(spark, "tables", "x") == f"{root}/rewardflow/tables/x"


def test_kafka_reader_reaches_the_connector(spark):
    # Made-up broker address; the reader is only built, never run.
    topic = KafkaTopic("expenses", {"kafka.bootstrap.servers": "broker.invalid:9092"})
    try:
        env = read_topic(spark, topic)
    except Exception as exc:
        assert "kafka" in str(exc).lower()
    else:
        assert env.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type"]


def test_datasets_have_output_folders_of_their_own(spark):
    assert dataset_dir(spark, "/a/sf1/", "t") == dataset_dir(spark, "/a/sf1", "t") != dataset_dir(spark, "/b/sf1", "t")
