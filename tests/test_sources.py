"""Sources, the shared work folder and the command line."""

import os

from postlens.__main__ import main
from postlens.plans import catalog
from postlens.sources import topics, workspace


def test_kafka_stream_options():
    topic = topics.KafkaTopic("broker:9092", "twitter", max_offsets_per_trigger=100)
    opts = topic._options()
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["subscribe"] == "twitter"
    assert opts["failOnDataLoss"] == "false"
    # A first run starts at the latest offsets; later runs resume from the checkpoint.
    assert topic.starting_offsets == "latest"


def test_work_folder_lives_under_the_checkpoint_folder(spark):
    root = workspace.checkpoint_root(spark)
    first = workspace.run_folder(spark, "job")
    second = workspace.run_folder(spark, "job")
    assert first != second and first.startswith(root) and second.startswith(root)
    assert not os.path.exists(first)


def test_catalog_names_every_job_once():
    jobs = catalog.jobs()
    assert "hashtag_top10" in jobs and "boards_stream" in jobs and "backfill" not in jobs


def test_command_line_lists_and_runs_jobs(spark, data_root, capsys, tmp_path):
    assert main(["--list"]) == 0
    assert "hashtag_top10" in capsys.readouterr().out
    out = str(tmp_path / "top")
    assert main(["hashtag_top10", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_stream_settings_are_restored_and_respect_a_chosen_store(spark):
    from postlens.streaming import runner

    before = spark.conf.get("spark.sql.shuffle.partitions")
    with runner.stream_settings(spark, state_partitions=3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        assert spark.conf.get(runner.STATE_STORE) == runner.ROCKSDB
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get(runner.STATE_STORE, None) is None
    chosen = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(runner.STATE_STORE, chosen)
    try:
        with runner.stream_settings(spark):
            assert spark.conf.get(runner.STATE_STORE) == chosen
    finally:
        spark.conf.unset(runner.STATE_STORE)
