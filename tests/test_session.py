"""Session helpers: the shared folder comes from the session's checkpoint setting."""

from __future__ import annotations

from roadlens.session import fresh_path, recommended_conf, shared_dir, streaming_conf


def test_shared_dir_uses_the_configured_checkpoint_folder(spark, scratch):
    folder = shared_dir(spark)
    assert str(scratch / "checkpoints") in folder
    assert shared_dir(spark) == folder


def test_fresh_paths_are_new_folders_under_the_shared_folder(spark):
    a, b = fresh_path(spark, "report"), fresh_path(spark, "report")
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))


def test_recommended_settings():
    conf = recommended_conf(shuffle_partitions=64)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "64"
    assert "RocksDB" in streaming_conf()["spark.sql.streaming.stateStore.providerClass"]
