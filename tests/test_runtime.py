"""Tests for job runtime requirements: shared storage, with no packages installed on executors."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from gatehold.runtime import CHECKPOINT_SETTING, scratch_folder
from gatehold.streaming.runner import session_with_state_partitions


def test_scratch_folder_uses_session_checkpoint_config(spark, tmp_path):
    session = SimpleNamespace(conf={CHECKPOINT_SETTING: str(tmp_path)})
    assert scratch_folder(session).startswith(f"{tmp_path}/")
    assert scratch_folder(spark) != scratch_folder(spark)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_stream_sets_state_partitions_in_isolated_session(spark):
    parent_session = spark.newSession()
    config_key = "spark.sql.shuffle.partitions"
    parent_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    stream_session = session_with_state_partitions(parent_session, 3)
    assert (
        stream_session.conf.get(config_key),
        parent_session.conf.get(config_key),
    ) == ("3", spark.conf.get(config_key))
    assert stream_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
