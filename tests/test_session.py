from types import SimpleNamespace

import pytest

from capcurve.errors import MissingInputError
from capcurve.session import (
    get_launch_settings,
    run_concurrently,
    apply_session_defaults,
)
from capcurve.sources.scratch import get_checkpoint_folder, create_scratch_folder
from tests.support import settings


def make_fake_cluster_session(**conf: str) -> SimpleNamespace:
    """Return a minimal stub of a SparkSession running on a cluster."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_shared_checkpoint_folder_without_local_fallback():
    session = make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_checkpoint_folder(session).path == "hdfs:///shared"
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_cluster_session())


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second
    assert first.exists() and first.path.startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_session_defaults_do_not_override_existing_config(spark):
    with settings(spark, {"spark.sql.files.openCostInBytes": "9m"}):
        assert (
            apply_session_defaults(spark).conf.get("spark.sql.files.openCostInBytes")
            == "9m"
        )


def test_launch_settings_apply_only_when_python_starts_jvm(monkeypatch):
    monkeypatch.delenv("PYSPARK_GATEWAY_PORT", raising=False)
    assert "spark.driver.extraJavaOptions" in get_launch_settings()
    monkeypatch.setenv("PYSPARK_GATEWAY_PORT", "1")
    assert get_launch_settings() == {}


def test_run_concurrently_raises_after_remaining_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
