from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from nearwake.session import build_session
from tests import awkward, builders

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # Use an unusual time zone, since results must not depend on it.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset of about 20,000 lines and reports."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def known_logs(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_logs(tmp_path_factory.mktemp("logs"), builders.KNOWN_LOGS)


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with AQE and auto-broadcast off, to plan as if every table were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, plan) -> list[str]:
    """Capture the formatted plan of every DataFrame written during the test."""
    plans, original_write = [], DataFrame.write.fget

    def spy_write(df):
        plans.append(plan(df, "formatted"))
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(spy_write))
    return plans
