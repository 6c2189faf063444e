"""Shared pytest fixtures, including the local Spark session and sample data directories."""

import logging
import os
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from oddsmill.cli import SESSION_SETTINGS
from oddsmill.sources import staging
from tests.hostile import write_adversarial_tables
from tests.tables import INPUT_TABLES, LARGE_TABLE_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    logging.getLogger("oddsmill").setLevel(logging.INFO)
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile(tmp_path_factory) -> str:
    return write_adversarial_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLES, [])
    )


@pytest.fixture
def stop_at(monkeypatch):
    """Run a job, injecting a failure just before or after its n-th commit or move. Return whether it was triggered."""
    monkeypatch.setattr(staging, "LEASE_SECONDS", 0)

    class InjectedFailure(Exception):
        pass

    def run_with_failure(
        job, n: int = 1, *, after: bool = False, step: str = "commit"
    ) -> bool:
        calls = []
        original_step = getattr(staging.StagedRun, step)

        def fail_on_nth_call(*args, **kwargs):
            calls.append(args)
            if len(calls) < n or after:
                original_step(*args, **kwargs)
            if len(calls) == n:
                raise InjectedFailure

        with monkeypatch.context() as patch:
            patch.setattr(staging.StagedRun, step, fail_on_nth_call)
            try:
                job()
            except (InjectedFailure, StreamingQueryException):
                if len(calls) < n:
                    raise
        return len(calls) >= n

    return run_with_failure


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    for name, value in LARGE_TABLE_SETTINGS.items():
        settings(name, value)


@pytest.fixture
def shuffled_columns():
    """List the column names, including nested struct fields, for each shuffle in a DataFrame's physical plan."""

    def walk(plan) -> list[set[str]]:
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        columns = (
            [set(re.findall(r"(\w+):", plan.schema().catalogString()))]
            if plan.nodeName() == "Exchange"
            else []
        )
        return columns + [names for child in children for names in walk(child)]

    def get_shuffled_columns(df) -> list[set[str]]:
        plan = df._jdf.queryExecution().executedPlan()
        return walk(
            plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )

    return get_shuffled_columns
