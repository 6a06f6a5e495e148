from __future__ import annotations

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from matchform.session import get_session
from tests.building import make_skewed_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    """Create a session with cluster-like task retries and a time zone far from UTC to expose time zone bugs."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.log.level": "ERROR",
        "spark.python.unix.domain.socket.enabled": "true",
    }
    return get_session("local[*,2]", spark_conf)


@pytest.fixture
def configure(spark):
    """Override a library setting for the duration of a test."""
    overridden_keys = set()

    def override(setting, value):
        overridden_keys.add(setting.key)
        spark.conf.set(setting.key, str(value))

    yield override
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def crash_while_writing(monkeypatch):
    """Inject and expect a crash in the first Parquet write to a matching path, leaving data files but no _SUCCESS."""
    original_write = DataFrameWriter.parquet

    @contextmanager
    def expect_crash(path_substring):
        def failing_write(writer, path, *args, **options):
            original_write(writer, path, *args, **options)
            if path_substring in path:
                os.remove(os.path.join(path, "_SUCCESS"))
                raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(DataFrameWriter, "parquet", failing_write)
            yield

    return expect_crash


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("crowded"), **make_skewed_tables())
