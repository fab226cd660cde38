import os
from contextlib import ExitStack

import pytest

from earshot.session import build_session
from tests import odd_tables
from tests.support import SPLIT_SMALL_GROUPS, session_settings


def sample_tables(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.shuffle.sort.bypassMergeThreshold": "0",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Results must not depend on the session time zone, so test with one that is far from UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def small_dir():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture(params=["whole groups", "split groups"])
def either_grouping(request, configure):
    """Run a test twice, the second time with a skew threshold low enough to treat small groups as hot keys."""
    if request.param == "split groups":
        configure(SPLIT_SMALL_GROUPS)
