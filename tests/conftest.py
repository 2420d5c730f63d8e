import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="demandsmith-tests-")
    builder = (SparkSession.builder.master("local[4]").appName("demandsmith-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("demandsmith.output.dir", os.path.join(scratch, "tables"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="demandsmith-case-")


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def mondays(start: str, n: int):
    first = d(start)
    return [first + dt.timedelta(days=7 * i) for i in range(n)]
