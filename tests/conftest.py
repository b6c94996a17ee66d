"""Fixtures shared by all tests."""

import os
import shutil
from uuid import uuid4

import pytest

from skyledger.plans.warehouse.loads import full_load
from skyledger.plans.warehouse.model import Warehouse
from skyledger.session import build_local_session
from skyledger.sources.csv_files import Delivery
from tests import golden
from tests.awkward import make_edge_case_tables
from tests.samples import write_files, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a time zone far from UTC, to catch time-zone-dependent results."""
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_local_session(min(os.cpu_count(), 8), "4g", settings)
    session.sparkContext.setLogLevel("OFF")
    derby_log = str(tmp_path_factory.mktemp("derby") / "derby.log")
    session._jvm.java.lang.System.setProperty("derby.stream.error.file", derby_log)
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def any_tables(request, tmp_path_factory):
    """Parametrize over the sample, edge-case and empty inputs that every job must handle."""
    if request.param == "sample":
        return f"{request.getfixturevalue('data_dir')}/sf0.001"
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), prefix=f"test_{uuid4().hex}_")


@pytest.fixture(scope="session")
def deliver(spark, tmp_path_factory):
    """Return a factory that writes the given CSV file contents as a delivery."""
    return lambda files: Delivery(
        spark, write_files(tmp_path_factory.mktemp("delivery"), files)
    )


@pytest.fixture(scope="session")
def original(spark, deliver, tmp_path_factory):
    """The warehouse loaded from the hand-verified golden delivery. Tests must not modify it."""
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("golden")), prefix="golden_"
    )
    full_load(warehouse, deliver(golden.DELIVERY_FILES), strict=True, run_id="first")
    return warehouse


@pytest.fixture
def loaded(original, warehouse):
    """A copy of the golden warehouse's files, not registered in the catalog, as after a restart."""
    shutil.copytree(original.root, warehouse.root)
    return warehouse


@pytest.fixture
def inputs(tmp_path):
    """Return a factory that writes rows as input tables, leaving unspecified tables empty."""
    return lambda **tables: write_inputs(tmp_path / uuid4().hex, **tables)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
