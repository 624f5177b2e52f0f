from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import awkward_shop
from tests.support import Dataset, setting, write_tables
from tillflow import Lake, build_session
from tillflow.operators.skew import GROUP_ROWS_CONF_KEY

AWKWARD, EMPTY = "awkward", "empty"


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default=f"sf0.01,{AWKWARD}",
        help=f"what results are checked on: folders of TEST_DATA_DIR, {EMPTY}, or {AWKWARD} with an optional seed",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("datasets").split(",")
        metafunc.parametrize("dataset", dataset_names, indirect=True, scope="module")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def open_dataset(tmp_path_factory):
    dataset_cache: dict[str, Dataset] = {}

    def load_dataset(name: str) -> Dataset:
        if name not in dataset_cache:
            if name.startswith(AWKWARD):
                data_dir = tmp_path_factory.mktemp(name)
                awkward_shop.write(data_dir, seed=int(name.removeprefix(AWKWARD) or 0))
            elif name == EMPTY:
                data_dir = write_tables(tmp_path_factory.mktemp(name), {})
            else:
                data_dir = Path(os.environ["TEST_DATA_DIR"]) / name
            dataset_cache[name] = Dataset(data_dir)
        return dataset_cache[name]

    return load_dataset


@pytest.fixture(scope="module")
def dataset(request, spark, open_dataset):
    """Yield each selected dataset, lowering the hot-key threshold to 25 rows for the edge-case (``awkward``) one."""
    with setting(
        spark, GROUP_ROWS_CONF_KEY, "25" if request.param.startswith(AWKWARD) else None
    ):
        yield open_dataset(request.param)


@pytest.fixture(scope="session")
def awkward(open_dataset):
    return open_dataset(AWKWARD)


@pytest.fixture
def small_groups(spark):
    """Lower the hot-key threshold so that small groups trigger skew handling."""
    with setting(spark, GROUP_ROWS_CONF_KEY, "10"):
        yield


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")
