import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from stallbook.plans.catalogue import DATASETS
from stallbook.session import local_session
from stallbook.sources.warehouse import Warehouse
from tests import samples
from tests.support import Tables, sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    dir_conf = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
    }
    # `measure_io` looks up every stage of an action, and past this limit Spark evicts even the newest skipped stages.
    session = local_session(8, {**dir_conf, "spark.ui.retainedStages": "1000000"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_TABLES", "sf0.01,awkward").split(",")
)
def tables(request, tmp_path_factory):
    """Provide input tables from a directory under TEST_DATA_DIR or from the small generated edge-case dataset."""
    if request.param == "awkward":
        return Tables(samples.write_edge_case_shop(tmp_path_factory.mktemp("awkward")))
    return Tables(sample_folder(request.param))


@pytest.fixture(scope="session")
def dataset(spark, tables):
    """Provide a lookup of dataset rows by name. All datasets are computed concurrently, once per input directory."""

    def collect_dataset(build_dataset):
        return build_dataset(spark, tables.folder).collect()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(collect_dataset, build_dataset)
            for name, build_dataset in DATASETS.items()
        }
    return lambda name: [row.asDict() for row in futures[name].result()]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so small inputs span all shuffle partitions, as a large table would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
