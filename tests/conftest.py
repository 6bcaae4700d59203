"""Shared test fixtures. ``TEST_DATA_DIR`` must point to the directory containing the sample feeds."""

import os
import shutil
import subprocess
from pathlib import Path

import pyspark
import pytest
from pyspark.sql import SparkSession

from rowtide.cluster import CHECKPOINT_DIR_CONF
from rowtide.files import HadoopPath
from rowtide.plans.staging import create_small_df
from rowtide.tables.base import TableName
from rowtide.tables.catalog import CatalogConfig, CatalogTable
from rowtide.workspace import Workspace
from tests.support.pairs import PAIR_DDL

CLASS_PATH_SETTING = "spark.driver.extraClassPath"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(CLASS_PATH_SETTING, str(tmp_path_factory.mktemp("classes")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # Use a zone far from UTC with daylight saving time to expose time zone dependencies.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_DIR_CONF, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def lake(spark):
    """Register an in-memory catalog whose tables support ``MERGE``, ``UPDATE`` and ``DELETE``."""
    if shutil.which("javac") is None:
        pytest.skip("the test catalog needs a Java compiler")
    jars = Path(pyspark.__file__).parent / "jars" / "*"
    source_file = Path(__file__).parent / "support" / "MemoryCatalog.java"
    classes_dir = spark.conf.get(CLASS_PATH_SETTING)
    subprocess.run(
        ["javac", "-proc:none", "-cp", jars, "-d", classes_dir, source_file], check=True
    )
    catalog = CatalogConfig("lake", plugin="MemoryCatalog")
    catalog.bind(spark)
    return catalog


@pytest.fixture
def folder(spark, tmp_path):
    return HadoopPath(spark, tmp_path)


@pytest.fixture
def space(spark):
    with Workspace(spark, "test") as workspace:
        yield workspace


@pytest.fixture
def frame(spark):
    return lambda rows, columns=PAIR_DDL: create_small_df(spark, rows, columns)


@pytest.fixture
def bucketed_table(space, frame):
    def create(rows, columns=PAIR_DDL, keys=("k",)):
        table = space.table("pairs", columns, keys)
        table.replace(frame(rows, columns))
        return table

    return create


@pytest.fixture
def native_table(spark, lake, space, frame):
    def create(rows, columns=PAIR_DDL, keys=()):
        table = CatalogTable(spark, TableName(lake.name, space.namespace, "pairs"))
        table.create(frame([], columns).schema)
        table.replace(frame(rows, columns))
        return table

    return create


@pytest.fixture(params=["bucketed_table", "native_table"])
def any_table(request):
    return request.getfixturevalue(request.param)
