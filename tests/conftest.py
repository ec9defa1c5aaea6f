import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="skewlens-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("skewlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("skewlens.output.dir", os.path.join(scratch, "output"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="skewlens-case-")


@pytest.fixture(scope="session")
def small_playtime(spark):
    """Writes made-up playtime tables of one country to a folder: eight sites with tastes of their own, each day anew."""
    import random

    from skewlens.sources.tables import REGION_PLAYTIME_SCHEMA, SITE_PLAYTIME_SCHEMA

    def write(folder, days=(20260901, 20260902), sites=8):
        site, region = [], []
        for day in days:
            rng = random.Random(day)
            region += [(title, 1000 // title, title, "MX", day) for title in range(1, 13)]
            for s in range(sites):
                watched = rng.sample(range(1, 14), 6)  # title 13 is unknown to the region
                site += [(f"site{s}", t, rng.randint(1, 500), i + 1, "MX", day, None) for i, t in enumerate(watched)]
            site += [("unknown", 1, None, 1, "MX", day, None)]
        for name, rows, schema in (("site_title_playtime", site, SITE_PLAYTIME_SCHEMA), ("region_title_playtime", region, REGION_PLAYTIME_SCHEMA)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        return folder

    return write
