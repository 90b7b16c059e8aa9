import pytest


@pytest.fixture(scope="session")
def sf01_texts(spark, data_root):
    return tuple(spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
