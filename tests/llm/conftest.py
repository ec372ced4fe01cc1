import pytest


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)
