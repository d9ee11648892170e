import pytest


@pytest.fixture
def spread_out(setting):
    """Force multiple shuffle partitions and disable auto-broadcast joins to mimic large inputs."""
    setting("spark.sql.shuffle.partitions", "3")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
