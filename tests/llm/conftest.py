import pytest


@pytest.fixture
def nothing_is_small(monkeypatch, configure):
    """Force large-table code paths: shuffle joins for lookups and a low hot-key salting threshold."""
    monkeypatch.setattr("beaconlake.llm.frames.is_small", lambda _: False)
    configure("spark.beaconlake.hotKeyRows", 5)


@pytest.fixture
def unmerged_partitions(configure):
    """Disable AQE coalescing so that small shuffle partitions stay separate."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
