import pytest

from tests.helpers import LARGE_SCALE_SETTINGS, session_settings


@pytest.fixture
def in_tiny_pieces(spark):
    """Use large-scale settings and small Arrow batches so groups span batches and partitions."""
    small_batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    with session_settings(spark, LARGE_SCALE_SETTINGS | small_batch_settings):
        yield
