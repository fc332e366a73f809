import pytest

from tillworks.llm.joins import MAX_BROADCAST_BYTES
from tillworks.session import settings_applied


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that every join uses the large-table code path."""
    settings = {MAX_BROADCAST_BYTES: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings_applied(spark, settings):
        yield


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that groups span multiple batches."""
    with settings_applied(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
