import pytest

from tests.support.tables import write_tables
from tillworks.plans.registry import discover_batch_jobs


@pytest.fixture
def run(spark, tmp_path):
    """Run a job by name on the given tables, plus any written earlier in the same test."""
    return lambda name, **tables: discover_batch_jobs()[name](
        spark, write_tables(tmp_path, **tables)
    )


@pytest.fixture(params=["sample", "odd"])
def any_dir(request, sample_dir):
    """Return the sample data directory, then the edge-case one with hot-key slicing forced."""
    if request.param == "sample":
        return sample_dir("sf0.01")
    request.getfixturevalue("tiny_slices")
    return request.getfixturevalue("odd_dir")
