import pytest

from tests.comparing import collect_rows
from tradewatch.plans import inputs, named_queries


@pytest.fixture(scope="module")
def fixed_rows(spark, empty_dir):
    """Expected row counts for output independent of the fact tables: the template and centers."""
    centers = inputs.load_latest_model(spark, empty_dir).centers
    return {"create_table_from_stage": 1, "refit_from_saved_centers": len(centers)}


@pytest.mark.parametrize("name", named_queries())
def test_queries_handle_empty_tables(spark, empty_dir, fixed_rows, name):
    assert len(collect_rows(named_queries()[name](spark, empty_dir))) == fixed_rows.get(
        name, 0
    )
