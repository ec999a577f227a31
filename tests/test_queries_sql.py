"""Each query against SQL stating what it returns, run by DuckDB over the same tables."""

import pytest

from tablesync.plans import difference, snapshot
from tests.duckdb_check import compare, dataset_dir, duck


@pytest.fixture(scope="module")
def con01():
    return duck(dataset_dir("sf0.01"))


def test_null_sale_time_fails_the_snapshot(spark):
    with pytest.raises(Exception, match="sold_at is null"):
        snapshot.conformed_snapshot(spark, dataset_dir("odd")).collect()


def test_atomic_swap_shows_the_refreshed_table(spark, con01):
    from tablesync.plans import swap

    ok, msg = compare(swap.atomic_table_swap(spark, dataset_dir("sf0.01"), "sales_current_test"), con01,
                      swap.ATOMIC_TABLE_SWAP_SQL)
    assert ok, msg
