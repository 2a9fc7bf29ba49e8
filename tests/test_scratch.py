"""Tests that scratch tables are cleaned up when the scope that created them exits."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.parallel import run_concurrently
from skyledger.scratch import materialize, scratch_scope


def test_scratch_scope_deletes_only_its_own_tables_even_on_failure(spark, tables_left):
    def create_scratch_table(label):
        return materialize(spark.range(1, numPartitions=1), label)

    earlier_df = create_scratch_table("earlier")
    with pytest.raises(KeyError), scratch_scope(spark):
        run_concurrently(spark, lambda: create_scratch_table("helper"))
        with ThreadPoolExecutor() as unrelated_pool:
            unrelated_pool.submit(create_scratch_table, "unrelated").result()
        with scratch_scope(spark):
            create_scratch_table("inner")
        assert tables_left() == ["earlier", "helper", "unrelated"]
        raise KeyError
    assert tables_left() == ["earlier", "unrelated"]
    assert earlier_df.count() == 1
