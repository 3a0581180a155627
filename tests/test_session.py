from threading import Barrier

import pytest

from smeltline.scratch import create_scratch_folder, scratch_scope
from smeltline.session import run_concurrently
from smeltline.sources import filesystem


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(2, timeout=30)

    def count_rows(num_rows):
        barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(1)) == [
        3,
        1,
    ]


def test_exception_is_raised_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(2).count())
        )
    assert counts == [2]


def test_steps_inherit_caller_scratch_scope(spark):
    with scratch_scope():
        (folder,) = run_concurrently(spark, lambda: create_scratch_folder(spark))
        assert filesystem.exists(spark, folder)
    assert not filesystem.exists(spark, folder)
