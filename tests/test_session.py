"""Intermediate frames in the shared folder."""

from __future__ import annotations

import os

from vitrine.session import checkpoint, settled, shared_dir


def stored(spark) -> set[str]:
    folder = f"{shared_dir(spark)}/vitrine/materialized".removeprefix("file:")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_only_the_result_of_a_chain_stays(spark):
    before = stored(spark)

    def first():
        return checkpoint(spark.range(10)).join(checkpoint(spark.range(5, 20)), "id")

    result = settled(spark, lambda: checkpoint(settled(spark, first)).where("id > 6"))
    assert sorted(r.id for r in result.collect()) == [7, 8, 9]
    assert len(stored(spark) - before) == 1
    kept = checkpoint(spark.range(3))
    assert kept.count() == 3 and len(stored(spark) - before) == 2
