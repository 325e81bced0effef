"""Marking rows whose hash may be among others. All values are made up."""

import pytest
from pyspark.sql import functions as F

from vitrine.llm.rows import maybe_among


@pytest.mark.parametrize("members", [0, 1, 5000])
def test_every_member_is_marked_and_few_others(spark, members):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("hash")).unionByName(spark.sql("SELECT -1L AS id, NULL AS hash"))
    chosen = rows.where(F.col("id").between(0, members - 1)).select("hash")
    marked = maybe_among(rows, F.col("hash"), chosen, members)
    assert marked.columns == ["id", "hash", "maybe"] and marked.count() == 20_001
    assert marked.where(F.col("maybe") & F.col("id").between(0, members - 1)).count() == members
    assert marked.where("maybe").count() - members <= 0.05 * 20_000
