"""How much work small intermediate results of the streams are."""

import datetime as dt

from stakelens.session import checkpointed


def test_small_checkpoints_have_one_partition(spark):
    counts = checkpointed(spark.range(1000).selectExpr("id % 10 as k").groupBy("k").count())
    assert counts.rdd.getNumPartitions() == 1
    assert counts.count() == 10
