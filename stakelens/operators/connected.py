"""Sets of members connected by belonging to common groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.session import checkpointed


def connected_members(memberships: DataFrame) -> DataFrame:
    """For each ``member`` the smallest member it is connected with, as ``lowest``.

    Two members are connected if they share a ``group``, directly or through
    others.  Members of one group are never paired: in each round every set
    joins the smallest set found in any of its groups, then the joined sets
    take each other's place and groups left with one set go.  The sets of a
    component become fewer by about half each round.  A member without a group
    (null) is its own lowest; null members are left out.
    """
    known = checkpointed(memberships.where("member is not null").select("member", "group").distinct())
    sets = known.select("member", F.col("member").alias("lowest")).distinct()
    held = known.where("group is not null").withColumnRenamed("member", "lowest")
    while True:
        # Stored, so that Spark can split the join where one group has very many members.
        groups = checkpointed(held.groupBy("group").agg(F.min("lowest").alias("to"), F.max("lowest").alias("high")).where("to < high").drop("high"))
        held = held.join(groups, "group")
        moves = checkpointed(held.groupBy("lowest").agg(F.min("to").alias("to")).where("to < lowest"))
        if moves.isEmpty():
            return sets
        moves = _final(moves)
        held = checkpointed(_moved(held.drop("to"), moves).distinct())
        sets = checkpointed(_moved(sets, moves))


def _moved(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """``rows`` with ``lowest`` replaced where it moves."""
    return rows.join(moves, "lowest", "left").withColumn("lowest", F.coalesce("to", "lowest")).drop("to")


def _final(moves: DataFrame) -> DataFrame:
    """Follow moves to where they end; each turn doubles the steps taken."""
    while True:
        further = moves.select(F.col("lowest").alias("to"), F.col("to").alias("next"))
        longer = checkpointed(moves.join(further, "to", "left").select("lowest", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("on")))
        moves = longer.drop("on")
        if longer.where("on").isEmpty():
            return moves
