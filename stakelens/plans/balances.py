"""Validator ownership by effective balance, rebuilt from the log of balance changes.

``validator_balances`` holds one row per change of a validator's effective
balance, in force from its epoch until the validator's next row.  Each change
becomes a range of weekly snapshots; ranges are summed by owner before they
are expanded into weeks, so the work grows with changes and owners, never with
validators times weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.functions.numeric import RAO_PER_TAO
from stakelens.functions.time import is_unsigned_text
from stakelens.operators.concentration import GINI_EPSILON, concentration
from stakelens.operators.dedup import join_on_keys
from stakelens.operators.periods import SnapshotCalendar, state_ranges
from stakelens.plans import validators as V
from stakelens.session import checkpointed
from stakelens.sources.tables import read_table

#: Validators whose balance is zero have left.
EXITED = 0


def balance_ranges(changes: DataFrame, cal: SnapshotCalendar) -> DataFrame:
    """Each validator's owner and balance by range of snapshots: ``first`` to ``last`` inclusive.

    Of several changes before one snapshot the one with the highest epoch
    counts, then the larger balance, then the larger owner (null lowest).
    Changes without a whole number as balance are ignored.
    """
    balance = F.when(is_unsigned_text(F.col("effective_balance")), F.col("effective_balance").try_cast("long"))
    known = changes.select("validator_index", "epoch", balance.alias("balance"), F.col("withdrawal_credentials").alias("entity_id"))
    return state_ranges(known.where("balance is not null"), ["validator_index"], "epoch", [F.col("balance"), F.col("entity_id")], cal)


def entity_balances(changes: DataFrame, cal: SnapshotCalendar) -> DataFrame:
    """Balance (in coins) and validators of every owner at each snapshot: ``week, entity_id, balance, validators``.

    Owners without a balance and null owners are left out.
    """
    held = balance_ranges(changes, cal).where((F.col("balance") > EXITED) & F.col("entity_id").isNotNull())
    ranges = held.groupBy("entity_id", "first", "last").agg(F.sum("balance").alias("balance"), F.count("*").alias("validators"))
    weeks = ranges.withColumn("at", F.explode(F.sequence("first", "last")))
    return weeks.groupBy("at", "entity_id").agg(F.sum("balance").alias("balance"), F.sum("validators").alias("validators")).select(
        cal.date_of(F.col("at")).alias("week"), "entity_id", (F.col("balance") / F.lit(RAO_PER_TAO)).alias("balance"), "validators")


def read_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "validator_balances")


def validator_balance_concentration(spark: SparkSession, tables_dir: str, start: dt.date = V.HISTORY_START, end: dt.date = V.HISTORY_END,
                                    step_days: int = V.WEEK_DAYS) -> DataFrame:
    """Weekly Gini and 33% Nakamoto coefficient of staked balance per owner.

    One large validator counts as much as the many small ones it replaces.
    """
    owners = checkpointed(entity_balances(read_changes(spark, tables_dir), SnapshotCalendar.of(start, end, step_days)).select("week", "balance"))
    c = concentration(owners, ["week"], "balance", epsilon=GINI_EPSILON, nakamoto={"nakamoto_33": V.NAKAMOTO_33})
    return c.select(F.col("week").alias("date"), "gini", F.col("n").alias("entity_count"), F.col("total").alias("total_balance"), "nakamoto_33")


def registry_balance_reconciliation(spark: SparkSession, tables_dir: str, start: dt.date = V.HISTORY_START, end: dt.date = V.HISTORY_END,
                                    step_days: int = V.WEEK_DAYS) -> DataFrame:
    """Validators per owner and week by the registry beside those by the balance log.

    Owners that agree are listed too; a side that lacks an owner counts 0.
    """
    registry = V.entity_history(spark, tables_dir, start, end, step_days).select("week", "entity_id", F.col("validator_count").alias("registry_validators"))
    log = entity_balances(read_changes(spark, tables_dir), SnapshotCalendar.of(start, end, step_days)).select(
        "week", "entity_id", F.col("validators").alias("log_validators"))
    both = registry.join(log, ["week", "entity_id"], "full").fillna(0, ["registry_validators", "log_validators"])
    return both.withColumn("difference", F.col("registry_validators") - F.col("log_validators"))


def growth_by_size(balances: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Change in balance between two dates by the number of digits of an owner's balance in whole coins at the first.

    Takes ``week, entity_id, balance``.  Size 0 are owners that had nothing yet.
    """
    at = lambda day: F.coalesce(F.sum(F.when(F.col("week") == F.lit(day), F.col("balance"))), F.lit(0.0))
    owners = balances.groupBy("entity_id").agg(at(first).alias("x0"), at(last).alias("x1"))
    size = F.when(F.col("x0") > 0, F.length(F.floor("x0").cast("string"))).otherwise(0)
    sizes = checkpointed(owners.groupBy(size.alias("size")).agg(
        F.count("*").alias("entities"), F.count_if(F.col("x1") == 0).alias("exited"),
        F.sum("x0").alias("first_balance"), F.sum("x1").alias("last_balance")))
    share = lambda name: F.try_divide(F.col(name), sizes.agg(F.sum(name)).scalar())
    return sizes.select("*", F.try_divide("last_balance", "first_balance").alias("growth_factor"),
                        share("first_balance").alias("first_share"), share("last_balance").alias("last_share"))


def stake_growth_by_size(spark: SparkSession, tables_dir: str, first: dt.date = V.HISTORY_START, last: dt.date = V.HISTORY_END) -> DataFrame:
    """Do large stakers grow faster than small ones?"""
    ends = SnapshotCalendar.of(first, last, (last - first).days)
    return growth_by_size(entity_balances(read_changes(spark, tables_dir), ends), first, last)
