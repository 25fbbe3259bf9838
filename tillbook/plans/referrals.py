"""Merchant referrals over all levels.

Every merchant has one referrer at most, so following referrers is a walk
without branches.  Walks are doubled: a turn joins each merchant's reach of
2^k steps with the reach of the merchant at its end.  Even a chain of a million
merchants takes 20 turns.  Each turn also adds up the networks: what lies
less than 2^(k+1) steps below a merchant is what lies less than 2^k steps below
it and below those exactly 2^k steps away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.relational import first_per_key
from tillbook.sinks.tables import scratch_tables, write_table, write_version
from tillbook.session import run_folder
from tillbook.sources.tables import read_table


def referrers(members: DataFrame) -> DataFrame:
    """``id, referrer_id``: the first valid referral of each merchant."""
    valid = members.where((F.col("bind_type") == "associator") & (F.col("delete_flag") == 0)
                          & F.col("bind_ass_id").isNotNull() & F.col("member_id").isNotNull())
    return first_per_key(valid, "member_id", ["creation_time", "my_member_id"]).select(
        F.col("member_id").alias("id"), F.col("bind_ass_id").alias("referrer_id"))


def _start(merchants: DataFrame, links: DataFrame) -> DataFrame:
    """Everyone's reach of one step.  ``next`` is who stands at its end, null if
    the chain ended before; ``top`` the last one reached; ``below`` the merchants
    less than one step below, so at most the merchant itself."""
    everyone = merchants.select(F.col("associator_id").alias("id"), F.lit(1).alias("listed")).unionByName(
        links.select("id", F.lit(0).alias("listed"))).unionByName(
        links.select(F.col("referrer_id").alias("id"), F.lit(0).alias("listed")))
    return everyone.groupBy("id").agg(F.max("listed").alias("listed")).join(links, "id", "left").select(
        "id", "referrer_id", "listed", F.col("referrer_id").alias("next"), F.coalesce("referrer_id", "id").alias("top"),
        F.col("referrer_id").isNotNull().cast("int").alias("level"), F.col("listed").cast("long").alias("below"),
        F.least("id", F.coalesce("referrer_id", "id")).alias("least"))


def _doubled(reach: DataFrame, arrived: DataFrame, steps: int) -> DataFrame:
    """The reach of twice as many steps."""
    ends = reach.select(F.col("id").alias("at"), F.col("next").alias("then"), F.col("top").alias("end"),
                        F.col("level").alias("more"), F.col("least").alias("least_there"))
    return reach.join(ends, reach["next"] == ends["at"], "left").join(arrived, "id", "left").select(
        "id", "referrer_id", "listed", F.col("then").alias("next"), F.coalesce("end", "top").alias("top"),
        F.when(F.col("at").isNull(), F.col("level")).otherwise(steps + F.col("more")).alias("level"),
        (F.col("below") + F.coalesce("arriving", F.lit(0))).alias("below"),
        F.least("least", "least_there").alias("least"))


def referral_tree(merchants: DataFrame, members: DataFrame) -> DataFrame:
    """``associator_id, referrer_id, root_id, level, direct_num, network_num``
    of each merchant.

    ``root_id`` and ``level`` are null where referrers form a cycle or lead into
    one.  Chains also run through ids that are no merchants; those count in no
    network.  Nobody is part of their own network.
    """
    spark = merchants.sparkSession
    links = write_version(referrers(members), "referrers")
    reach, steps, before = write_version(_start(merchants, links), "referral_reach"), 1, None
    while True:
        arrived = write_version(reach.where("next IS NOT NULL").groupBy(F.col("next").alias("id")).agg(
            F.sum("below").alias("arriving"), F.count("*").alias("walks")), "referral_ends")
        # Fewer merchants have someone 2^k steps below them at each turn, until
        # only those in cycles are left; these always have.
        count, least = arrived.count(), reach.where("next IS NOT NULL").agg(F.sum(F.col("least").cast("decimal(38,0)"))).first()[0]
        if (count, least) == before or not count:
            break
        before = count, least
        reach = write_version(_doubled(reach, arrived, steps), "referral_reach")
        steps *= 2
    return _report(merchants, links, reach, arrived)


def _report(merchants: DataFrame, links: DataFrame, reach: DataFrame, in_cycle: DataFrame) -> DataFrame:
    """Cycles share one network: all that lead into them."""
    cycles = reach.join(in_cycle.select("id"), "id").select(F.col("id").alias("member"), F.col("least").alias("cycle"))
    led = reach.where("next IS NOT NULL").groupBy("next").agg(F.sum("listed").alias("led"))
    totals = cycles.join(led, cycles["member"] == led["next"]).groupBy("cycle").agg(F.sum("led").alias("all_led"))
    shared = cycles.join(totals, "cycle").select(F.col("member").alias("id"), "all_led")
    direct = links.join(merchants.select(F.col("associator_id").alias("id")), "id", "left_semi").groupBy(
        F.col("referrer_id").alias("id")).agg(F.count("*").alias("direct"))
    endless = F.col("next").isNotNull()
    return reach.where("listed = 1").join(direct, "id", "left").join(shared, "id", "left").select(
        F.col("id").alias("associator_id"), "referrer_id", F.when(~endless, F.col("top")).alias("root_id"),
        F.when(~endless, F.col("level")).alias("level"), F.coalesce("direct", F.lit(0)).cast("long").alias("direct_num"),
        (F.coalesce("all_led", "below") - 1).cast("long").alias("network_num"))


def merchant_referral_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    """Referrals of all merchants."""
    with scratch_tables(spark):
        tree = referral_tree(read_table(spark, folder, "opt_associator"), read_table(spark, folder, "opt_my_member"))
        return write_table(tree, run_folder(spark, "referral_tree"))
