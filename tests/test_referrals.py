import datetime as dt
import random

import pytest

from tests.conftest import table_set
from tillbook.plans.referrals import merchant_referral_tree_job, referral_tree

DAY = dt.datetime(2024, 1, 1)
MEMBERS = "my_member_id long, bind_type string, bind_ass_id long, member_id long, delete_flag int, creation_time timestamp_ntz"


def walked(merchants, members):
    """The same, one merchant and one step at a time."""
    above = {}
    for my_id, kind, boss, member, deleted, made in sorted(members, key=lambda m: (m[5], m[0])):
        if kind == "associator" and deleted == 0 and boss is not None:
            above.setdefault(member, boss)
    direct, network, ends = dict.fromkeys(merchants, 0), {m: set() for m in merchants}, {}
    for m in merchants:
        if above.get(m) in direct:
            direct[above[m]] += 1
        at, seen = m, [m]
        while (at := above.get(at)) is not None and at not in seen:
            seen.append(at)
        for other in seen[1:]:
            network.get(other, set()).add(m)
        ends[m] = (seen[-1], len(seen) - 1) if at is None else (None, None)
    return sorted((m, above.get(m), *ends[m], direct[m], len(network[m])) for m in merchants)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_chains_trees_and_cycles(spark):
    pick = random.Random(9)
    boss = {i: i + 1 for i in range(90)}                                    # a long chain
    boss |= {i: pick.randrange(100, i) for i in range(101, 200)}            # a tree
    boss |= {200: 201, 201: 202, 202: 200, 203: 200, 204: 203, 205: 205, 206: 205}   # cycles and what leads into them
    boss |= {300 + i: 300 + (i + 1) % 37 for i in range(37)}                # a long cycle
    members = [(i, "associator", b, m, 0, DAY) for i, (m, b) in enumerate(boss.items())]
    members += [(1000, "associator", 50, 150, 0, DAY + dt.timedelta(1)), (1001, "associator", 7, 400, 1, DAY),
                (1002, "member", 7, 401, 0, DAY), (1003, "associator", None, 402, 0, DAY)]
    merchants = [m for m in [*range(207), *range(300, 337), 400, 401, 402] if m % 11]   # the others are known by referrals only
    got = referral_tree(spark.createDataFrame([(m,) for m in merchants], "associator_id long"),
                        spark.createDataFrame(members, MEMBERS))
    assert rows(got) == walked(merchants, members)


def test_nobody_refers(spark):
    got = referral_tree(spark.createDataFrame([(1,), (2,)], "associator_id long"), spark.createDataFrame([], MEMBERS))
    assert rows(got) == [(1, None, 1, 0, 0, 0), (2, None, 2, 0, 0, 0)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_given_merchants(spark, tables):
    folder = table_set(tables)
    merchants = [r[0] for r in spark.read.parquet(f"{folder}/opt_associator.parquet").select("associator_id").collect()]
    members = spark.read.parquet(f"{folder}/opt_my_member.parquet").select(
        "my_member_id", "bind_type", "bind_ass_id", "member_id", "delete_flag", "creation_time").collect()
    assert rows(merchant_referral_tree_job(spark, folder)) == walked(merchants, members)
