"""JDBC paths against Spark's embedded Derby (in-process, no server),
delimited files, and the dimension lookups."""

import uuid

import pytest
from pyspark.sql import functions as F
from tillbook.operators.relational import AmbiguousLookup, pair_label, scalar_lookup
from tillbook.sources import files, jdbc

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture
def derby_url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def test_query_and_range_scans(spark, derby_url):
    rows = spark.range(0, 100).select(F.col("id").alias("ID"),
                                      (F.col("id") % 7).cast("int").alias("GRP"))
    rows.write.format("jdbc").option("url", derby_url).option("dbtable", "ITEMS") \
        .options(**DERBY).save()
    q = jdbc.query_scan(spark, derby_url, "SELECT GRP, COUNT(*) AS N FROM ITEMS GROUP BY GRP",
                        DERBY)
    assert sum(r.N for r in q.collect()) == 100
    lo, hi, n = jdbc.id_bounds(spark, derby_url, "ITEMS", "ID", DERBY)
    assert (lo, hi, n) == (0, 99, 100)
    part = jdbc.id_range_scan(spark, derby_url, "ITEMS", "ID", 10, 30, 4, DERBY)
    assert part.rdd.getNumPartitions() == 4
    assert sorted(r.ID for r in part.collect()) == list(range(10, 30))


def test_delimited_file_by_name(spark, scratch_dir):
    path = scratch_dir + "/in.txt"
    # a made-up export with a custom separator and a quoted multi-line field
    with open(path, "w", encoding="utf-8") as f:
        f.write('PRICE|id\n"1.50"|7\n"2\n"|8\n')
    schema = spark.createDataFrame([], "id long, price string, qty int").schema
    out = files.append_file_by_name(spark, path, schema, scratch_dir + "/t", sep="|")
    assert sorted(map(tuple, out.collect())) == [(7, "1.50", None), (8, "2\n", None)]


def test_lookups(spark):
    shops = spark.createDataFrame([(1, 10, 11, 1, 2), (2, 10, 99, 3, 4)],
                                  "id long, province long, city long, t1 int, t2 int")
    area = spark.createDataFrame([(10, "浙江"), (11, "杭州")], "area_id long, name string")
    labels = {r.id: r.location for r in
              pair_label(shops, area, "province", "city", "area_id", "name", "location").collect()}
    assert labels == {1: "浙江--杭州", 2: None}
    types = spark.createDataFrame([(1, 2, "a", "b")], "x int, y int, n1 string, n2 string")
    out = scalar_lookup(shops, types, {"t1": "x", "t2": "y"},
                        F.concat("n1", F.lit("--"), "n2"), "label")
    assert {r.id: r.label for r in out.collect()} == {1: "a--b", 2: None}
    with pytest.raises(AmbiguousLookup):
        scalar_lookup(shops, types.unionByName(types), {"t1": "x", "t2": "y"}, "n1", "label")


def test_row_counts_over_a_catalog(spark):
    from tillbook.plans.audits import table_row_counts
    from tillbook.sources.tables import catalog_tables
    spark.range(3).createOrReplaceTempView("rc_a")
    spark.range(5).createOrReplaceTempView("rc_b")
    tables = {k: v for k, v in catalog_tables(spark, exclude=["rc_b"]).items()
              if k.startswith("rc_")}
    assert [tuple(r) for r in table_row_counts(tables).collect()] == [("rc_a", 3)]
