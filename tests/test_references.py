import pytest

from tests.conftest import table_set
from tests.oracle import assert_same
from tillbook.plans import references


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (references.reference_integrity_audit_job, references.REFERENCE_INTEGRITY_SQL),
    ])
def test_matches_sql(spark, tables, job, sql):
    folder = table_set(tables)
    assert_same(job(spark, folder), folder, sql)


def test_references_of_empty_tables(spark):
    parent = spark.createDataFrame([(1, 2), (2, None)], "id long, boss long")
    child = spark.createDataFrame([], "id long, owner int")
    refs = [("parent", "boss", "parent"), ("child", "owner", "parent")]
    got = references.reference_audit({"parent": parent, "child": child}, refs)
    assert sorted(map(tuple, got.collect())) == [("child", "owner", "parent", 0, 0, 0, 0), ("parent", "boss", "parent", 2, 1, 0, 0)]


def test_each_table_is_scanned_once(spark):
    plan = references.reference_integrity_audit_job(spark, table_set("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 14
