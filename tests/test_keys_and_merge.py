import datetime as dt

import pytest
from pyspark.sql import functions as F

from carestar.operators import (
    Warehouse, assign_keys, changes, latest_per_key, replace_range, scd2, update_from, upsert, with_unknown,
)
from carestar.session import scratch_path, shuffles_freed


@pytest.fixture()
def store(spark):
    return Warehouse(spark, scratch_path(spark, "test-ops"), new=True)


def test_assign_keys_matches_rank_and_is_stable(spark, store):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 1000).alias("k"))
    for parts in (1, 3, 8):
        keyed = assign_keys(df.repartition(5), ["k"], "sk", 41, partitions=parts, store=store)
        rows = sorted((r.k, r.sk) for r in keyed.collect())
        assert [sk for _, sk in rows] == list(range(42, 42 + 500))
        assert [k for k, _ in rows] == sorted(k for k, _ in rows)


def test_assign_keys_on_empty_input(spark, store):
    empty = spark.createDataFrame([], "k long")
    assert assign_keys(empty, ["k"], "sk", 5, store=store).count() == 0


def test_latest_per_key_nulls_rank_lowest_and_ties_break_on_row_id(spark):
    df = spark.createDataFrame(
        [(1, None, 9, "a"), (1, dt.datetime(2008, 1, 1), 1, "b"), (1, dt.datetime(2008, 1, 1), 2, "c"),
         (2, None, 3, "d"), (2, None, 4, "e")],
        "k int, t timestamp_ntz, row_id int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["t", "row_id"]).collect()}
    assert got == {1: "c", 2: "e"}


def test_with_unknown_is_idempotent(spark):
    dim = spark.createDataFrame([(1, "x")], "sk int, name string")
    once = with_unknown(dim, {"sk": -1, "name": "Unknown"})
    twice = with_unknown(once, {"sk": -1, "name": "Unknown"})
    assert sorted(map(tuple, twice.collect())) == [(-1, "Unknown"), (1, "x")]


def test_upsert_ignores_null_versus_empty_and_case(spark, store):
    target = spark.createDataFrame([(1, "A", None, "t1"), (2, "B", "x", "t2"), (-1, "Unk", "Unknown", "u")],
                                   "sk int, code string, title string, other string")
    src = spark.createDataFrame([("a", "", "n1"), ("B", "y", "n2"), ("C", "z", "n3")],
                                "code string, title string, other string")
    t = target.withColumn("_k", F.lower("code"))
    s = src.withColumn("_k", F.lower("code"))
    merged, labelled = upsert(t, s, ["_k"], ["title"], ["title"], key_col="sk", order_by=["code"], store=store)
    got = sorted((r.sk, r.code, r.title, r.other) for r in merged.collect())
    assert got == [(-1, "Unk", "Unknown", "u"), (1, "A", None, "t1"), (2, "B", "y", "t2"), (3, "C", "z", "n3")]
    assert sorted((r.code, r.action) for r in labelled.collect()) == [("B", "UPDATE"), ("C", "INSERT")]


def test_changes_labels_only_affected_rows(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    src = spark.createDataFrame([(1, "A "), (2, "c"), (3, "d")], "k int, v string")
    assert sorted((r.k, r.action) for r in changes(target, src, ["k"], ["v"]).collect()) == [
        (2, "UPDATE"), (3, "INSERT")]


def test_scd2_versions(spark, store):
    ddl = ("sk int, item_id long, label string, validfrom timestamp_ntz, validto timestamp_ntz, iscurrent boolean")
    end = dt.datetime(9999, 12, 31)
    t1 = dt.datetime(2014, 1, 1)
    target = spark.createDataFrame([(1, 10, "a", t1, end, True), (2, 20, "b", t1, end, True),
                                    (3, 30, "c", t1, end, True)], ddl)
    src = spark.createDataFrame([(10, "a"), (20, "B2"), (40, "d")], "item_id long, label string")
    new = scd2(target, src, ["item_id"], ["label"], "2014-02-01 00:00:00", "sk", store=store)
    rows = sorted(tuple(r) for r in new.collect())
    t2 = dt.datetime(2014, 2, 1)
    assert rows == [(1, 10, "a", t1, end, True), (2, 20, "b", t1, t2, False), (3, 30, "c", t1, end, True),
                    (4, 20, "B2", t2, end, True), (5, 40, "d", t2, end, True)]
    current = new.where("iscurrent").groupBy("item_id").count()
    assert current.where("count != 1").count() == 0


def test_update_from_overwrites_with_null(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, w string")
    src = spark.createDataFrame([(1, None)], "k int, v string")
    assert sorted(map(tuple, update_from(target, src, ["k"], ["v"]).collect())) == [(1, None, "x"), (2, "b", "y")]


def test_replace_range_deletes_empty_days(spark):
    target = spark.createDataFrame([(20080107, 1.0), (20080108, 2.0), (20080109, 3.0), (20080112, 4.0)],
                                   "date_sk int, v double")
    src = spark.createDataFrame([(20080108, 20.0), (20080111, 5.0)], "date_sk int, v double")
    got = sorted(map(tuple, replace_range(target, src, "date_sk", 20080108, 20080111).collect()))
    assert got == [(20080107, 1.0), (20080108, 20.0), (20080111, 5.0), (20080112, 4.0)]


def test_store_commits_are_atomic_and_reloadable(spark, store):
    store.write("t", spark.range(3), audit={"procedure": "p"})
    store.write("t", spark.range(2), mode="append")
    store.set_state("t", last_processed_id=7)
    again = Warehouse(spark, store.root)
    assert again.read("t").count() == 5
    assert again.get_state("t")["last_processed_id"] == 7
    assert [r.affected_row_number for r in again.read("etl_log").collect()] == [3]


def test_next_in_group_matches_lead_with_a_hot_key(spark, store):
    from pyspark.sql.window import Window

    from carestar.operators.ordered import next_in_group

    # One key holds most rows, so it spans many range partitions; a few keys are tiny.
    hot = spark.range(0, 3000).select(F.lit(7).alias("k"), (F.col("id") * 13 % 3000).alias("t"), F.col("id").alias("r"))
    cold = spark.range(0, 40).select((F.col("id") % 9).alias("k"), (F.col("id") % 4).alias("t"),
                                     (F.col("id") + 100000).alias("r"))
    df = hot.unionByName(cold)
    got = {r.r: r.next_t for r in next_in_group(df, "k", ["t", "r"], ["t"], store=store).collect()}
    w = Window.partitionBy("k").orderBy("t", "r")
    expected = {r.r: r.n for r in df.withColumn("n", F.lead("t").over(w)).collect()}
    assert got == expected and len(got) == 3040


def test_running_by_key_matches_windows_with_a_hot_key(spark, store):
    from pyspark.sql.window import Window

    from carestar.operators.ordered import ranged_rows, running_by_key

    hot = spark.range(0, 2500).select(F.lit(3).alias("k"), F.col("id").alias("t"), ((F.col("id") * 7) % 101).alias("v"))
    cold = spark.range(0, 60).select((F.col("id") % 7).alias("k"), (F.col("id") + 10000).alias("t"),
                                     (F.col("id") % 5).alias("v"))
    df = hot.unionByName(cold)
    r = ranged_rows(df, "k", ["t"], store)
    r = running_by_key(r, "k", "v", "max", "m", inclusive=False)
    r = running_by_key(r, "k", "v", "sum", "s", inclusive=True)
    got = {(x.k, x.t): (x.m, x.s) for x in r.collect()}
    w = Window.partitionBy("k").orderBy("t")
    exp = df.withColumn("m", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
        "s", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert got == {(x.k, x.t): (x.m, x.s) for x in exp.collect()} and len(got) == 2560


def test_upsert_rejects_repeated_source_keys_without_a_store(spark):
    from carestar.operators.merge import upsert

    target = spark.createDataFrame([(1, "a")], "id int, name string")
    with pytest.raises(ValueError, match="more than once"):
        upsert(target, spark.createDataFrame([(1, "b"), (1, "c")], "id int, name string"), ["id"], ["name"])


def test_shuffle_files_go_when_their_query_ends(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    with pytest.raises(ZeroDivisionError), shuffles_freed(spark):
        assert spark.conf.get(setting) == "true"
        1 / 0
    assert spark.conf.get(setting) == before
