"""User-callback operators on small rows built here (including nulls)."""

import pandas as pd
from pyspark.sql import functions as F

from tidewater.operators import records as R


def rows(spark):
    data = [("k1", "a", 0, 1), ("k2", "bb", 0, 2), (None, "c", 0, 3), ("k1", None, 1, 1),
            ("k1", "dd", 1, 2)]
    return spark.createDataFrame(data, "key string, value string, partition int, offset long")


def test_filter_with_pandas_udf(spark):
    @F.pandas_udf("boolean")
    def long_value(v: pd.Series) -> pd.Series:
        return v.str.len() >= 2

    out = R.filter_records(rows(spark), long_value("value")).select("value").collect()
    assert sorted(r.value for r in out) == ["bb", "dd"]


def test_map_rekey_flat_map(spark):
    df = rows(spark)
    m = R.map_values(df, F.upper("value")).select("value").collect()
    assert sorted(r.value for r in m if r.value) == ["A", "BB", "C", "DD"]
    rk = R.rekey(df, F.coalesce("key", F.lit("none"))).select("key").distinct().collect()
    assert sorted(r.key for r in rk) == ["k1", "k2", "none"]
    fm = R.flat_map_values(df, F.split("value", ""), position="pos").filter("offset = 2")
    assert sorted((r.value, r.pos) for r in fm.collect()) == [
        ("b", 0), ("b", 1), ("d", 0), ("d", 1)]


def test_group_by_key_drops_null_keys(spark):
    got = R.group_by_key(rows(spark)).count().collect()
    assert sorted((r.key, r["count"]) for r in got) == [("k1", 3), ("k2", 1)]


def test_fold_with_seed(spark):
    df = rows(spark).withColumn("n", F.length("value"))
    got = R.fold(df, ["key"], "n", F.lit(100), lambda a, b: a + b, ["partition", "offset"])
    assert {r.key: r.value for r in got.collect()} == {"k1": 103, "k2": 102, None: 101}
    cat = R.fold(df, ["key"], "value", F.lit(">"), F.concat, ["partition", "offset"])
    assert {r.key: r.value for r in cat.collect()}["k1"] == ">add"


def test_tap_counts_without_changing_rows(spark):
    df, obs = R.tap(rows(spark), "t", seen=F.count(F.lit(1)),
                    keyless=F.count(F.when(F.col("key").isNull(), 1)))
    assert df.count() == 5
    assert obs.get == {"seen": 5, "keyless": 1}
