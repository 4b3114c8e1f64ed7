"""Repeated exports: the stored features follow the latest export, whatever the order and batching."""

import duckdb
import pytest
from pyspark.sql import functions as F

from comparing import assert_same
from sendwise.plans import exports
from sendwise.plans.exports_sql import CURRENT_FEATURES_SQL


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_features_equal_sql(spark, data_dir, which):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW client_exports AS SELECT * FROM read_parquet('{data_dir}/{which}/client_exports.parquet')")
    got = exports.refresh_feature_table(spark, f"{data_dir}/{which}").toPandas()
    assert_same(got.drop(columns="split"), con.sql(CURRENT_FEATURES_SQL).df())
    assert got.groupby("client_id")["split"].nunique().max() == 1
    assert 0.6 < got.drop_duplicates("client_id")["split"].eq("train").mean() < 0.8


def test_order_batching_and_repetition_change_nothing(spark, odd, scratch):
    rows = spark.read.schema(exports.EXPORT_SCHEMA).parquet(f"{odd}/client_exports.parquet").cache()
    middle = rows.agg(F.expr("percentile_approx(cast(exported_at as timestamp), 0.5)").cast("timestamp_ntz")).first()[0]
    old, new = rows.where(F.col("exported_at") < middle), rows.where(F.col("exported_at") >= middle)

    def store(name, *batches):
        for i, batch in enumerate(batches):
            exports.apply_exports(batch, f"{scratch}/{name}", i)
        return exports.current_features(spark, f"{scratch}/{name}").toPandas()

    expected = store("whole", rows)
    assert len(expected)
    assert_same(store("in_order", old, new), expected)
    assert_same(store("late", new, old, new), expected)
    exports.apply_exports(old, f"{scratch}/late", 1)  # a batch that is applied again
    exports.merge_batches(spark, f"{scratch}/late", f"{scratch}/merged")
    exports.apply_exports(old, f"{scratch}/merged", 1)
    assert_same(exports.current_features(spark, f"{scratch}/merged").toPandas(), expected)


def test_an_empty_latest_export_removes_the_client(spark, odd, scratch):
    rows = spark.read.schema(exports.EXPORT_SCHEMA).parquet(f"{odd}/client_exports.parquet")
    exports.apply_exports(rows, scratch, 0)
    client = exports.current_features(spark, scratch).first()["client_id"]
    gone = rows.where(F.col("client_id") == client).limit(1).withColumns({"exported_at": F.expr("timestamp_ntz'2100-01-01'"), "x1": F.lit(None).cast("double")})
    exports.apply_exports(gone, scratch, 1)
    assert exports.current_features(spark, scratch).where(F.col("client_id") == client).count() == 0
