"""Readers and writers: the wide log from CSV keeps clock text exactly; ids follow file order."""

import pyarrow.parquet as pq

import pytest
from pyspark.sql import functions as F

from sendwise.plans import preparation
from sendwise.sources.contact_log import LOG_COLUMNS, read_contact_log, read_contact_log_csv, write_contact_log_csv


def test_wide_csv_round_trip_keeps_text(spark, odd, scratch):
    log = read_contact_log(spark, f"{odd}/contact_log.parquet")
    log.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(f"{scratch}/log")
    back = read_contact_log_csv(spark, f"{scratch}/log")
    assert back.schema == log.schema
    assert back.count() == log.count()
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0
    assert back.where("ts1 like ' %' or to1 like ' %'").count() == log.where("ts1 like ' %' or to1 like ' %'").count()


def test_ids_follow_file_names_then_rows(spark, sf001, scratch):
    table = pq.read_table(f"{sf001}/contact_log.parquet")
    pq.write_table(table.slice(100, 50), f"{scratch}/b.parquet")
    pq.write_table(table.slice(0, 100), f"{scratch}/a.parquet")
    ids = read_contact_log(spark, scratch, with_ids=True).orderBy("client_id").collect()
    assert [r["client_id"] for r in ids] == list(range(1, 151))
    expected = table.slice(0, 150).column("x1").to_pylist()
    assert [r["x1"] for r in ids] == expected


INTERLEAVED = [c for j in range(1, 16) for c in (f"ts{j}", f"to{j}")] + ["m", "x3", "x2", "x1"]


@pytest.mark.parametrize("files", [2, 5])
def test_text_files_give_the_same_features(spark, odd, scratch, files):
    log = read_contact_log(spark, f"{odd}/contact_log.parquet", with_ids=True)
    # Clock texts made up for this test: a line break, quotes, a comma, a backslash and an empty text.
    strange = F.element_at(F.array(*map(F.lit, ["09:05\n", '"10:15"', "11:20,", "\\", "", "\r\n07:30", " 08:15 "])), (F.col("client_id") % 7 + 1).cast("int"))
    log = log.withColumn("ts2", F.when(F.col("client_id") % 5 == 0, strange).otherwise(F.col("ts2")))
    in_order = log.repartitionByRange(files, "client_id").sortWithinPartitions("client_id")
    write_contact_log_csv(in_order, f"{scratch}/log", INTERLEAVED)
    back = read_contact_log_csv(spark, f"{scratch}/log", with_ids=True)
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0
    expected = preparation.prepare.feature_table(log)
    got = preparation.feature_table_from_csv(spark, f"{scratch}/log")
    assert got.count() > 0 and got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_ids_do_not_depend_on_how_text_is_divided(spark, sf001, scratch):
    log = read_contact_log(spark, f"{sf001}/contact_log.parquet", with_ids=True)
    write_contact_log_csv(log.repartitionByRange(2, "client_id").sortWithinPartitions("client_id"), f"{scratch}/log")
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        back = read_contact_log_csv(spark, f"{scratch}/log", with_ids=True, multi_line=False)
        assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)


def test_unknown_and_missing_columns_fail(spark, odd, scratch):
    log = read_contact_log(spark, f"{odd}/contact_log.parquet")
    write_contact_log_csv(log.withColumnRenamed("ts3", "sent3"), f"{scratch}/log", [c if c != "ts3" else "sent3" for c in LOG_COLUMNS])
    with pytest.raises(ValueError, match="'ts3'.*'sent3'"):
        read_contact_log_csv(spark, f"{scratch}/log")
