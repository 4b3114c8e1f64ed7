"""Clock parsing, delay wrapping and day blocks on hand-picked texts."""

from pyspark.sql import functions as F

from sendwise.functions.clock import clock_hour, clock_minutes, day_block, level_flag, response_delay


def test_clock_texts(spark):
    texts = ["00:00", "23:59", "-1:05", "9:05", " 08:15", "24:10", "09:05:41", "ab:cd", "", "+1:05", "\t9:05", "5.:05"]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = {r["c"]: (r["h"], r["m"]) for r in df.select("c", clock_hour("c").alias("h"), clock_minutes("c").alias("m")).collect()}
    assert got["00:00"] == (0, 0)
    assert got["23:59"] == (23, 1439)
    assert got["-1:05"] == (-1, -55)
    assert got["9:05"] == (None, None)
    assert got[" 08:15"] == (None, None)
    assert got["24:10"] == (24, 1450)
    assert got["09:05:41"] == (9, 545)
    assert got["ab:cd"] == (None, None)
    assert got[""] == (None, None)
    assert got["+1:05"] == (1, 65)
    assert got["\t9:05"] == (9, 545)
    assert got["5.:05"] == (None, None)


def test_delay_wraps_once(spark):
    df = spark.createDataFrame([(600, 600), (1430, 10), (100, 50), (1500, -60)], "s int, o int")
    got = [r[0] for r in df.select(response_delay("s", "o")).collect()]
    assert got == [0, 20, 1390, -120]


def test_day_block_edges(spark):
    df = spark.createDataFrame([(h,) for h in (-1, 0, 6, 7, 12, 13, 23, 24, 26)], "h int")
    got = [r[0] for r in df.select(day_block("h")).collect()]
    assert got == [0, 0, 0, 1, 1, 2, 2, 0, 0]


def test_level_flag_null_and_unseen(spark):
    df = spark.createDataFrame([(0,), (1,), (3,), (4,), (None,)], "x3 int")
    assert [r[0] for r in df.select(level_flag("x3")).collect()] == [1, 0, 1, 0, 0]


def test_no_python_udf_in_clock_plan(spark):
    df = spark.createDataFrame([("09:05",)], "c string").select(clock_minutes(F.col("c")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
