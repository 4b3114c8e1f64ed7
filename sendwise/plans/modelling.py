"""Modelling jobs: the fast-responder model, four send-time predictors and their waits.

All models are fitted on the training table only and score the unfiltered
test table. ``p_fast`` (the fast-responder probability) is stacked into the
forest and boosting features; training scores are in-sample.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwise.functions.clock import level_flag
from sendwise.models import baseline, evaluation, fast_model, forest
from sendwise.models.boost import AsymmetricBoost, AsymmetricBoostModel, asymmetric_gradients
from sendwise.operators import distributions as D
from sendwise.operators import labels as L
from sendwise.plans.tables import features_test, features_train, new_clients
from sendwise.session import complete_table, scratch_path
from sendwise.sources.features import write_feature_csv

BOOST_FEATURES = ("x2", "p_fast")
MODELS = ("baseline", "forest", "forest_block", "boost")


def _scored_splits(train: DataFrame, test: DataFrame):
    """Fit the fast-responder model and stack ``p_fast`` onto both tables."""
    model = fast_model.fit_fast_model(train)
    return model, fast_model.add_fast_scores(train, model), fast_model.add_fast_scores(test, model)


def fit_fast_responder_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fitted intercept and weights of the fast-responder logistic model."""
    model = fast_model.fit_fast_model(features_train(spark, tables))
    return fast_model.model_coefficients(spark, model)


def fast_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """AUC and accuracy of the fast-responder model per split, at client grain."""
    train, test = features_train(spark, tables), features_test(spark, tables)
    model = fast_model.fit_fast_model(train)
    clients = None
    for name, df in (("train", train), ("test", test)):
        part = fast_model.add_fast_scores(
            df.select("client_id", "x1", "x3", "is_fast").distinct(), model
        ).select(F.lit(name).alias("split"), "client_id", "is_fast", "p_fast", "pred_fast")
        clients = part if clients is None else clients.unionByName(part)
    auc = evaluation.roc_auc(clients, "is_fast", "p_fast", by=("split",))
    acc = evaluation.accuracy(clients, "is_fast", "pred_fast", by=("split",))
    both = clients.groupBy("split").agg(
        F.count_if(F.col("is_fast") == 1).alias("_p"), F.count_if(F.col("is_fast") != 1).alias("_n")
    )
    return (
        both.join(auc, "split", "left")
        .join(acc, "split", "left")
        .select(
            "split",
            "auc",
            F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("accuracy")).alias("accuracy"),
        )
    )


def stack_fast_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every message row of both splits with ``x3_flag``, ``p_fast`` and ``pred_fast``."""
    _, train, test = _scored_splits(features_train(spark, tables), features_test(spark, tables))
    cols = ["client_id", "slot", "open_min", "x3_flag", "p_fast", "pred_fast"]
    return train.select(F.lit("train").alias("split"), *cols).unionByName(
        test.select(F.lit("test").alias("split"), *cols)
    )


def x1_auc(spark: SparkSession, tables: str) -> DataFrame:
    """How well x1 alone ranks fast responders above the others, per split."""
    out = None
    for name, df in (("train", features_train(spark, tables)), ("test", features_test(spark, tables))):
        part = df.select(F.lit(name).alias("split"), "client_id", "x1", "is_fast").distinct()
        out = part if out is None else out.unionByName(part)
    return evaluation.roc_auc(out, "is_fast", "x1", by=("split",))


def x3_flag_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Share of clients whose x3 flag equals their fast-responder label, per split."""
    out = None
    for name, df in (("train", features_train(spark, tables)), ("test", features_test(spark, tables))):
        part = df.select(F.lit(name).alias("split"), "client_id", "x3", "is_fast").distinct()
        out = part if out is None else out.unionByName(part)
    return evaluation.accuracy(out.withColumn("x3_flag", level_flag("x3")), "is_fast", "x3_flag", by=("split",))


def asymmetric_gradients_at_540(spark: SparkSession, tables: str) -> DataFrame:
    """Gradient and curvature of the asymmetric loss at a fixed prediction of 540."""
    train = features_train(spark, tables)
    return asymmetric_gradients(train, "open_min", 540.0).select(
        "client_id", "slot", "open_min", "residual", "grad", "hess"
    )


def fit_boost(train_scored: DataFrame, **params) -> AsymmetricBoostModel:
    """Fit the final model on daytime training rows (hours 7-23)."""
    day = L.daytime(train_scored)
    return AsymmetricBoost(list(BOOST_FEATURES), "open_min", **params).fit(day)


def asymmetric_boost_send_time(spark: SparkSession, tables: str) -> DataFrame:
    """Boosted send minute for every test message."""
    _, train, test = _scored_splits(features_train(spark, tables), features_test(spark, tables))
    model = fit_boost(train)
    return model.transform(test).select("client_id", "slot", "open_min", "pred")


def predicted_hour_density(spark: SparkSession, tables: str) -> DataFrame:
    """Unit-area histogram of the boosted model's predicted send hour over test rows."""
    preds = asymmetric_boost_send_time(spark, tables).select((F.col("pred") / 60.0).alias("pred_hour"))
    return D.density_histogram(preds, "pred_hour", bins=24)


def forest_send_time(spark: SparkSession, tables: str) -> DataFrame:
    _, train, test = _scored_splits(features_train(spark, tables), features_test(spark, tables))
    return forest.forest_send_time(train, test).select("client_id", "slot", "open_min", "pred")


def forest_block_send_time(spark: SparkSession, tables: str) -> DataFrame:
    _, train, test = _scored_splits(features_train(spark, tables), features_test(spark, tables))
    return forest.forest_block_send_time(train, test).select("client_id", "slot", "open_min", "pred")


def forest_oob_accuracy(spark: SparkSession, tables: str, trees: int = forest.TREES) -> DataFrame:
    """Out-of-bag accuracy of the block forest on daytime training rows."""
    train = features_train(spark, tables)
    day = fast_model.add_fast_scores(L.daytime(train), fast_model.fit_fast_model(train))
    return forest.oob_accuracy(day, trees=trees)


def mixture_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Two-peak baseline send minute per test message, weighted by the morning share."""
    train, test = features_train(spark, tables), features_test(spark, tables)
    share = L.morning_share(train).first()["morning_share"]
    return baseline.mixture_send_time(test, share if share is not None else 0.5).select(
        "client_id", "slot", "open_min", "pred"
    )


def baseline_wait_metrics(spark: SparkSession, tables: str) -> DataFrame:
    waits = evaluation.client_wait(mixture_baseline(spark, tables), "pred")
    return evaluation.wait_metrics(waits)


def client_wait_at_555(spark: SparkSession, tables: str) -> DataFrame:
    """Each test client's wait under a fixed prediction of 555 (sent at 540)."""
    return evaluation.client_wait(features_test(spark, tables).withColumn("pred", F.lit(555.0)), "pred")


def wait_metrics_at_555(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.wait_metrics(client_wait_at_555(spark, tables))


def predict_send_times(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit the four predictors on ``train``; model, client_id, x3, is_fast, open_min and pred of every ``test`` row.

    Each model adds its column to the same rows, so that ``test`` is read once when all of them score it.
    """
    _, train_s, scored = _scored_splits(train, test)
    train_s = train_s.select(*forest.FOREST_FEATURES, "open_min", "open_hour", "open_block").persist(StorageLevel.MEMORY_AND_DISK)
    share = L.morning_share(train_s).first()["morning_share"]
    scored = baseline.mixture_send_time(scored, share if share is not None else 0.5, pred_col="baseline")
    scored = forest.forest_send_time(train_s, scored).withColumnRenamed("pred", "forest")
    scored = forest.forest_block_send_time(train_s, scored).withColumnRenamed("pred", "forest_block")
    scored = fit_boost(train_s).transform(scored, "boost")
    train_s.unpersist()
    each = F.inline(F.array(*(F.struct(F.lit(name).alias("model"), F.col(name).alias("pred")) for name in MODELS)))
    return scored.select("client_id", "x3", "is_fast", "open_min", each)


def compare_send_time_models(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit the four predictors on ``train``; wait metrics on ``test``, one row per model."""
    waits = evaluation.client_wait(predict_send_times(train, test), "pred", by=("model",))
    return evaluation.wait_metrics(waits, by=("model",))


def segment_waits(predictions: DataFrame) -> DataFrame:
    """Wait metrics per model, x3 level and fast-responder flag, and the gain in mean wait over the baseline.

    A client whose rows disagree on its segment counts in each, with that segment's rows only.
    """
    segment = ("x3", "is_fast")
    waits = evaluation.client_wait(predictions, "pred", by=("model", *segment))
    metrics = evaluation.wait_metrics(waits, ("model", *segment), F.count(F.lit(1)).alias("clients"))
    of_baseline = F.max(F.when(F.col("model") == "baseline", F.col("mae"))).over(Window.partitionBy(*segment))
    columns = ["model", *segment, "clients", "rmse", "mae", "pct_lt_60", "pct_lt_120", "pct_gt_480"]
    return metrics.select(*columns, (of_baseline - F.col("mae")).alias("mae_gain"))


def model_waits_by_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Where the send-time predictors gain over the baseline: wait metrics per kind of client."""
    return segment_waits(predict_send_times(features_train(spark, tables), features_test(spark, tables)))


def boost_penalty_sweep(spark: SparkSession, tables: str, penalties: Sequence[int] = (1, 10, 100)) -> DataFrame:
    """Wait metrics and share of late sends of the boosted model under several penalties for sending late."""
    _, train, test = _scored_splits(features_train(spark, tables), features_test(spark, tables))
    boosts = {p: AsymmetricBoost(list(BOOST_FEATURES), "open_min", penalty=float(p)) for p in penalties}
    points, counts = next(iter(boosts.values())).count(L.daytime(train))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    for p, boost in boosts.items():
        test = boost.fit_counts(points, counts).transform(test, f"pred_{p}")
    counts.unpersist()

    def of_client(p: int) -> Column:
        late = F.col(f"pred_{p}") > F.col("open_min")
        wait = F.min(evaluation.wrapped_wait(f"pred_{p}"))
        return F.struct(F.lit(p).alias("penalty"), wait.alias("wait_min"), F.count_if(late).alias("late"), F.count(late).alias("sent"))

    waits = test.groupBy("client_id").agg(F.array(*map(of_client, boosts)).alias("waits")).select(F.inline("waits"))
    pct_late = 100.0 * F.try_divide(F.sum("late"), F.sum("sent"))
    return evaluation.wait_metrics(waits, ("penalty",), pct_late.alias("pct_late"))


def train_and_compare_send_time_models(spark: SparkSession, tables: str) -> DataFrame:
    return compare_send_time_models(features_train(spark, tables), features_test(spark, tables))


def send_time_end_to_end(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Prepare and split the log, write both feature tables, read them back, compare models.

    A run that was stopped can be started again with the same ``output``: a table that it
    wrote completely is used as it is, and only a missing one is prepared. Each attempt
    writes to a folder of its own, so what an interrupted one left behind does no harm.
    """
    from sendwise.plans.splits import assert_no_leakage, feature_splits, read_splits
    from sendwise.plans.tables import contact_log

    base = output or scratch_path(spark, "end-to-end")
    paths = {name: complete_table(spark, f"{base}/features_{name}") for name in ("train", "test")}
    missing = [name for name, path in paths.items() if path is None]
    if missing:
        tagged = feature_splits(contact_log(spark, tables))
        for name in missing:
            paths[name] = f"{base}/features_{name}/{uuid.uuid4().hex}"
            write_feature_csv(tagged.where(F.col("split") == name), paths[name], compression="gzip")
    written = read_splits(spark, paths)
    train = written.where(F.col("split") == "train").drop("split")
    test = written.where(F.col("split") == "test").drop("split")
    assert_no_leakage(train, test)
    return compare_send_time_models(train, test)


def score_new_clients(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Fit the boosted model, save and reload it, then predict each new client's send minute.

    Both stages (the fast-responder model feeding ``p_fast`` and the boosted
    trees) are saved under ``model_path`` and scoring uses the reloaded copies.
    """
    from pyspark.ml.classification import LogisticRegressionModel

    train = features_train(spark, tables)
    fast = fast_model.fit_fast_model(train)
    fitted = fit_boost(fast_model.add_fast_scores(train, fast))
    path = model_path or scratch_path(spark, "boost-model")
    fast.write().overwrite().save(f"{path}/fast_model")
    fitted.save(f"{path}/boost")
    fast_loaded = LogisticRegressionModel.load(f"{path}/fast_model")
    boost_loaded = AsymmetricBoostModel.load(f"{path}/boost")
    scored = boost_loaded.transform(fast_model.add_fast_scores(new_clients(spark, tables), fast_loaded))
    return scored.select("client_id", F.col("pred").alias("send_min"))


def _hour_waits(test: DataFrame, slack: int) -> DataFrame:
    """Each client's smallest wait for every send hour, as one array per client."""
    smallest = [F.min(w) for w in evaluation.waits_by_hour(F.col("open_min"), slack)]
    return test.groupBy("client_id").agg(F.array(*smallest).alias("waits"))


def wait_by_send_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Wait metrics of the test clients if every message were sent at one fixed hour.

    One row per send hour 0-23: the yardstick a per-client send time has to beat.
    Messages go out on the hour, so no slack is added.
    """
    waits = _hour_waits(features_test(spark, tables), 0).select("client_id", F.posexplode("waits").alias("send_hour", "wait_min"))
    return evaluation.wait_metrics(waits.withColumn("wait_min", F.col("wait_min").cast("double")), by=("send_hour",))


def best_send_hour_per_client(spark: SparkSession, tables: str) -> DataFrame:
    """The send hour that suits each test client's observed opens best, and the wait it leaves."""
    best = _hour_waits(features_test(spark, tables), evaluation.SLACK).select("client_id", evaluation.best_hour(F.col("waits")).alias("best"))
    return best.select("client_id", F.col("best.hour").alias("send_hour"), F.col("best.wait").alias("wait_min"))


def backtest_own_history(scored: DataFrame) -> DataFrame:
    """Mean wait of each client's latest message if sent by its own history, by one common hour or by ``pred``.

    ``scored`` has client_id, slot, open_min and pred; rows that repeat a client's slot count once.
    The highest slot of a client is predicted from its other slots, so clients with one slot are left out.
    """
    waits = evaluation.waits_by_hour(F.col("open_min"), evaluation.SLACK)
    messages = scored.dropDuplicates(["client_id", "slot"]).select("client_id", F.struct("slot", "open_min", "pred", F.array(*waits).alias("waits")).alias("m"))
    sums = F.array(*(F.sum(F.col("m.waits")[h]) for h in range(24)))
    clients = messages.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"), F.max("m").alias("next"), sums.alias("sums")).where("n > 1")
    history = F.zip_with("sums", "next.waits", lambda with_next, w: with_next - w)
    d = F.col("next.open_min") - F.col("next.pred") + evaluation.SLACK
    outcomes = clients.select(
        history.alias("history"),
        F.col("next.waits").alias("waits"),
        F.col("next.waits")[evaluation.best_hour(history)["hour"]].alias("own"),
        F.when(d < 0, d + 1440).otherwise(d).alias("boost"),
    )
    totals = outcomes.agg(
        F.count(F.lit(1)).alias("clients"),
        F.array(*(F.sum(F.col("history")[h]) for h in range(24))).alias("history"),
        F.array(*(F.avg(F.col("waits")[h]) for h in range(24))).alias("by_hour"),
        F.avg("own").alias("own_mae"),
        F.avg("boost").alias("boost_mae"),
    )
    common = F.when(F.col("clients") > 0, evaluation.best_hour(F.col("history"))["hour"])
    return totals.select("clients", common.alias("common_hour"), "own_mae", F.col("by_hour")[common].alias("common_mae"), "boost_mae")


def own_history_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Whether a known client's next open is better predicted by its own earlier opens than by a model."""
    return backtest_own_history(asymmetric_boost_send_time(spark, tables))
