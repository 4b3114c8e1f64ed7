"""Choose the boosted model's settings by cross-validation over clients."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.models import evaluation, fast_model
from sendwise.models.boost import AsymmetricBoostModel
from sendwise.operators.ranking import hash_rank
from sendwise.plans.modelling import fit_boost
from sendwise.plans.tables import features_test, features_train
from sendwise.session import scratch_path

RESULT = "penalty int, rounds int, cv_mae double, is_best int, test_mae double"


def client_folds(rows: DataFrame, folds: int, seed: int = 33) -> DataFrame:
    """Add ``fold`` (0 to ``folds - 1``), the same on all rows of a client; folds hold equally many clients, give or take one."""
    ranked = hash_rank(rows.select("client_id").distinct(), ["client_id"], seed, "_rank", salt="fold")
    return rows.join(ranked.select("client_id", F.pmod("_rank", F.lit(folds)).cast("int").alias("fold")), "client_id")


def _total_waits(rows: DataFrame, predictions: Sequence[str]) -> tuple[int, list[float]]:
    """Number of clients, and their summed waits under each column of predictions."""
    wait = [F.min(evaluation.wrapped_wait(p)).alias(p) for p in predictions]
    totals = rows.groupBy("client_id").agg(*wait).agg(F.count(F.lit(1)), *(F.sum(p) for p in predictions)).first()
    return totals[0], [x or 0.0 for x in totals[1:]]


def cross_validate(rows: DataFrame, penalties: Sequence[int], rounds: Sequence[int], folds: int, parallelism: int = 5) -> dict[tuple[int, int], float]:
    """Mean wait of all clients for each penalty and number of rounds, each client scored by models that never saw it.

    The fast-responder model whose scores the boosted model uses is fitted anew in each fold. A run
    of few rounds is the beginning of a longer one, so each fold and penalty is fitted once. Folds are
    fitted ``parallelism`` at a time.
    """
    folded = client_folds(rows, folds).persist(StorageLevel.MEMORY_AND_DISK)

    def validate(fold: int) -> tuple[int, dict[tuple[int, int], float]]:
        known, held = folded.where(F.col("fold") != fold), folded.where(F.col("fold") == fold)
        fast = fast_model.fit_fast_model(known)
        known, held = fast_model.add_fast_scores(known, fast), fast_model.add_fast_scores(held, fast)
        names = {(p, r): f"pred_{p}_{r}" for p, r in product(penalties, rounds)}
        for penalty in penalties:
            model = fit_boost(known, penalty=float(penalty), rounds=max(rounds))
            for r in rounds:
                held = model.after(r).transform(held, names[penalty, r])
        clients, waits = _total_waits(held, list(names.values()))
        return clients, dict(zip(names, waits, strict=True))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(inheritable_thread_target(rows.sparkSession)(validate), range(folds)))
    folded.unpersist()
    totals: dict[tuple[int, int], float] = defaultdict(float)
    for _, waits in results:
        for candidate, wait in waits.items():
            totals[candidate] += wait
    return {c: total / max(1, sum(n for n, _ in results)) for c, total in totals.items()}


def tune_boost_model(
    spark: SparkSession, tables: str, penalties: Sequence[int] = (10, 100), rounds: Sequence[int] = (10, 20), folds: int = 5, model_path: str | None = None
) -> DataFrame:
    """Mean client wait of each candidate over held-out training clients, and of the best one on the test split.

    The best candidate (ties: smaller penalty, then fewer rounds) is fitted again on all training rows, saved below
    ``model_path``, and scores the test split as reloaded.
    """
    train = features_train(spark, tables)
    means = cross_validate(train, penalties, rounds, folds)
    best = min(means, key=lambda c: (means[c], *c))
    path = model_path or scratch_path(spark, "tuned-boost")
    fast = fast_model.fit_fast_model(train)
    fast.write().save(f"{path}/fast_model")
    fit_boost(fast_model.add_fast_scores(train, fast), penalty=float(best[0]), rounds=best[1]).save(f"{path}/boost")
    test = AsymmetricBoostModel.load(f"{path}/boost").transform(fast_model.add_fast_scores(features_test(spark, tables), fast))
    clients, (total,) = _total_waits(test, ["pred"])
    test_mae = total / clients if clients else None
    return spark.createDataFrame([(*c, m, int(c == best), test_mae if c == best else None) for c, m in sorted(means.items())], RESULT)
