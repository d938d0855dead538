"""L2 logistic regression, with balanced classes or plain, and its evaluation.

The model is fitted on sufficient statistics: the data is first reduced, in
Spark, to one row per (model, distinct feature vector, label) with its row
count. The weighted objective over those rows equals the objective over the raw
rows, so no raw row is revisited while iterating. Each Newton step of all models
is one aggregation over that table; the driver sees a few sums per model.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorscope.operators.ordering import running_sum
from tutorscope.sources.store import reliable_checkpoint

#: A fit ends with the step whose largest move is below this; the next would be about its square.
LAST_STEP = 1e-4


def _derivatives(
    rows: DataFrame, features: Sequence[str], label: str, model: str, tried: dict[tuple, tuple[float, np.ndarray]]
) -> dict[tuple, tuple[float, np.ndarray, np.ndarray]]:
    """Weighted loss, gradient and Hessian of every tried fit, keyed like ``tried`` by (model, C).

    ``tried`` gives each fit's weight of a positive row, that of a negative one, and its coefficients.
    """
    keys = list(tried)
    fits = rows.sparkSession.createDataFrame(
        [(i, k[0], positive, negative, b.tolist()) for i, (k, (positive, negative, b)) in enumerate(tried.items())],
        f"_fit int, {model} {rows.schema[model].dataType.simpleString()}, _positive double, _negative double, _b array<double>",
    )
    x = [F.lit(1.0), *[F.col(f).cast("double") for f in features]]
    y = F.col(label).cast("double")
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    scored = rows.join(F.broadcast(fits), model).select(
        "_fit",
        *[v.alias(f"_x{i}") for i, v in enumerate(x)],
        y.alias("_y"),
        (F.col("_cnt") * F.when(y == 1, F.col("_positive")).otherwise(F.col("_negative"))).alias("_w"),
        sum(F.col("_b")[i] * v for i, v in enumerate(x)).alias("_z"),
    )
    p = 1 / (1 + F.exp(-F.col("_z")))
    loss = F.log1p(F.exp(-F.abs("_z"))) + F.greatest(F.col("_z"), F.lit(0.0)) - F.col("_y") * F.col("_z")
    sums = scored.withColumns({"_off": F.col("_w") * (p - F.col("_y")), "_bend": F.col("_w") * p * (1 - p)}).groupBy("_fit").agg(
        F.sum(F.col("_w") * loss),
        *[F.sum(F.col("_off") * F.col(f"_x{i}")) for i in range(len(x))],
        *[F.sum(F.col("_bend") * F.col(f"_x{i}") * F.col(f"_x{j}")) for i, j in pairs],
    )
    out = {}
    for fit, total, *rest in sums.collect():
        hessian = np.zeros((len(x), len(x)))
        for (i, j), v in zip(pairs, rest[len(x) :]):
            hessian[i, j] = hessian[j, i] = v
        out[keys[fit]] = total, np.array(rest[: len(x)]), hessian
    return out


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    c_values: Sequence[float],
    model_col: str | None = None,
    count_col: str | None = None,
    start: Sequence[float] | None = None,
    balanced: bool = True,
) -> dict:
    """Fit the L2 logistic objective for each model and each C.

    Minimises ``½‖b‖² + C·Σ wᵢ·lossᵢ`` (intercept unpenalised) with class weights
    ``wᵢ = n / (2·n_label)`` computed over each model's own rows, or 1 without ``balanced``. ``model_col``
    names a column that splits the rows into independent fits (e.g. a fold);
    ``count_col`` says how many rows each input row stands for; coefficients near
    the result, given as ``start``, save steps. Returns ``{(model, C): [intercept, *coefficients]}``.
    """
    model = model_col or "_model"
    rows = df if model_col else df.withColumn(model, F.lit(0))
    weight = F.sum(count_col) if count_col else F.count(F.lit(1))
    rows = reliable_checkpoint(rows.groupBy(model, *features, label).agg(weight.alias("_cnt")))
    labels = rows.groupBy(model).agg(F.sum(F.when(F.col(label) == 1, F.col("_cnt")).otherwise(0)), F.sum("_cnt")).collect()
    weights = {m: (n / (2 * n1) if n1 else 0.0, n / (2 * (n - n1)) if n > n1 else 0.0) for m, n1, n in labels}
    if not balanced:
        weights = dict.fromkeys(weights, (1.0, 1.0))

    penalty = np.append(0.0, np.ones(len(features)))
    at = {(m, c): np.array(start or [0.0] * len(penalty)) for m in weights for c in c_values}
    steps = dict.fromkeys(at, np.zeros(len(penalty)))
    best = dict.fromkeys(at, np.inf)
    running = set(at)
    while running:
        found = _derivatives(rows, features, label, model, {k: (*weights[k[0]], at[k] - steps[k]) for k in running})
        for k, (loss, gradient, hessian) in found.items():
            b, c = at[k] - steps[k], k[1]
            value = 0.5 * float(penalty @ b**2) + c * loss
            if value > best[k] + 1e-12 * max(1.0, abs(best[k])):
                steps[k] = steps[k] / 2  # overshot: try half the way
                continue
            gained, best[k], at[k] = best[k] - value, value, b
            steps[k] = np.linalg.lstsq(np.diag(penalty) + c * hessian, penalty * b + c * gradient, rcond=None)[0]
            if np.abs(steps[k]).max() < LAST_STEP or gained <= 1e-12 * max(1.0, abs(value)):
                at[k] = b - steps[k]
                running.discard(k)
    return {(m if model_col else None, c): [float(x) for x in b] for (m, c), b in at.items()}


def logistic_probability(features: Sequence[str], coefficients: Sequence[float]) -> Column:
    """``1 / (1 + exp(-(b0 + Σ bᵢ·xᵢ)))`` with ``coefficients = [b0, b1, ...]``."""
    z = F.lit(float(coefficients[0]))
    for f, b in zip(features, coefficients[1:]):
        z = z + F.lit(float(b)) * F.col(f)
    return 1.0 / (1.0 + F.exp(-z))


def roc_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), count_col: str | None = None
) -> DataFrame:
    """Exact ROC AUC (ties count one half) per group, NULL with a single class.

    Rows are first reduced to (score, positives, negatives); each score is then
    credited with the negatives below it, counted without gathering a group's
    scores in one task (see ``_negatives_below``). ``count_col`` says how many
    rows each input row stands for.
    """
    keys = list(by)
    w = F.col(count_col) if count_col else F.lit(1)
    per_score = df.groupBy(*keys, score).agg(
        F.sum(F.when(F.col(label) == 1, w).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col(label) == 0, w).otherwise(0)).alias("_neg"),
    )
    credited = running_sum(per_score, keys, score, "_neg", "_neg_below", inclusive=False)
    if keys:
        agg = credited.groupBy(*keys)
    else:
        agg = credited.groupBy()
    summed = agg.agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_u"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_q"),
    )
    return summed.select(
        *keys, F.when((F.col("_p") > 0) & (F.col("_q") > 0), F.col("_u") / (F.col("_p") * F.col("_q"))).alias("auc")
    )


def log_loss(label: str, prob: str, eps: float = 1e-15) -> Column:
    """Aggregate: unweighted mean negative log-likelihood, p clipped to [eps, 1-eps]."""
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    return -F.avg(y * F.log(p) + (1 - y) * F.log(1 - p))


def binary_metrics(label: str, predicted: str) -> list[Column]:
    """Aggregates ``accuracy``, ``precision``, ``recall``, ``f1`` of class 1 (0 when undefined)."""
    y, yhat = F.col(label), F.col(predicted)
    tp = F.count_if((y == 1) & (yhat == 1))
    fp = F.count_if((y == 0) & (yhat == 1))
    fn = F.count_if((y == 1) & (yhat == 0))
    n = F.count(F.lit(1))
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0))
    return [
        F.try_divide(F.count_if(y == yhat), n).alias("accuracy"),
        precision.cast("double").alias("precision"),
        recall.cast("double").alias("recall"),
        f1.cast("double").alias("f1"),
    ]
