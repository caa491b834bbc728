"""Linear classifiers fitted with MLlib and applied as column expressions.

A fitted model is a weight vector and an intercept, exchanged as a small ``(position, weight)`` table with
position -1 for the intercept. Scoring is ``w.x + b > 0`` as a projection, so many scenarios can be scored in
one plan with no model object on the executors.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

# Feature bytes per partition of a fit. Each solver iteration is one pass over the partitions, so small training
# sets are fitted in few partitions (less scheduling per iteration) and large ones keep their parallelism.
FIT_PARTITION_BYTES = 64 << 20

WEIGHT_SCHEMA = StructType([StructField("position", IntegerType(), False), StructField("weight", DoubleType(), False)])


class ConvergenceWarning(UserWarning):
    """A fit used up its passes before its weights settled."""


@dataclass
class LinearModel:
    weights: list
    intercept: float

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(i, float(w)) for i, w in enumerate(self.weights)] + [(-1, float(self.intercept))]
        return spark.createDataFrame(rows, WEIGHT_SCHEMA)

    def margin(self, features: Column) -> Column:
        w = F.array(*[F.lit(float(x)) for x in self.weights])
        return LinearModel.margin_with(features, w, F.lit(float(self.intercept)), len(self.weights))

    def predict(self, features: Column) -> Column:
        """1 when ``w.x + b > 0``, else 0 (a score of exactly 0 gives 0)."""
        return F.when(self.margin(features) > 0, F.lit(1)).otherwise(F.lit(0))

    @staticmethod
    def margin_with(features: Column, weights: Column, intercept: Column, width) -> Column:
        """``w.x + b``; ``width`` is the weight count, an int or (when models differ per row) a column."""
        if isinstance(width, int):
            expected, message = F.lit(width), f"feature vector length differs from the {width} model weights"
        else:
            expected, message = width, "feature vector length differs from the model weights"
        checked = F.when(F.size(features) == expected, features).otherwise(F.raise_error(F.lit(message)))
        dot = F.aggregate(F.zip_with(checked, weights, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
        return dot + intercept

    @staticmethod
    def predict_with(features: Column, weights: Column, intercept: Column, width) -> Column:
        m = LinearModel.margin_with(features, weights, intercept, width)
        return F.when(m > 0, F.lit(1)).otherwise(F.lit(0))


def model_from_table(weights: DataFrame) -> LinearModel:
    """Read a ``(position, weight)`` table (one row per feature position and -1 for the intercept)."""
    rows = weights.collect()
    intercept = 0.0
    ws = {}
    for r in rows:
        if r["position"] == -1:
            intercept = float(r["weight"])
        else:
            ws[int(r["position"])] = float(r["weight"])
    width = max(ws) + 1 if ws else 0
    return LinearModel([ws.get(i, 0.0) for i in range(width)], intercept)


def fit_partitions(rows: int, width: int, current: int) -> int:
    """Partitions for a fit over ``rows`` dense vectors of ``width`` doubles (never more than there are now)."""
    wanted = max(1, math.ceil(rows * max(width, 1) * 8 / FIT_PARTITION_BYTES))
    return max(1, min(current, wanted))


def fit_logistic(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    reg: float = 1e-4,
    l1: bool = False,
    weight_col: str | None = None,
    max_iter: int = 100,
    tol: float = 1e-5,
) -> LinearModel:
    """Logistic regression minimising mean (weighted) log loss plus ``reg * 0.5 * |w|^2`` or ``reg * |w|_1``.

    Features are not standardised by the solver, so the objective is the one stated; the intercept is not
    penalised.
    """
    wide = train.select(array_to_vector(F.col(features)).alias("_features"), F.col(label).cast("double").alias("_label"),
                        F.size(F.col(features)).alias("_d"),
                        *([F.col(weight_col).cast("double").alias("_w")] if weight_col else [])).persist()
    stats = wide.agg(F.count(F.lit(1)).alias("n"), F.max("_d").alias("w")).first()
    data = wide.drop("_d").coalesce(fit_partitions(int(stats["n"] or 0), int(stats["w"] or 0), wide.rdd.getNumPartitions()))
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        regParam=reg,
        elasticNetParam=1.0 if l1 else 0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    if weight_col:
        lr.setWeightCol("_w")
    try:
        m = lr.fit(data)
    finally:
        wide.unpersist()
    if m.summary.totalIterations >= max_iter:
        warnings.warn(f"the fit has not converged after {max_iter} passes", ConvergenceWarning, stacklevel=2)
    return LinearModel([float(x) for x in m.coefficients.toArray()], float(m.intercept))


def balanced_weight(df: DataFrame, label: str = "label", train_filter: Column | None = None) -> Column:
    """Row weight ``n / (2 n_c)`` from the class counts of the (training) rows."""
    base = df if train_filter is None else df.where(train_filter)
    counts = {r[label]: r["count"] for r in base.groupBy(label).count().collect()}
    n = sum(counts.values())
    expr = F.lit(None).cast("double")
    for cls, c in counts.items():
        expr = F.when(F.col(label) == F.lit(cls), F.lit(n / (2.0 * c))).otherwise(expr)
    return expr


def log_loss_objective(x: np.ndarray, y: np.ndarray, w: np.ndarray, b: float, reg: float, l1: bool, sw=None) -> float:
    """The penalised objective a fit minimises, for checking solutions."""
    z = x @ w + b
    loss = np.logaddexp(0.0, z) - y * z
    sw = np.ones_like(y) if sw is None else sw
    data = float(np.sum(sw * loss) / np.sum(sw))
    pen = reg * float(np.sum(np.abs(w))) if l1 else reg * 0.5 * float(w @ w)
    return data + pen


def l1_newton_point(hess: np.ndarray, grad: np.ndarray, at: np.ndarray, penalty: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The minimum of ``grad.(w - at) + (w - at).hess.(w - at) / 2 + penalty.|w|`` over ``w``.

    Coordinate descent finds which weights are zero and the signs of the others. With these fixed the rest is one linear
    system; its solution is taken once it keeps all signs and no zero weight would gain by moving. After ``sweeps`` rounds the
    point reached is returned, which is lower too and a good start for the next step.
    """
    target = hess @ at - grad
    w = at.copy()
    slope = hess @ w - target
    slack = 1e-12 * (1.0 + np.max(np.abs(target)))
    for _ in range(sweeps):
        before = w.copy()
        for j in np.flatnonzero(np.diag(hess) > 0):
            curve = hess[j, j]
            free = w[j] - slope[j] / curve
            moved = math.copysign(max(abs(free) - penalty[j] / curve, 0.0), free)
            if moved != w[j]:
                slope += hess[:, j] * (moved - w[j])
                w[j] = moved
        used = (w != 0) | (penalty == 0)
        exact = np.zeros_like(w)
        exact[used] = np.linalg.lstsq(hess[np.ix_(used, used)], (target - penalty * np.sign(w))[used], rcond=None)[0]
        rest = hess @ exact - target
        solved = np.all(np.abs(rest + penalty * np.sign(exact))[used] <= slack)
        if solved and np.all((np.sign(exact) == np.sign(w)) | (penalty == 0)) and np.all(np.abs(rest[~used]) <= penalty[~used] + slack):
            return exact
        if np.max(np.abs(w - before)) <= 1e-14 * (1.0 + np.max(np.abs(w))):
            break
    return w


def fit_logistic_grouped(
    df: DataFrame,
    features: str = "features",
    label: str = "label",
    reg: float = 1e-4,
    group_col: str | None = None,
    weight_col: str | None = None,
    l1: bool = False,
    max_iter: int = 30,
    tol: float = 1e-10,
) -> dict:
    """Logistic regression by Newton's method, one model per value of ``group_col`` in the same passes.

    Minimises mean (weighted) log loss plus ``reg * 0.5 * |w|^2``, or ``reg * |w|_1`` with ``l1`` (a proximal Newton
    method), per group; the intercept is not penalised. Each
    iteration is one Spark job: every partition computes, per group, the loss, gradient and Hessian of its rows
    at the current weights (numpy over Arrow batches), and a keyed sum adds them up; the driver solves one small
    ``(d+1) x (d+1)`` system per group. A step that raises the objective is halved. Newton needs a handful of
    passes where first-order solvers need about a hundred, which is what matters when one pass reads the data.
    Returns ``{group: LinearModel}`` (key ``None`` without ``group_col``).
    """
    g = F.col(group_col).cast("string") if group_col else F.lit("")
    data = df.select(
        g.alias("_g"),
        F.col(features).cast("array<double>").alias("_x"),
        F.col(label).cast("double").alias("_y"),
        (F.col(weight_col).cast("double") if weight_col else F.lit(1.0)).alias("_w"),
    )
    # Cache at full parallelism first (the feature plan runs once, in parallel), then narrow the cached rows.
    wide = data.persist()
    stats = wide.groupBy("_g").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("_x")).alias("d")).collect()
    if not stats:
        wide.unpersist()
        return {}
    # Groups may differ in width (each scenario refits its encoders), so every group keeps its own dimension.
    dims = {r["_g"]: int(r["d"] or 0) for r in stats}
    n_rows = sum(int(r["n"]) for r in stats)
    data = wide.coalesce(fit_partitions(n_rows, max(dims.values()), wide.rdd.getNumPartitions()))
    groups = [r["_g"] for r in stats]
    beta = {k: np.zeros(dims[k] + 1) for k in groups}
    prev = {k: (None, None) for k in groups}  # (objective, weights) of the last accepted point
    step = {k: None for k in groups}
    done = set()
    penals = {k: np.r_[np.ones(dims[k]), 0.0] * reg for k in groups}
    schema = "g string, kind string, idx int, value double"
    try:
        for _ in range(max_iter):
            todo = [k for k in groups if k not in done]
            if not todo:
                break
            current = {k: beta[k] for k in todo}

            def partial(batches, current=current):
                acc = {}
                for pdf in batches:
                    for key, sub in pdf.groupby("_g"):
                        if key not in current:
                            continue
                        x = np.stack(sub["_x"].to_numpy())
                        x1 = np.hstack([x, np.ones((len(x), 1))])
                        y = sub["_y"].to_numpy()
                        w = sub["_w"].to_numpy()
                        z = x1 @ current[key]
                        p = 0.5 * (1.0 + np.tanh(0.5 * z))
                        loss = float(np.sum(w * (np.logaddexp(0.0, z) - y * z)))
                        grad = x1.T @ (w * (p - y))
                        hess = (x1 * (w * p * (1.0 - p))[:, None]).T @ x1
                        a = acc.setdefault(key, [0.0, 0.0, 0.0, 0.0])
                        a[0] += loss
                        a[1] += float(np.sum(w))
                        a[2] = a[2] + grad
                        a[3] = a[3] + hess
                for key, (loss, sw, grad, hess) in acc.items():
                    m = len(grad)
                    yield pd.DataFrame(
                        {
                            "g": key,
                            "kind": ["l", "s"] + ["g"] * m + ["h"] * (m * m),
                            "idx": np.r_[0, 0, np.arange(m), np.arange(m * m)].astype(np.int32),
                            "value": np.r_[loss, sw, grad, hess.reshape(-1)],
                        }
                    )

            sums = data.mapInPandas(partial, schema).groupBy("g", "kind", "idx").agg(F.sum("value").alias("value"))
            parts: dict = {}
            for g, kind, idx, value in zip(*(column.to_pylist() for column in sums.toArrow().columns)):
                parts.setdefault(g, {}).setdefault(kind, {})[idx] = value
            for k in todo:
                got = parts.get(k)
                if got is None:
                    done.add(k)
                    continue
                m = dims[k] + 1
                penal = penals[k]
                sw = got["s"][0]
                b = beta[k]
                objective = got["l"][0] / sw + float(np.sum(penal * (np.abs(b) if l1 else 0.5 * b * b)))
                last_obj, last_b = prev[k]
                if last_obj is not None and objective > last_obj + 1e-15 * max(1.0, abs(last_obj)):
                    # Overshoot: go back halfway towards the last accepted point.
                    beta[k] = 0.5 * (b + last_b)
                    if np.max(np.abs(beta[k] - last_b)) < tol:
                        beta[k] = last_b
                        done.add(k)
                    continue
                grad = np.array([got["g"].get(i, 0.0) for i in range(m)]) / sw
                hess = np.array([got["h"].get(i, 0.0) for i in range(m * m)]).reshape(m, m) / sw
                if l1:
                    delta = b - l1_newton_point(hess, grad, b, penal)
                else:
                    grad, hess = grad + penal * b, hess + np.diag(penal)
                    try:
                        delta = np.linalg.solve(hess, grad)
                    except np.linalg.LinAlgError:
                        delta = np.linalg.lstsq(hess, grad, rcond=None)[0]
                prev[k] = (objective, b)
                step[k] = delta
                beta[k] = b - delta
                if np.max(np.abs(delta)) < tol * (1.0 + np.max(np.abs(b))):
                    done.add(k)
    finally:
        wide.unpersist()
    if open_ := [k for k in groups if k not in done]:
        # The last step may not have been tried; the last point that lowered the objective is known to be good.
        beta.update({k: prev[k][1] for k in open_ if prev[k][1] is not None})
        warnings.warn(f"{len(open_)} of {len(groups)} fits have not converged after {max_iter} passes", ConvergenceWarning, stacklevel=2)
    out = {}
    for k in groups:
        key = None if group_col is None else k
        out[key] = LinearModel([float(v) for v in beta[k][:-1]], float(beta[k][-1]))
    return out
