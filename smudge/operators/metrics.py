"""Classification metrics from confusion counts, for any number of scenarios in one aggregation.

All metrics are closed forms over the four counts ``tp, fp, fn, tn`` per group, so one ``groupBy`` with
conditional counts (map-side combined) scores every scenario at once. A zero denominator gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def confusion_counts(df: DataFrame, group_cols: Sequence[str] = (), pred: str = "prediction", label: str = "label") -> DataFrame:
    """``tp, fp, fn, tn`` and ``n`` per group."""
    p, y = F.col(pred), F.col(label)
    aggs = [
        _count_if((p == 1) & (y == 1)).alias("tp"),
        _count_if((p == 1) & (y == 0)).alias("fp"),
        _count_if((p == 0) & (y == 1)).alias("fn"),
        _count_if((p == 0) & (y == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"),
    ]
    return df.groupBy(*group_cols).agg(*aggs)


def _d(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def accuracy_expr(tp="tp", fp="fp", fn="fn", tn="tn") -> Column:
    return _d(F.col(tp) + F.col(tn), F.col(tp) + F.col(fp) + F.col(fn) + F.col(tn))


def roc_auc_expr() -> Column:
    """Balanced accuracy of hard predictions: ``(TPR + TNR) / 2``."""
    return (_d(F.col("tp"), F.col("tp") + F.col("fn")) + _d(F.col("tn"), F.col("tn") + F.col("fp"))) / 2


def roc_auc_swapped_expr() -> Column:
    """The same score with predictions and labels swapped: ``(TP/(TP+FP) + TN/(TN+FN)) / 2``."""
    return (_d(F.col("tp"), F.col("tp") + F.col("fp")) + _d(F.col("tn"), F.col("tn") + F.col("fn"))) / 2


def f1_macro_expr() -> Column:
    """Unweighted mean of both classes' F1; NULL when either class is undefined."""
    pos = _d(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    neg = _d(2 * F.col("tn"), 2 * F.col("tn") + F.col("fp") + F.col("fn"))
    return (pos + neg) / 2


def fdr_expr(tp="tp", fp="fp") -> Column:
    """False discovery rate ``FP / (FP + TP)``."""
    return _d(F.col(fp), F.col(fp) + F.col(tp))


def fnr_expr(tp="tp", fn="fn") -> Column:
    """False negative rate ``FN / (FN + TP)``."""
    return _d(F.col(fn), F.col(fn) + F.col(tp))


def accuracy(df: DataFrame, group_cols: Sequence[str] = (), pred="prediction", label="label") -> DataFrame:
    c = confusion_counts(df, group_cols, pred, label)
    return c.select(*group_cols, "n", accuracy_expr().alias("accuracy"))


def review_scores(df: DataFrame, group_cols: Sequence[str] = (), pred="prediction", label="label") -> DataFrame:
    """``roc_auc``, ``roc_auc_swapped`` and ``f1`` per group."""
    c = confusion_counts(df, group_cols, pred, label)
    return c.select(
        *group_cols,
        roc_auc_expr().alias("roc_auc"),
        roc_auc_swapped_expr().alias("roc_auc_swapped"),
        f1_macro_expr().alias("f1"),
    )


def group_error_rates(
    df: DataFrame, group_flag: str, group_cols: Sequence[str] = (), pred="prediction", label="label"
) -> DataFrame:
    """Accuracy and error rates for the named group (``group_flag`` true) and for all other rows."""
    p, y = F.col(pred), F.col(label)
    g = F.coalesce(F.col(group_flag), F.lit(False))
    aggs = []
    for name, cond in (("np", g), ("p", ~g)):
        aggs += [
            _count_if(cond & (p == 1) & (y == 1)).alias(f"{name}_tp"),
            _count_if(cond & (p == 1) & (y == 0)).alias(f"{name}_fp"),
            _count_if(cond & (p == 0) & (y == 1)).alias(f"{name}_fn"),
        ]
    aggs += [
        _count_if(p == y).alias("correct"),
        F.count(F.lit(1)).alias("n"),
    ]
    c = df.groupBy(*group_cols).agg(*aggs)
    return c.select(
        *group_cols,
        "n",
        _d(F.col("correct"), F.col("n")).alias("accuracy"),
        fdr_expr("np_tp", "np_fp").alias("non_protected_fdr"),
        fdr_expr("p_tp", "p_fp").alias("protected_fdr"),
        fnr_expr("np_tp", "np_fn").alias("non_protected_fnr"),
        fnr_expr("p_tp", "p_fn").alias("protected_fnr"),
    )
