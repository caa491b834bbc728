"""Scoring many corruption scenarios in one plan.

A scenario table is the corrupted side repeated once per scenario and tagged with a ``scenario`` index. Each
scenario may have its own fitted encoders and model; only the blocks and weights that really differ become CASE
expressions over the index, so the whole grid is one compact projection and one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smudge.operators.encoders import assemble
from smudge.operators.models import LinearModel


class CaseBlock:
    """A block whose fitted statistics differ by scenario."""

    def __init__(self, variants: dict, scenario_col: str):
        self.variants = variants
        self.scenario_col = scenario_col
        self.column = next(iter(variants.values())).column

    def expression(self, source=None) -> Column:
        out = None
        for s, b in self.variants.items():
            cond = F.col(self.scenario_col) == F.lit(s)
            e = b.expression(source)
            out = F.when(cond, e) if out is None else out.when(cond, e)
        return out


def scenario_features(order: Sequence[str], blocks_by_scenario: dict, scenario_col: str) -> Column:
    parts = []
    for c in order:
        variants = {s: b[c] for s, b in blocks_by_scenario.items()}
        first = next(iter(variants.values()))
        if all(v is first for v in variants.values()):
            parts.append(first)
        else:
            parts.append(CaseBlock(variants, scenario_col))
    return assemble(parts)


def scenario_prediction(vec: Column, model_by_scenario: dict, scenario_col: str) -> Column:
    models = list(model_by_scenario.items())
    first = models[0][1]
    if all(m is first for _, m in models):
        return first.predict(vec)
    w, b = None, None
    for s, m in models:
        cond = F.col(scenario_col) == F.lit(s)
        wa = F.array(*[F.lit(float(x)) for x in m.weights])
        w = F.when(cond, wa) if w is None else w.when(cond, wa)
        b = F.when(cond, F.lit(float(m.intercept))) if b is None else b.when(cond, F.lit(float(m.intercept)))
    widths = {len(m.weights) for _, m in models}
    # Scenarios that refit an encoder may change the vector width, so the check then follows the row's model.
    width = widths.pop() if len(widths) == 1 else F.size(w)
    return LinearModel.predict_with(vec, w, b, width)


def score_scenarios(
    df: DataFrame, order: Sequence[str], blocks_by_scenario, model_by_scenario, scenario_col: str | None = None
) -> DataFrame:
    """Add ``prediction``; without ``scenario_col`` the arguments are one block dict and one model."""
    if scenario_col is None:
        vec = assemble([blocks_by_scenario[c] for c in order])
        return df.withColumn("prediction", model_by_scenario.predict(vec))
    vec = scenario_features(order, blocks_by_scenario, scenario_col)
    return df.withColumn("prediction", scenario_prediction(vec, model_by_scenario, scenario_col))


def label_scenarios(df: DataFrame, scenarios: Sequence[tuple], scenario_col: str = "scenario",
                    name_col: str = "feature") -> DataFrame:
    """Attach the column name and fraction of each scenario index."""
    feat, frac = None, None
    for i, (f, p) in enumerate(scenarios):
        cond = F.col(scenario_col) == F.lit(i)
        feat = F.when(cond, F.lit(f)) if feat is None else feat.when(cond, F.lit(f))
        frac = F.when(cond, F.lit(float(p))) if frac is None else frac.when(cond, F.lit(float(p)))
    return df.withColumn(name_col, feat).withColumn("corruption_fraction", frac.cast("double"))
