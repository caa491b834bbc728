"""Feature encoders fitted on training rows and applied as column expressions.

A *block* turns one input column into a fixed-width ``array<double>`` through a chain of steps. Fitting is one
aggregation over the training rows per chain depth, for all blocks at once; the fitted statistics are a few
numbers or a sorted category list per block, so applying them is a plain projection (whole-stage codegen, no
join, no UDF). Test rows never reach a fitting aggregation.

Steps:

* ``mode``     fill NULL with the commonest training value (smallest on ties)
* ``mean``     fill NULL with the training mean (as double)
* ``log``      ``ln(x)`` for x > 0, 0 for x = 0, NULL for x < 0
* ``standard`` ``(x - mean) / population sd``, a zero sd counts as 1
* ``onehot``   one slot per sorted distinct training value, unseen values give all zeros
* ``("array", width)`` the column already holds a fixed-width ``array<double>`` (for example hashed text)
* a callable   any stateless ``Column -> Column`` function (for example a pandas UDF)
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smudge.functions.scalar import safe_log

# Above this many slots a one-hot block is built by index lookup instead of one expression per slot.
WIDE_ONEHOT = 256


@dataclass
class BlockSpec:
    """An input column and its chain of steps."""

    column: str
    steps: Sequence = ()


@dataclass
class FittedBlock:
    column: str
    steps: list = field(default_factory=list)  # (kind, params) pairs
    # The block's expression over its own column, built once per fitted state (wide one-hot blocks take many
    # driver calls to build, and every scenario plan reuses the same fitted blocks).
    _built: tuple | None = field(default=None, repr=False, compare=False)

    @property
    def width(self) -> int:
        kind, params = self.steps[-1] if self.steps else ("identity", None)
        if kind == "onehot":
            return len(params)
        if kind == "array":
            return int(params)
        return 1

    def expression(self, source: Column | None = None) -> Column:
        """The block as an ``array<double>`` column."""
        if source is None:
            if self._built is None or self._built[0] != len(self.steps):
                self._built = (len(self.steps), self._expression(F.col(self.column)))
            return self._built[1]
        return self._expression(source)

    def _expression(self, source: Column) -> Column:
        cur = source
        for kind, params in self.steps:
            cur = apply_step(kind, params, cur)
        if not self.steps or self.steps[-1][0] not in ("onehot", "array"):
            cur = F.array(cur.cast("double"))
        return cur

    def scalar(self, source: Column | None = None) -> Column:
        """The block before any array step (for scalar chains)."""
        cur = F.col(self.column) if source is None else source
        for kind, params in self.steps:
            cur = apply_step(kind, params, cur)
        return cur


def apply_step(kind: str, params, cur: Column) -> Column:
    if kind == "mode":
        return F.coalesce(cur, F.lit(params)) if params is not None else cur
    if kind == "mean":
        x = cur.cast("double")
        return F.coalesce(x, F.lit(params).cast("double")) if params is not None else x
    if kind == "log":
        return safe_log(cur)
    if kind == "standard":
        mean, sd = params
        return (cur.cast("double") - F.lit(mean)) / F.lit(sd)
    if kind == "onehot":
        return one_hot_expression(cur, params)
    if kind == "function":
        return params(cur)
    if kind == "array":
        return cur
    raise ValueError(f"unknown encoder step {kind!r}")


def one_hot_expression(cur: Column, slots: Sequence) -> Column:
    """1.0 in the slot of the value, 0.0 elsewhere; NULL or unseen values give all zeros."""
    if not slots:
        return F.array().cast("array<double>")
    if len(slots) <= WIDE_ONEHOT:
        return F.array(*[F.when(cur == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in slots])
    pos = F.coalesce(F.array_position(F.array(*[F.lit(v) for v in slots]), cur), F.lit(0))
    return F.transform(F.sequence(F.lit(1), F.lit(len(slots))), lambda i: F.when(i == pos, 1.0).otherwise(0.0))


def _stat_aggs(kind: str, cur: Column, tag: str) -> list:
    if kind == "mode":
        return [F.mode(cur, deterministic=True).alias(f"{tag}_mode")]
    if kind == "mean":
        return [F.avg(cur.cast("double")).alias(f"{tag}_mean")]
    if kind == "standard":
        return [F.avg(cur.cast("double")).alias(f"{tag}_mu"), F.stddev_pop(cur.cast("double")).alias(f"{tag}_sd")]
    if kind == "onehot":
        return [F.sort_array(F.collect_set(cur)).alias(f"{tag}_slots")]
    return []


def _stat_params(kind: str, row, tag: str):
    if kind == "mode":
        return row[f"{tag}_mode"]
    if kind == "mean":
        return row[f"{tag}_mean"]
    if kind == "standard":
        mu, sd = row[f"{tag}_mu"], row[f"{tag}_sd"]
        mu = 0.0 if mu is None else float(mu)
        sd = 1.0 if sd is None or sd == 0.0 else float(sd)
        return (mu, sd)
    if kind == "onehot":
        return list(row[f"{tag}_slots"] or [])
    return None


def _normalise_step(step):
    if callable(step) and not isinstance(step, str):
        return ("function", step)
    if isinstance(step, tuple):
        return step
    return (step, None)


def fit_blocks(train: DataFrame, specs: Sequence[BlockSpec], group_col: str | None = None) -> dict:
    """Fit every block on ``train``. With ``group_col``, fit one set of blocks per group value in the same jobs.

    Returns ``{column: FittedBlock}``, or ``{group: {column: FittedBlock}}`` when grouped.
    """
    chains = {s.column: [_normalise_step(st) for st in s.steps] for s in specs}
    depth = max((len(c) for c in chains.values()), default=0)
    fitted_by_group: dict = {}
    groups = [None]
    if group_col is not None:
        groups = [r[0] for r in train.select(group_col).distinct().collect()]
    for g in groups:
        fitted_by_group[g] = {c: FittedBlock(c, []) for c in chains}
    for d in range(depth):
        aggs, needs = [], []
        for i, (col, chain) in enumerate(chains.items()):
            if d >= len(chain):
                continue
            kind, params = chain[d]
            if kind in ("function", "array"):
                continue
            # Expression of the block up to this depth; the same fitted prefix for every group only when
            # ungrouped, so grouped fitting evaluates per group below.
            needs.append((col, kind, f"b{i}"))
        if group_col is None:
            exprs = []
            for col, kind, tag in needs:
                cur = fitted_by_group[None][col].scalar()
                exprs += _stat_aggs(kind, cur, tag)
            row = train.agg(*exprs).first() if exprs else None
            for col, chain in chains.items():
                if d >= len(chain):
                    continue
                kind, params = chain[d]
                tag = next((t for c, k, t in needs if c == col), None)
                value = params if kind in ("function", "array") else _stat_params(kind, row, tag) if tag else None
                fitted_by_group[None][col].steps.append((kind, value))
        else:
            exprs = []
            for col, kind, tag in needs:
                cur = _grouped_prefix(fitted_by_group, col, group_col)
                exprs += _stat_aggs(kind, cur, tag)
            rows = {r[group_col]: r for r in train.groupBy(group_col).agg(*exprs).collect()} if exprs else {}
            for g in groups:
                for col, chain in chains.items():
                    if d >= len(chain):
                        continue
                    kind, params = chain[d]
                    tag = next((t for c, k, t in needs if c == col), None)
                    value = params if kind in ("function", "array") else _stat_params(kind, rows.get(g), tag) if tag else None
                    fitted_by_group[g][col].steps.append((kind, value))
    return fitted_by_group[None] if group_col is None else fitted_by_group


def _grouped_prefix(fitted_by_group: dict, col: str, group_col: str) -> Column:
    """Per-group fitted prefix of one block, as a CASE over the group column."""
    groups = list(fitted_by_group)
    out = None
    for g in groups:
        e = fitted_by_group[g][col].scalar()
        out = F.when(F.col(group_col) == F.lit(g), e) if out is None else out.when(F.col(group_col) == F.lit(g), e)
    return out


def assemble(blocks: Sequence[FittedBlock], sources: dict | None = None, fail_on_null: bool = True) -> Column:
    """Concatenate block arrays in declared order. A NULL element fails the job when ``fail_on_null``."""
    sources = sources or {}
    parts = [b.expression(sources.get(b.column)) for b in blocks]
    vec = F.concat(*parts) if len(parts) > 1 else parts[0]
    if fail_on_null:
        vec = F.when(
            F.exists(vec, lambda x: x.isNull()) | vec.isNull(),
            F.raise_error(F.lit("NULL feature value: impute or drop it before assembling features")),
        ).otherwise(vec)
    return vec


def width(blocks: Sequence[FittedBlock]) -> int:
    return sum(b.width for b in blocks)


def function_block(column: str, fn: Callable[[Column], Column]) -> BlockSpec:
    """A block whose only step is a caller-supplied stateless column function."""
    return BlockSpec(column, [fn])
