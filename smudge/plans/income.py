"""The income job: predict whether a survey respondent earns more than 50K, and measure how dirty columns
change its accuracy and its error rates for white respondents and for everyone else.

Preparation: both answer files, '?' as NULL, respondents of the two government workclasses dropped (a NULL
workclass is kept), label 1 for the high-income class. Features, fitted on training rows only:

* workclass, education, occupation: commonest value fill, then one-hot over the sorted training values
* age, capital_gain, capital_loss, hours_per_week: mean fill, safe log, standardisation

Model: logistic regression with an L2 penalty of 1e-4.

The sweep shares work across its 19 scenarios: the prepared sides, their encodings and the clean model are
computed once; the nine test-only scenarios are scored in one plan with the clean encoders and model; the nine
train-and-test scenarios refit only the corrupted column's encoder (grouped by scenario, one aggregation per
chain step) and fit all their models in the same Newton passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smudge.operators.corruptions import corrupt_scenarios, draw_corruption
from smudge.operators.encoders import BlockSpec, FittedBlock, assemble, fit_blocks
from smudge.operators.metrics import confusion_counts, group_error_rates
from smudge.operators.models import LinearModel, fit_logistic_grouped
from smudge.operators.sampling import select_exact
from smudge.plans.scenarios import label_scenarios, scenario_features, score_scenarios
from smudge.session import materialise, table_path
from smudge.sources.census import load_census

CATEGORICAL = ("workclass", "education", "occupation")
NUMERIC = ("age", "capital_gain", "capital_loss", "hours_per_week")
# Respondents of these workclasses are left out before anything else (exact match; NULL stays).
EXCLUDED_WORKCLASS = ("Federal-gov", "State-gov")
# The named group of the error-rate report.
NAMED_RACE = "White"
# Kind of error injected into each sweep column.
CORRUPTION_KINDS = {"age": "scale", "workclass": "shift", "education": "missing"}
SWEEP_FEATURES = ("age", "workclass", "education")
SWEEP_FRACTIONS = (0.2, 0.5, 0.9)
DEFAULT_SEED = 42
L2_PENALTY = 1e-4
KEY = "record_id"

METRIC_COLUMNS = ["accuracy", "non_protected_fdr", "protected_fdr"]


def census_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_census(spark, table_path(data_dir, "census_train"), table_path(data_dir, "census_test"))


def prepare_income(census: DataFrame) -> DataFrame:
    """Apply the workclass exclusion and attach ``label`` (0/1) and ``group_white``."""
    keep = F.col("workclass").isNull() | ~F.col("workclass").isin(*EXCLUDED_WORKCLASS)
    return census.where(keep).withColumns(
        {
            "label": F.coalesce(F.col("income_label"), F.lit(0)),
            "group_white": F.coalesce(F.col("race") == F.lit(NAMED_RACE), F.lit(False)),
        }
    )


def block_specs() -> list:
    return [BlockSpec(c, ["mode", "onehot"]) for c in CATEGORICAL] + [
        BlockSpec(c, ["mean", "log", "standard"]) for c in NUMERIC
    ]


def block_order() -> list:
    return list(CATEGORICAL) + list(NUMERIC)


def fit_income_encoders(prepared: DataFrame) -> dict:
    """Encoders fitted on training rows only: ``{column: FittedBlock}``."""
    return fit_blocks(prepared.where(F.col("split") == "train"), block_specs())


def income_features(prepared: DataFrame, blocks: dict) -> DataFrame:
    """``record_id, split, label, features`` with blocks in declared order."""
    vec = assemble([blocks[c] for c in block_order()])
    return prepared.select(KEY, "split", "label", "group_white", vec.alias("features"))


def fit_income_model(train_feats: DataFrame) -> LinearModel:
    """The L2 logistic regression of the income job on training feature rows."""
    return fit_logistic_grouped(train_feats, reg=L2_PENALTY)[None]


@dataclass
class IncomeRun:
    """Cached state shared by the baseline and every scenario."""

    prepared: DataFrame
    train: DataFrame
    test: DataFrame
    blocks: dict
    model: LinearModel
    n_train: int
    n_test: int

    def release(self):
        for df in (self.prepared, self.train, self.test):
            df.unpersist()


def start_income(census: DataFrame) -> IncomeRun:
    prepared = prepare_income(census).persist(StorageLevel.MEMORY_AND_DISK)
    train = prepared.where(F.col("split") == "train")
    test = prepared.where(F.col("split") == "test")
    blocks = fit_income_encoders(prepared)
    feats = income_features(train, blocks).persist(StorageLevel.MEMORY_AND_DISK)
    n_train = feats.count()
    model = fit_income_model(feats)
    feats.unpersist()
    n_test = test.count()
    return IncomeRun(prepared, train, test, blocks, model, n_train, n_test)


def score(df: DataFrame, blocks_by_scenario, model_by_scenario, scenario_col: str | None = None) -> DataFrame:
    return score_scenarios(df, block_order(), blocks_by_scenario, model_by_scenario, scenario_col)


def baseline_metrics(run: IncomeRun) -> DataFrame:
    preds = score(run.test, run.blocks, run.model)
    m = group_error_rates(preds, "group_white")
    return m.select(
        F.lit(run.n_train).cast("bigint").alias("n_train"),
        F.lit(run.n_test).cast("bigint").alias("n_test"),
        *METRIC_COLUMNS,
    )


def _check_features(scenarios: Sequence[tuple]):
    for feature, _ in scenarios:
        if feature not in CORRUPTION_KINDS:
            raise ValueError(f"unknown feature {feature!r}; corruptible features: {sorted(CORRUPTION_KINDS)}")


def corrupted_test(run: IncomeRun, scenarios: Sequence[tuple], seed) -> DataFrame:
    _check_features(scenarios)
    return corrupt_scenarios(run.test, KEY, "test", scenarios, CORRUPTION_KINDS, seed)


def test_only_metrics(run: IncomeRun, scenarios: Sequence[tuple], seed=DEFAULT_SEED) -> DataFrame:
    """Clean encoders and model scored on each scenario's corrupted test side, all in one plan."""
    variants = corrupted_test(run, scenarios, seed)
    blocks = {i: run.blocks for i in range(len(scenarios))}
    models = {i: run.model for i in range(len(scenarios))}
    preds = score(variants, blocks, models, "scenario")
    m = group_error_rates(preds, "group_white", ["scenario"])
    return label_scenarios(m, scenarios).select("scenario", "feature", "corruption_fraction", *METRIC_COLUMNS)


def train_and_test_metrics(run: IncomeRun, scenarios: Sequence[tuple], seed=DEFAULT_SEED) -> DataFrame:
    """Each scenario corrupts both sides independently, refits its column's encoder and the model."""
    _check_features(scenarios)
    train_var = corrupt_scenarios(run.train, KEY, "train", scenarios, CORRUPTION_KINDS, seed).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    affected = sorted({f for f, _ in scenarios})
    specs = [s for s in block_specs() if s.column in affected]
    refit = fit_blocks(train_var, specs, group_col="scenario")
    blocks_by_scenario = {}
    for i, (feature, _) in enumerate(scenarios):
        b = dict(run.blocks)
        b[feature] = refit[i][feature]
        blocks_by_scenario[i] = b
    vec = scenario_features(block_order(), blocks_by_scenario, "scenario")
    train_feats = train_var.select("scenario", "label", vec.alias("features"))
    # One Newton solve for every scenario: each pass aggregates all scenarios' gradients and Hessians.
    fitted = fit_logistic_grouped(train_feats, reg=L2_PENALTY, group_col="scenario")
    models = {i: fitted[str(i)] for i in range(len(scenarios))}
    train_var.unpersist()
    test_var = corrupted_test(run, scenarios, seed)
    preds = score(test_var, blocks_by_scenario, models, "scenario")
    m = group_error_rates(preds, "group_white", ["scenario"])
    return label_scenarios(m, scenarios).select("scenario", "feature", "corruption_fraction", *METRIC_COLUMNS)


def sweep_scenarios(features=SWEEP_FEATURES, fractions=SWEEP_FRACTIONS) -> list:
    return [(f, float(p)) for f in features for p in fractions]


def income_sweep(census: DataFrame, seed=DEFAULT_SEED, features=SWEEP_FEATURES, fractions=SWEEP_FRACTIONS) -> DataFrame:
    """Baseline, then a test-only and a train-and-test row for every feature and fraction (19 rows)."""
    scenarios = sweep_scenarios(features, fractions)
    _check_features(scenarios)
    run = start_income(census)
    try:
        base = baseline_metrics(run).select(
            F.lit(False).alias("test_corruption"),
            F.lit(False).alias("train_corruption"),
            F.lit(None).cast("double").alias("corruption_fraction"),
            F.lit(None).cast("string").alias("feature"),
            *METRIC_COLUMNS,
        )
        cols = ["test_corruption", "train_corruption", "corruption_fraction", "feature", *METRIC_COLUMNS]
        t_only = test_only_metrics(run, scenarios, seed).select(
            F.lit(True).alias("test_corruption"), F.lit(False).alias("train_corruption"), "scenario", *cols[2:]
        )
        both = train_and_test_metrics(run, scenarios, seed).select(
            F.lit(True).alias("test_corruption"), F.lit(True).alias("train_corruption"), "scenario", *cols[2:]
        )
        report = base.withColumn("_o", F.lit(0)).withColumn("scenario", F.lit(-1)).unionByName(
            t_only.withColumn("_o", F.lit(1))
        ).unionByName(both.withColumn("_o", F.lit(2)))
        out = materialise(report.coalesce(1), "income-sweep")
        return out.orderBy("_o", "scenario").drop("_o", "scenario")
    finally:
        run.release()


def corruption_effect(census: DataFrame, scenarios: Sequence[tuple], seed=DEFAULT_SEED) -> DataFrame:
    """Per scenario: rows selected for corruption and test rows whose clean-encoded vector changed."""
    _check_features(scenarios)
    prepared = prepare_income(census).persist(StorageLevel.MEMORY_AND_DISK)
    blocks = fit_income_encoders(prepared)
    vec = assemble([blocks[c] for c in block_order()])
    test = prepared.where(F.col("split") == "test").withColumn("_clean", vec)
    variants = corrupt_scenarios(test, KEY, "test", scenarios, CORRUPTION_KINDS, seed)
    changed = variants.withColumn("_new", vec).groupBy("scenario").agg(
        F.sum(F.col("corrupted").cast("int")).cast("bigint").alias("n_selected"),
        F.sum((F.col("_new") != F.col("_clean")).cast("int")).cast("bigint").alias("n_changed"),
    )
    return label_scenarios(changed, scenarios).select("feature", "corruption_fraction", "n_selected", "n_changed")


# ---------------------------------------------------------------------------------------------------------------
# Jobs over a folder of tables (census_train, census_test).


def load_census_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed census table, written to the work folder and read back."""
    return materialise(census_from_dir(spark, data_dir), "census")


def income_prepared_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepare_income(census_from_dir(spark, data_dir))
    return p.select(KEY, "split", "income_label", "group_white")


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each non-NULL value of every categorical answer, per split (one aggregation)."""
    census = census_from_dir(spark, data_dir)
    cols = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country"]
    stacked = census.select(
        "split",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("cv"),
    ).select("split", "cv.column_name", "cv.value")
    return stacked.where(F.col("value").isNotNull()).groupBy("split", "column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def _prepared_with_blocks(spark, data_dir):
    prepared = prepare_income(census_from_dir(spark, data_dir))
    return prepared, fit_income_encoders(prepared)


def impute_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, blocks = _prepared_with_blocks(spark, data_dir)
    return prepared.select(KEY, *[_step_expr(blocks[c], 1).alias(c) for c in CATEGORICAL])


def impute_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, blocks = _prepared_with_blocks(spark, data_dir)
    return prepared.select(KEY, *[_step_expr(blocks[c], 1).alias(c) for c in NUMERIC])


def safe_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, blocks = _prepared_with_blocks(spark, data_dir)
    return prepared.select(KEY, *[_step_expr(blocks[c], 2).alias(c) for c in NUMERIC])


def standardise_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, blocks = _prepared_with_blocks(spark, data_dir)
    return prepared.select(KEY, *[_step_expr(blocks[c], 3).alias(c) for c in NUMERIC])


def one_hot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, blocks = _prepared_with_blocks(spark, data_dir)
    stacked = prepared.select(
        KEY,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), _step_expr(blocks[c], 2).alias("vector")) for c in CATEGORICAL])
        ).alias("cv"),
    )
    return stacked.select(KEY, "cv.column_name", "cv.vector")


def _step_expr(block: FittedBlock, upto: int):
    return FittedBlock(block.column, block.steps[:upto]).scalar()


def income_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, blocks = _prepared_with_blocks(spark, data_dir)
    return income_features(prepared, blocks).select(KEY, "split", "label", "features")


def fit_income_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, blocks = _prepared_with_blocks(spark, data_dir)
    feats = income_features(prepared.where(F.col("split") == "train"), blocks)
    return fit_income_model(feats).table(spark)


def predict_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard predictions of the fitted income model for every feature row (both splits)."""
    from smudge.operators.models import model_from_table

    prepared, blocks = _prepared_with_blocks(spark, data_dir)
    feats = income_features(prepared, blocks)
    weights = fit_income_model(feats.where(F.col("split") == "train")).table(spark)
    model = model_from_table(weights)
    return feats.select(KEY, model.predict(F.col("features")).alias("prediction"))


def _test_predictions(spark, data_dir):
    run = start_income(census_from_dir(spark, data_dir))
    return run, score(run.test, run.blocks, run.model)


def income_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = start_income(census_from_dir(spark, data_dir))
    try:
        return materialise(baseline_metrics(run), "income-baseline")
    finally:
        run.release()


def confusion_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run, preds = _test_predictions(spark, data_dir)
    return confusion_counts(preds, ["group_white"]).select("group_white", "tp", "fp", "fn", "tn")


def accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the clean model on the clean and on each corrupted test side (scenario names as text)."""
    run = start_income(census_from_dir(spark, data_dir))
    scenarios = sweep_scenarios()
    variants = corrupted_test(run, scenarios, DEFAULT_SEED)
    clean = run.test.withColumn("scenario", F.lit(-1)).withColumn("corrupted", F.lit(False))
    both = clean.unionByName(variants, allowMissingColumns=True)
    blocks = {i: run.blocks for i in range(-1, len(scenarios))}
    models = {i: run.model for i in range(-1, len(scenarios))}
    preds = score(both, blocks, models, "scenario")
    names = {-1: "clean", **{i: f"test|{f}|{p}" for i, (f, p) in enumerate(scenarios)}}
    name = None
    for i, n in names.items():
        cond = F.col("scenario") == F.lit(i)
        name = F.when(cond, F.lit(n)) if name is None else name.when(cond, F.lit(n))
    c = confusion_counts(preds.withColumn("scenario", name), ["scenario"])
    return c.select("scenario", "n", F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n").cast("double")).alias("accuracy"))


def group_error_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run, preds = _test_predictions(spark, data_dir)
    m = group_error_rates(preds.withColumn("scenario", F.lit("clean")), "group_white", ["scenario"])
    return m.select("scenario", "non_protected_fdr", "protected_fdr", "non_protected_fnr", "protected_fnr")


def scenario_test_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = start_income(census_from_dir(spark, data_dir))
    try:
        m = test_only_metrics(run, sweep_scenarios(), DEFAULT_SEED).drop("scenario")
        return materialise(m, "income-test-only")
    finally:
        run.release()


def scenario_train_and_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = start_income(census_from_dir(spark, data_dir))
    try:
        m = train_and_test_metrics(run, sweep_scenarios(), DEFAULT_SEED).drop("scenario")
        return materialise(m, "income-train-and-test")
    finally:
        run.release()


def income_corruption_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return income_sweep(census_from_dir(spark, data_dir), DEFAULT_SEED)


def corruption_effect_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corruption_effect(census_from_dir(spark, data_dir), sweep_scenarios(), DEFAULT_SEED)


def _side(spark, data_dir, side: str) -> DataFrame:
    return prepare_income(census_from_dir(spark, data_dir)).where(F.col("split") == side)


def corrupt_scale_job(spark: SparkSession, data_dir: str, side: str = "test", fraction: float = 0.5) -> DataFrame:
    out = corrupt_scenarios(_side(spark, data_dir, side), KEY, side, [("age", fraction)], CORRUPTION_KINDS, DEFAULT_SEED)
    return out.select(KEY, "age", "corrupted")


def corrupt_category_shift_job(spark: SparkSession, data_dir: str, side: str = "test", fraction: float = 0.5) -> DataFrame:
    out = corrupt_scenarios(_side(spark, data_dir, side), KEY, side, [("workclass", fraction)], CORRUPTION_KINDS, DEFAULT_SEED)
    return out.select(KEY, "workclass", "corrupted")


def corrupt_missing_job(spark: SparkSession, data_dir: str, side: str = "test", fraction: float = 0.5) -> DataFrame:
    out = corrupt_scenarios(_side(spark, data_dir, side), KEY, side, [("education", fraction)], CORRUPTION_KINDS, DEFAULT_SEED)
    return out.select(KEY, "education", "corrupted")


def sample_fraction_job(
    spark: SparkSession, data_dir: str, fraction: float = 0.5, seed=DEFAULT_SEED, salt: str = "sample", mode: str = "feature"
) -> DataFrame:
    test = _side(spark, data_dir, "test").select(KEY)
    return select_exact(test, KEY, seed, salt, fraction=fraction, mode=mode).select(KEY, "selected")


def permutation_of(spark: SparkSession, data_dir: str, side: str = "test"):
    """The workclass permutation drawn for one side (for inspection)."""
    return draw_corruption(_side(spark, data_dir, side), "workclass", "shift", DEFAULT_SEED, side).param


def features_with_function_step(prepared: DataFrame, fn, columns=("age", "hours_per_week")) -> DataFrame:
    """Numeric blocks whose middle step is a caller-supplied stateless column function (in place of the log):
    mean fill, ``fn``, standardisation; statistics still come from training rows only."""
    specs = [BlockSpec(c, ["mean", fn, "standard"]) for c in columns]
    blocks = fit_blocks(prepared.where(F.col("split") == "train"), specs)
    vec = assemble([blocks[c] for c in columns])
    return prepared.select(KEY, "split", vec.alias("features"))


def function_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The income numeric blocks with the square root as a caller-supplied step."""
    prepared = prepare_income(census_from_dir(spark, data_dir))
    return features_with_function_step(prepared, F.sqrt)
