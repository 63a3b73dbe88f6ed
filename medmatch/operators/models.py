"""Model training, scoring and reports.

Models train on the seven pair features (``config.FEATURES``) with a
class weight: positives weigh negatives / positives of the training rows,
recomputed on every training split. Boosted trees are grown by ``boosting``,
linear models by MLlib; the reports are DataFrames keyed by model (and fold).
"""

from __future__ import annotations

import json
import math
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasWeightCol
from pyspark.errors import IllegalArgumentException, UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import FEATURES
from ..session import cut_lineage, path_exists
from . import boosting as B
from . import metrics as M

LABEL = "applied"


def training_rows(pairs: DataFrame, features: list[str] | None = None, label: str = LABEL) -> DataFrame:
    """Features and label coerced to numbers; rows missing the label or any feature dropped."""
    features = features or FEATURES
    cols = [F.col(c).cast("string").try_cast("double").alias(c) for c in features]
    df = pairs.select(*[c for c in pairs.columns if c not in features and c != label], *cols,
                      F.col(label).cast("string").try_cast("double").alias(label))
    for c in features + [label]:
        df = df.withColumn(c, F.when(~F.isnan(c), F.col(c)))
    return df.dropna(subset=features + [label]).withColumn(label, F.col(label).cast("int"))


class ClassWeighter(Estimator, HasLabelCol, HasWeightCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a weight column: negatives / positives of the fitting rows for positives, 1 otherwise."""

    def __init__(self, labelCol: str = LABEL, weightCol: str = "weight"):
        super().__init__()
        self._set(labelCol=labelCol, weightCol=weightCol)

    def _fit(self, df: DataFrame) -> "ClassWeight":
        row = df.agg(F.count_if(F.col(self.getLabelCol()) == 1).alias("p"),
                     F.count_if(F.col(self.getLabelCol()) == 0).alias("n")).first()
        w = 1.0 if not row.p else row.n / row.p
        return ClassWeight(self.getLabelCol(), self.getWeightCol(), w)


class ClassWeight(Model, HasLabelCol, HasWeightCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the fitted weight column. Rows without a label column, as when scoring, all weigh 1."""

    positiveWeight = Param(Params._dummy(), "positiveWeight", "weight of a positive row", TypeConverters.toFloat)

    def __init__(self, labelCol: str = LABEL, weightCol: str = "weight", positiveWeight: float = 1.0):
        super().__init__()
        self._set(labelCol=labelCol, weightCol=weightCol, positiveWeight=float(positiveWeight))

    def _transform(self, df: DataFrame) -> DataFrame:
        weight = F.lit(1.0)
        if self.getLabelCol() in df.columns:
            weight = F.when(F.col(self.getLabelCol()) == 1, self.getOrDefault(self.positiveWeight)).otherwise(1.0)
        return df.withColumn(self.getWeightCol(), weight)


# Defaults of the two boosted-tree presets and the search ranges used when tuning.
DEPTH_DEFAULTS = {"trees": 600, "learning_rate": 0.05, "max_depth": 6, "subsample": 0.8, "colsample": 0.8,
                  "min_child_weight": 1.0, "reg_lambda": 1.0, "reg_alpha": 0.0}
LEAVES_DEFAULTS = {"trees": 1000, "learning_rate": 0.05, "num_leaves": 63, "subsample": 1.0,
                   "colsample": 0.9, "min_child_samples": 20, "reg_lambda": 0.0, "reg_alpha": 0.0}
DEPTH_SPACE = {"trees": ("int", 200, 1200, 100), "learning_rate": ("log", 0.01, 0.2), "max_depth": ("int", 3, 8, 1),
               "subsample": ("float", 0.6, 1.0), "colsample": ("float", 0.6, 1.0), "min_child_weight": ("log", 0.01, 10.0),
               "reg_lambda": ("log", 0.001, 10.0), "reg_alpha": ("log", 0.001, 1.0)}
LEAVES_SPACE = {"trees": ("int", 300, 2000, 100), "learning_rate": ("log", 0.01, 0.2),
                "num_leaves": ("int", 15, 255, 1), "subsample": ("float", 0.6, 1.0),
                "colsample": ("float", 0.6, 1.0), "min_child_samples": ("int", 5, 100, 1),
                "reg_lambda": ("float", 0.0, 10.0), "reg_alpha": ("float", 0.0, 1.0)}


@dataclass
class ModelSpec:
    """A named model kind with its parameters."""

    kind: str                      # 'boosted_depth', 'boosted_leaves' or 'logistic'
    params: dict = field(default_factory=dict)
    seed: int = 42

    @property
    def name(self) -> str:
        return self.kind


@dataclass
class BoostedModel:
    """A fitted forest with the order of its features."""

    kind: str
    features: list[str]
    forest: B.Forest


def _tree_params(spec: ModelSpec) -> dict:
    defaults = {"boosted_depth": DEPTH_DEFAULTS, "boosted_leaves": LEAVES_DEFAULTS}
    if spec.kind not in defaults:
        raise ValueError(f"{spec.kind} is no boosted model")
    return {**defaults[spec.kind], **spec.params}


def fit(spec: ModelSpec, train: DataFrame, features: list[str] | None = None) -> BoostedModel:
    """Fit a boosted model on the features and label of ``train``."""
    return fit_all([spec], train, features)[spec.name]


def fit_all(specs: list[ModelSpec], train: DataFrame, features: list[str] | None = None) -> dict[str, BoostedModel]:
    """Fit several boosted models on the same rows side by side."""
    fitted = _fit_folds(specs, train.withColumn("_fold", F.lit(0)), "_fold", [None], features or FEATURES)[1]
    return {spec.name: fitted[spec.name, None] for spec in specs}


def _fit_folds(specs: list[ModelSpec], data: DataFrame, fold_col: str, held: list,
               features: list[str]) -> tuple[DataFrame, dict]:
    """Fit every boosted spec once without each of the ``held`` folds: metrics of the held rows, and the models."""
    rows = cut_lineage(data.select(*features, LABEL, fold_col))
    spark = rows.sparkSession
    cells = spark.sparkContext.broadcast(B.count_cells(rows, features, LABEL, fold_col))
    tasks = [(spec, k) for spec in specs for k in held]
    fits = B.fit_forests(spark, cells, [(k, _tree_params(spec), spec.seed) for spec, k in tasks])
    names = spark.createDataFrame([(i, spec.name, k) for i, (spec, k) in enumerate(tasks)], "fit int, model string, fold int")
    counts = fits.select("fit", F.explode("held").alias("h")).select("fit", "h.*").join(F.broadcast(names), "fit")
    models = {(tasks[r.fit][0].name, tasks[r.fit][1]): BoostedModel(tasks[r.fit][0].kind, features, B.Forest.from_row(r))
              for r in fits.drop("held").collect()}
    return M.metrics_by(counts, ["model", "fold"]), models


def score(model: BoostedModel | PipelineModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Input columns plus score (probability of 1), pred_1 and pred_0."""
    if isinstance(model, BoostedModel):
        out = df.withColumn("score", B.forest_score(model.forest, model.features, df))
    else:
        linear = isinstance(classifier(model), GeneralizedLinearRegressionModel)
        s = F.col("prediction") if linear else vector_to_array("probability").getItem(1)
        out = model.transform(df).select(*df.columns, s.alias("score"))
    return out.withColumn("pred_1", (F.col("score") >= threshold).cast("int")).withColumn("pred_0", 1 - F.col("pred_1"))


def evaluate(scored: DataFrame) -> DataFrame:
    """The metrics of scored rows. They take several passes, so the scores are worked out once and stored."""
    return M.binary_metrics(cut_lineage(scored.select(F.col(LABEL).alias("label"), "score")))


def save_model(model: BoostedModel | PipelineModel, path: str, features: list[str] | None = None) -> None:
    """Save a fitted model and, beside it, its kind and ordered feature list."""
    boosted = isinstance(model, BoostedModel)
    spark = _session()
    if boosted:
        arrays = [values.tolist() for values in vars(model.forest).values()]
        spark.createDataFrame([arrays], B.FOREST_SCHEMA, verifySchema=False).write.mode("overwrite").parquet(path)
    else:
        model.write().overwrite().save(path)
    about = {"kind": model.kind if boosted else "pipeline", "features": model.features if boosted else features or FEATURES}
    spark.createDataFrame([(json.dumps(about),)], "model string").coalesce(1).write.mode("overwrite").text(path.rstrip("/") + "_features")


def is_saved(path: str) -> bool:
    """Whether a whole model lies at ``path``; its feature list is written last."""
    return path_exists(_session(), path.rstrip("/") + "_features/_SUCCESS")


def _session() -> SparkSession:
    return SparkSession.getActiveSession()


def load_model(path: str) -> tuple[BoostedModel | PipelineModel, list[str]]:
    """Load a saved model and its feature order (failing if the list is missing)."""
    spark = _session()
    about = json.loads(spark.read.text(path.rstrip("/") + "_features").first()[0])
    if about["kind"] == "pipeline":
        return PipelineModel.load(path), about["features"]
    return BoostedModel(about["kind"], about["features"], B.Forest.from_row(spark.read.parquet(path).first())), about["features"]


def score_pairs(path: str, pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score every pair with a saved model in the model's own feature order.

    No label is needed. A feature that is missing or no number counts as
    missing; the model then scores the pair from the others.
    """
    model, feats = load_model(path)
    numbers = {c: F.col(c).cast("string").try_cast("double") for c in feats}
    return score(model, pairs.withColumns(numbers), threshold)


def classifier(model: PipelineModel):
    return model.stages[-1]


def top_features(model: BoostedModel | PipelineModel, features: list[str] | None = None, k: int = 20) -> DataFrame:
    """Top-k features by absolute coefficient, or by share of the gain.

    Trees limited by depth compare a feature's mean gain per split, trees limited by leaves its total gain.
    """
    features = features or FEATURES
    spark = _session()
    if isinstance(model, BoostedModel):
        shares = model.forest.importance(len(model.features), mean=model.kind == "boosted_depth")
        rows = list(zip(model.features, shares.tolist()))
        df = spark.createDataFrame(rows, "feature string, importance double")
        return df.orderBy(F.col("importance").desc(), "feature").limit(k)
    coef = classifier(model).coefficients.toArray().tolist()
    df = spark.createDataFrame([(f, float(v)) for f, v in zip(features, coef)], "feature string, beta double")
    return df.orderBy(F.abs("beta").desc(), "feature").limit(k)


def _narrow(train: DataFrame, features: list[str]) -> DataFrame:
    """Only what a linear fit needs, stored: the fit reads its rows once for every step."""
    return cut_lineage(train.select(*features, LABEL))


def logistic_regression(train: DataFrame, features: list[str] | None = None) -> tuple[PipelineModel, DataFrame]:
    """Weighted binomial GLM, and its beta and p-value per feature (intercept not reported).

    Constant features are left out of the fit and reported with null values.
    """
    features = features or FEATURES
    spark = train.sparkSession
    train = _narrow(train, features)
    varies = train.agg(*[(F.min(c) < F.max(c)).alias(c) for c in features]).first()
    varying = [c for c in features if varies[c]]
    weight = ClassWeighter(LABEL, "weight").fit(train)
    if weight.getOrDefault("positiveWeight") <= 1:
        weight = ClassWeight(LABEL, "weight", 1.0)
    assembler = VectorAssembler(inputCols=varying, outputCol="features", handleInvalid="keep")
    glm = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="features",
                                      labelCol=LABEL, weightCol="weight", maxIter=100)
    m = glm.fit(assembler.transform(weight.transform(train)))
    pv = m.summary.pValues
    beta = dict(zip(varying, m.coefficients.toArray().tolist()))
    pvals = dict(zip(varying, pv[:len(varying)]))
    rows = [(f, beta.get(f), pvals.get(f)) for f in features]
    return (PipelineModel([assembler, weight, m]),
            spark.createDataFrame(rows, "feature string, beta double, p_value double"))


def logistic_coefficients(train: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Beta and p-value of every feature in the weighted binomial GLM."""
    return logistic_regression(train, features)[1]


def logistic_balanced(train: DataFrame, features: list[str] | None = None) -> tuple[PipelineModel, DataFrame]:
    """Balanced-weight L2 logistic regression (no p-values): the fallback of the GLM.

    Weights are n / (2 n_class); the penalty is 1 / n on unstandardised features.
    """
    features = features or FEATURES
    train = _narrow(train, features)
    row = train.agg(F.count_if(F.col(LABEL) == 1).alias("p"), F.count_if(F.col(LABEL) == 0).alias("n")).first()
    n = row.p + row.n
    balanced = train.withColumn("weight", F.when(F.col(LABEL) == 1, n / (2.0 * max(row.p, 1))).otherwise(n / (2.0 * max(row.n, 1))))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
                            LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol="weight",
                                               regParam=1.0 / max(n, 1), standardization=False,
                                               maxIter=1000)])
    model = pipe.fit(balanced)
    coef = classifier(model).coefficients.toArray().tolist()
    df = train.sparkSession.createDataFrame([(f, float(v)) for f, v in zip(features, coef)],
                                            "feature string, beta double")
    return model, df


def logistic_with_fallback(train: DataFrame, features: list[str] | None = None) -> tuple[PipelineModel, DataFrame]:
    """The GLM with its coefficients and p-values, or the balanced model where the GLM has no solution.

    Features that depend on each other leave the GLM without a solution or
    without p-values; any other failure, such as a lost job, is raised.
    """
    try:
        return logistic_regression(train, features)
    except (IllegalArgumentException, UnsupportedOperationException):
        model, coef = logistic_balanced(train, features)
        return model, coef.withColumn("p_value", F.lit(None).cast("double"))


def sample_params(space: dict, rng: random.Random) -> dict:
    """One random parameter set from a search space."""
    out = {}
    for k, spec in space.items():
        kind = spec[0]
        if kind == "int":
            lo, hi, step = spec[1], spec[2], spec[3]
            out[k] = lo + step * rng.randrange((hi - lo) // step + 1)
        elif kind == "log":
            out[k] = math.exp(rng.uniform(math.log(spec[1]), math.log(spec[2])))
        else:
            out[k] = rng.uniform(spec[1], spec[2])
    return out


METRIC_NAMES = ["roc_auc", "pr_auc", "logloss", "accuracy", "f1"]


def cross_validate(data: DataFrame, specs: list[ModelSpec], fold_col: str = "fold",
                   model_dir: str | None = None, parallelism: int = 4) -> tuple[DataFrame, DataFrame, dict]:
    """Fit each model on all folds but one and report on the held-out fold.

    ``data`` must carry ``fold`` (1..k) and be stored by the caller. All folds
    of all boosted models are fitted side by side; linear fits are Spark jobs
    of their own, submitted ``parallelism`` at a time. Returns (fold metrics,
    mean/deviation summary, fitted models by (model, fold)); models are saved
    under ``model_dir`` when given.
    """
    folds = sorted(r[0] for r in data.select(fold_col).distinct().collect())
    linear = [(spec, k) for spec in specs if spec.kind == "logistic" for k in folds]
    boosted = [spec for spec in specs if spec.kind != "logistic"]

    def run(task):
        spec, k = task
        model = logistic_with_fallback(data.filter(F.col(fold_col) != k))[0]
        row = evaluate(score(model, data.filter(F.col(fold_col) == k))).first()
        return spec.name, k, model, [row[m] for m in METRIC_NAMES]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        done = list(pool.map(run, linear))
    fitted = {(name, k): model for name, k, model, _ in done}
    schema = "model string, fold int, " + ", ".join(f"{m} double" for m in METRIC_NAMES)
    fold_metrics = _session().createDataFrame([(name, int(k), *row) for name, k, _, row in done], schema)
    if boosted:
        metrics, models = _fit_folds(boosted, data, fold_col, folds, FEATURES)
        fold_metrics = fold_metrics.unionByName(metrics)
        fitted |= models
    for (name, k), model in fitted.items() if model_dir else ():
        save_model(model, f"{model_dir}/{name}/fold={k}")
    return fold_metrics, M.cv_summary(fold_metrics), fitted


def _size(params: dict) -> int:
    """Most leaves that a forest can have; the time of its fit follows them."""
    return params["trees"] * (params.get("num_leaves") or 1 << params["max_depth"])


def tune(data: DataFrame, kind: str, trials: int = 30, seed: int = 42, base: dict | None = None,
         store: str | None = None, wave: int | None = None) -> tuple[DataFrame, dict]:
    """Seeded random search for the highest ROC AUC on the rows whose ``split`` is 'valid'.

    Parameter sets are drawn up front from one seeded generator, so the search
    is repeatable. Trials are fitted side by side, ``wave`` at a time, and each
    wave is stored under ``store``: a search that was stopped goes on with the
    trials it lacks. Returns a trials table (trial, params JSON, roc_auc,
    model) and the best parameters (the earliest trial wins ties).
    """
    space = DEPTH_SPACE if kind == "boosted_depth" else LEAVES_SPACE
    rng = random.Random(seed)
    draws = [{**sample_params(space, rng), **(base or {})} for _ in range(trials)]
    asked = [json.dumps(d, sort_keys=True) for d in draws]
    spark = data.sparkSession
    schema = "trial int, params string, roc_auc double"
    known = {}
    if store and path_exists(spark, store):
        known = {(r.trial, r.params): r.roc_auc for r in spark.read.schema(schema).parquet(f"{store}/*").collect()}
    results = {t: known[t, asked[t]] for t in range(trials) if (t, asked[t]) in known}
    # Trials of like length go together, longest first, so that no wave waits for a single long one.
    left = sorted((t for t in range(trials) if t not in results), key=lambda t: -_size(_tree_params(ModelSpec(kind, draws[t]))))
    if left:
        rows = cut_lineage(data.select(*FEATURES, LABEL, "split"))
        cells = spark.sparkContext.broadcast(B.count_cells(rows, FEATURES, LABEL, "split"))
    wave = wave or max(1, spark.sparkContext.defaultParallelism)
    for start in range(0, len(left), wave):
        batch = left[start:start + wave]
        fits = B.fit_forests(spark, cells, [("valid", _tree_params(ModelSpec(kind, draws[t])), seed) for t in batch], keep_trees=False)
        found = M.metrics_by(fits.select("fit", F.explode("held").alias("h")).select("fit", "h.*"), ["fit"]).collect()
        scores = {batch[r.fit]: r.roc_auc for r in found}
        results |= {t: scores.get(t) for t in batch}
        if store:
            spark.createDataFrame([(t, asked[t], results[t]) for t in batch], schema).coalesce(1).write.mode("overwrite").parquet(
                f"{store}/from={batch[0]}")
    best = max((t for t in results if results[t] is not None), key=lambda t: (results[t], -t), default=None)
    table = spark.createDataFrame([(t, asked[t], results[t]) for t in sorted(results)], schema)
    return table.withColumn("model", F.lit(kind)), draws[best] if best is not None else {}
