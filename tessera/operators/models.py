"""Logistic regression on feature vectors and the three-stage text classifier.

Both are Spark ML estimators: training is distributed (L-BFGS over
partitioned data) and scoring is a plain column transformation.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage

# Settings of the classifier: L2 penalty 0.01, 10 iterations, features
# standardised, with intercept, tolerance 1e-6, threshold 0.5.
LOGREG_DEFAULTS = {"maxIter": 10, "regParam": 0.01, "elasticNetParam": 0.0,
                   "standardization": True, "fitIntercept": True, "tol": 1e-6, "threshold": 0.5}
TEXT_FEATURES = 1000


def logistic_regression(**overrides) -> LogisticRegression:
    """A logistic regression with the defaults above, overrides applied in order (last wins)."""
    params = dict(LOGREG_DEFAULTS)
    params.update(overrides)
    return LogisticRegression(**params)


def merge_params(*param_maps: dict) -> dict:
    """Merge parameter maps left to right, the last value of each parameter winning."""
    merged: dict = {}
    for m in param_maps:
        merged.update(m)
    return merged


def with_vector(table: DataFrame, values: str = "values", out: str = "features") -> DataFrame:
    """Add an ML vector column built from a dense array column."""
    return table.withColumn(out, array_to_vector(F.col(values)))


def fit_vectors(table: DataFrame, estimator: LogisticRegression) -> LogisticRegressionModel:
    """Fit on the rows of a vector table that have a label."""
    return estimator.fit(with_vector(table.filter(F.col("label").isNotNull())))


def coefficient_rows(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """term, coefficient: ``intercept`` then one row per position (original scale)."""
    coef = model.coefficients.toArray()
    rows = [("intercept", float(model.intercept))] + [(str(i), float(c)) for i, c in enumerate(coef)]
    return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE")


def score_vectors(model: LogisticRegressionModel, table: DataFrame, probability: str = "probability") -> DataFrame:
    """sample_id, values, label, probability ([P(0), P(1)]) and prediction for every row."""
    scored = model.transform(with_vector(table))
    return scored.select("sample_id", "values", "label",
                         vector_to_array(F.col(model.getProbabilityCol())).alias(probability),
                         "prediction")


def text_features(num_features: int = TEXT_FEATURES) -> list:
    """Tokenizer (lowercase, split at every whitespace character) and hashed term counts."""
    return [Tokenizer(inputCol="text", outputCol="words"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)]


def text_pipeline(num_features: int = TEXT_FEATURES, **logreg_overrides) -> Pipeline:
    """Tokenizer, hashed term counts and logistic regression, as one estimator."""
    return Pipeline(stages=[*text_features(num_features), logistic_regression(**logreg_overrides)])


def compare_settings(texts: DataFrame, num_features: list[int], reg_params: list[float], folds: int = 3, seed: int = 17,
                     at_once: int = 4) -> list[tuple[int, float, float | None]]:
    """(num_features, reg_param, mean AUC) of the text classifier for every combination, by cross-validation.

    Rows with the same id share a fold, the same one for all combinations. A
    fold is left out where it or its training rows lack one of the labels; the
    mean is None if none remains. ``at_once`` models are trained side by side.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(folds)).cast("int")
    labelled = training_texts(texts).select("text", "label", fold.alias("fold"))
    counted = {(r["fold"], r["label"]): r["count"] for r in labelled.groupBy("fold", "label").count().collect()}
    labels = {label for _, label in counted}
    usable = [k for k in range(folds) if len(labels) == 2 and all(
        (k, label) in counted and any((other, label) in counted for other in range(folds) if other != k) for label in labels)]

    def auc(features: DataFrame, reg_param: float, k: int) -> float:
        model = logistic_regression(regParam=reg_param).fit(features.where(F.col("fold") != k))
        scored = model.transform(features.where(F.col("fold") == k))
        return area_under_roc(scored.select(vector_to_array("probability")[1].alias("probability"), "label"))

    compared = []
    with ThreadPoolExecutor(at_once) as pool:
        for size in num_features:
            counts = PipelineModel(text_features(size)).transform(labelled)
            stored = cut_lineage(counts.select("features", "label", "fold"), "text-features")
            areas = {c: [pool.submit(auc, stored, c, k) for k in usable] for c in reg_params}
            compared += [(size, c, sum(a.result() for a in areas[c]) / len(usable) if usable else None) for c in reg_params]
    return compared


def training_texts(texts: DataFrame) -> DataFrame:
    """Rows with both text and label, repeats kept."""
    return texts.filter(F.col("text").isNotNull() & F.col("label").isNotNull())


def score_texts(model: PipelineModel, texts: DataFrame, keep=("id",)) -> DataFrame:
    """``keep`` columns, probability (P(1)) and prediction for every row."""
    scored = model.transform(texts)
    return scored.select(*keep, vector_to_array("probability")[1].alias("probability"), "prediction")


def explain_scores(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """How much each word of a text moved its probability under the text classifier.

    One row per text and different word: id, word, count, contribution (count
    times the word's weight), base (the model's intercept) and the text's
    probability = 1 / (1 + exp(-(base + sum of contributions))). Rows with the
    same id count once; a text without words has no row.
    """
    tokenizer, term_counts, classifier = model.stages
    scored = cut_lineage(model.transform(texts.dropDuplicates(["id"])).select(
        "id", "words", vector_to_array("probability")[1].alias("probability")), "scored-texts")
    counted = scored.select("id", "probability", F.explode("words").alias("word")).groupBy("id", "probability", "word").count()
    # A text of a single word scores the intercept plus that word's weight.
    alone = scored.select(F.explode("words").alias("word")).distinct().withColumn("words", F.array("word"))
    margin = vector_to_array(classifier.getRawPredictionCol())[1]
    weights = classifier.transform(term_counts.transform(alone)).select("word", (margin - classifier.intercept).alias("weight"))
    return counted.join(weights, "word").select(
        "id", "word", "count", (F.col("count") * F.col("weight")).alias("contribution"),
        F.lit(float(classifier.intercept)).alias("base"), "probability")


def save_model(model, path: str) -> None:
    """Save a fitted or unfitted pipeline, replacing what is at ``path``."""
    model.write().overwrite().save(path)


def area_under_roc(scored: DataFrame, score: str = "probability", label: str = "label") -> float:
    """Area under the ROC curve of a numeric score against a 0/1 label (labelled rows)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    data = scored.filter(F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y"))
    return BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y",
                                         metricName="areaUnderROC").evaluate(data)
