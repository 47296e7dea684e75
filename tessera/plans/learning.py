"""Statistics and classification jobs over feature vectors and labelled texts.

Every public function takes ``(spark, tables_dir)`` and reads
``feature_vectors`` (sample_id, label, stored vector) or ``labeled_texts``
(id, text, label; a null label marks a text to be scored).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import models, stats
from tessera.session import checkpoint_root
from tessera.tables import read_table

VECTOR_SIZE = 6
CATEGORICAL_POSITIONS = [4, 5]
# Parameter maps applied in order for the refit; the last value of a parameter wins.
OVERRIDE_MAPS = [{"maxIter": 20}, {"maxIter": 30, "regParam": 0.01, "threshold": 0.55,
                                   "probabilityCol": "myProbability"}]


def _vectors(spark, tables_dir) -> DataFrame:
    return stats.vector_table(read_table(spark, tables_dir, "feature_vectors"))


def _texts(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "labeled_texts")


def _model_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/tessera/models/{name}"


def vector_table(spark, tables_dir) -> DataFrame:
    """sample_id, label, values (dense) of every stored vector."""
    return _vectors(spark, tables_dir)


def pearson_matrix(spark, tables_dir) -> DataFrame:
    """i, j, corr: Pearson correlations of all position pairs."""
    return stats.pearson_matrix(_vectors(spark, tables_dir), VECTOR_SIZE)


def spearman_matrix(spark, tables_dir) -> DataFrame:
    """i, j, corr: Spearman rank correlations of all position pairs."""
    return stats.spearman_matrix(_vectors(spark, tables_dir), VECTOR_SIZE)


def chi_square_test(spark, tables_dir) -> DataFrame:
    """position, statistic, degrees_of_freedom, p_value of the categorical positions vs the label."""
    return stats.chi_square_tests(_vectors(spark, tables_dir), CATEGORICAL_POSITIONS)


def basic_statistics_report(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """method, i, j, corr for both correlation methods; the chi-square tests
    are written under ``out_dir`` as a side output."""
    table = _vectors(spark, tables_dir)
    out = out_dir or f"{checkpoint_root(spark)}/tessera/basic_statistics_report"
    stats.chi_square_tests(table, CATEGORICAL_POSITIONS).write.mode("overwrite").parquet(f"{out}/chi_square")
    p = stats.pearson_matrix(table, VECTOR_SIZE).select(F.lit("pearson").alias("method"), "i", "j", "corr")
    s = stats.spearman_matrix(table, VECTOR_SIZE).select(F.lit("spearman").alias("method"), "i", "j", "corr")
    return p.unionByName(s)


def logreg_fit(spark, tables_dir) -> DataFrame:
    """term, coefficient of the logistic regression with the default settings."""
    model = models.fit_vectors(_vectors(spark, tables_dir), models.logistic_regression())
    return models.coefficient_rows(spark, model)


def logreg_fit_overrides(spark, tables_dir) -> DataFrame:
    """term, coefficient of the refit with merged parameter overrides."""
    params = models.merge_params(*OVERRIDE_MAPS)
    model = models.fit_vectors(_vectors(spark, tables_dir), models.logistic_regression(**params))
    return models.coefficient_rows(spark, model)


def logreg_predict(spark, tables_dir) -> DataFrame:
    """sample_id, values, label, probability, prediction from the default model."""
    table = _vectors(spark, tables_dir)
    model = models.fit_vectors(table, models.logistic_regression())
    return models.score_vectors(model, table)


def logreg_override_scoring(spark, tables_dir) -> DataFrame:
    """Fit the default model, refit with overrides, score every vector with the refit."""
    table = _vectors(spark, tables_dir)
    first = models.fit_vectors(table, models.logistic_regression())
    params = models.merge_params(*OVERRIDE_MAPS)
    second = models.fit_vectors(table, models.logistic_regression(**params))
    return models.score_vectors(second, table, probability="myProbability")


def tokenize(spark, tables_dir) -> DataFrame:
    """id, words of every text."""
    from pyspark.ml.feature import Tokenizer
    texts = _texts(spark, tables_dir).filter(F.col("text").isNotNull())
    return Tokenizer(inputCol="text", outputCol="words").transform(texts).select("id", "words")


def hashing_tf(spark, tables_dir) -> DataFrame:
    """id, indices, values: hashed term counts in 1,000 buckets as a sparse vector."""
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.functions import vector_to_array
    words = tokenize(spark, tables_dir)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=models.TEXT_FEATURES).transform(words)
    dense = vector_to_array("tf")
    cells = F.filter(F.transform(dense, lambda v, i: F.struct(i.alias("i"), v.alias("v"))),
                     lambda c: c["v"] != 0)
    return tf.select("id", F.transform(cells, lambda c: c["i"]).alias("indices"),
                     F.transform(cells, lambda c: c["v"]).alias("values"))


def _fit_text(spark, tables_dir) -> tuple[PipelineModel, DataFrame]:
    texts = _texts(spark, tables_dir)
    return models.text_pipeline().fit(models.training_texts(texts)), texts


def text_model_fit(spark, tables_dir) -> DataFrame:
    """id, label, probability, prediction of the fitted text pipeline on its training rows."""
    model, texts = _fit_text(spark, tables_dir)
    return models.score_texts(model, models.training_texts(texts), keep=("id", "label"))


def model_save_load(spark, tables_dir, path: str | None = None) -> DataFrame:
    """Save the fitted text pipeline (overwriting), reload it and score every text."""
    model, texts = _fit_text(spark, tables_dir)
    target = path or _model_dir(spark, "text_pipeline")
    models.save_model(model, target)
    reloaded = PipelineModel.load(target)
    return models.score_texts(reloaded, texts.filter(F.col("text").isNotNull()))


def unfitted_model_save_load(spark, tables_dir, path: str | None = None) -> DataFrame:
    """Save the unfitted pipeline, reload it, fit the copy; one row per stage.

    The reloaded copy is fitted on the training texts, so the stages listed
    are those of a pipeline known to load and train.
    """
    target = path or _model_dir(spark, "text_pipeline_unfitted")
    models.save_model(models.text_pipeline(), target)
    reloaded = Pipeline.load(target)
    reloaded.fit(models.training_texts(_texts(spark, tables_dir)))
    rows = []
    for k, stage in enumerate(reloaded.getStages()):
        name = type(stage).__name__
        if name == "Tokenizer":
            rows.append((k, "tokenizer", None, None, None))
        elif name == "HashingTF":
            rows.append((k, "hashing_tf", int(stage.getNumFeatures()), None, None))
        else:
            rows.append((k, "logistic_regression", None, int(stage.getMaxIter()), float(stage.getRegParam())))
    return spark.createDataFrame(rows, "stage INT, kind STRING, num_features INT, max_iter INT, reg_param DOUBLE")


def text_classifier_training(spark, tables_dir, path: str | None = None) -> DataFrame:
    """Fit the text pipeline, save it overwriting, and score the unlabelled texts with the saved model."""
    model, texts = _fit_text(spark, tables_dir)
    target = path or _model_dir(spark, "text_classifier")
    models.save_model(model, target)
    saved = PipelineModel.load(target)
    unlabelled = texts.filter(F.col("text").isNotNull() & F.col("label").isNull())
    return models.score_texts(saved, unlabelled)


def text_score_explanation(spark, tables_dir) -> DataFrame:
    """Each word's part in the probability of every unlabelled text, under the text classifier."""
    model, texts = _fit_text(spark, tables_dir)
    return models.explain_scores(model, texts.filter(F.col("text").isNotNull() & F.col("label").isNull()))


def text_model_selection(spark, tables_dir, num_features=(100, 1000), reg_params=(0.01, 0.1), folds: int = 3, seed: int = 17,
                         path: str | None = None) -> DataFrame:
    """Compare settings of the text classifier, then fit the best on all labelled texts and save it, overwriting.

    One row per combination: num_features, reg_param, mean_auc over the folds
    (null where it is undefined), and best, true on one row: the highest
    mean_auc, the first combination among equals.
    """
    texts = _texts(spark, tables_dir)
    compared = models.compare_settings(texts, list(num_features), list(reg_params), folds, seed)
    best = max(compared, key=lambda row: -1.0 if row[2] is None else row[2])
    model = models.text_pipeline(best[0], regParam=best[1]).fit(models.training_texts(texts))
    models.save_model(model, path or _model_dir(spark, "best_text_classifier"))
    return spark.createDataFrame([(*row, row is best) for row in compared],
                                 "num_features INT, reg_param DOUBLE, mean_auc DOUBLE, best BOOLEAN")


# SQL (DuckDB dialect) stating independently the dense vector table over a view
# ``feature_vectors``: stored values for dense vectors, zeros elsewhere for sparse ones.
VECTOR_TABLE_SQL = """
SELECT sample_id, label,
       CASE WHEN features.type = 1 THEN features."values"
            ELSE list_transform(range(0, features.size),
                                lambda i: COALESCE(features."values"[list_position(features.indices, i)], 0.0))
       END AS "values"
FROM feature_vectors WHERE features IS NOT NULL"""
