"""Saving and reloading the text pipeline, fitted and unfitted, on texts built here.

The texts are made up for the test: two invented word groups mark the labels.
"""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.ml import Pipeline, PipelineModel

from tessera.operators import models


def texts(spark):
    rnd = random.Random(3)
    good, bad = ["alo", "beni", "cur", "dask"], ["zem", "yol", "xif", "wup"]
    rows = []
    for i in range(200):
        label = float(i % 3 != 0)
        words = [rnd.choice(good if label else bad) for _ in range(5)] + [rnd.choice(good + bad)]
        rows.append((i, " ".join(words), label))
    rows.append((999, "ALO  Beni", None))
    return spark.createDataFrame(rows, "id BIGINT, text STRING, label DOUBLE")


def test_fitted_pipeline_round_trip_and_double_save(spark):
    df = texts(spark)
    model = models.text_pipeline().fit(models.training_texts(df))
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "model")
    models.save_model(model, path)
    models.save_model(model, path)
    before = {r.id: (r.probability, r.prediction) for r in models.score_texts(model, df).collect()}
    after = {r.id: (r.probability, r.prediction) for r in
             models.score_texts(PipelineModel.load(path), df).collect()}
    assert before == after
    assert models.area_under_roc(models.score_texts(model, df, keep=("id", "label"))) > 0.9


def test_unfitted_pipeline_round_trip(spark):
    df = models.training_texts(texts(spark))
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "pipeline")
    models.save_model(models.text_pipeline(), path)
    reloaded = Pipeline.load(path)
    stages = reloaded.getStages()
    assert [type(s).__name__ for s in stages] == ["Tokenizer", "HashingTF", "LogisticRegression"]
    assert stages[1].getNumFeatures() == 1000 and stages[2].getMaxIter() == 10
    a = {r.id: r.probability for r in models.score_texts(models.text_pipeline().fit(df), df).collect()}
    b = {r.id: r.probability for r in models.score_texts(reloaded.fit(df), df).collect()}
    assert a == b
