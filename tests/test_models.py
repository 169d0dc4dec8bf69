"""Demand models against brute-force references on small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillwise import config
from tillwise.plans import jobs


@pytest.fixture(scope="module")
def stages(spark):
    return jobs.ModelStages(spark, data_root("sf0.001"))


def test_linear_predictions_match_lstsq(stages):
    train = stages.train
    pdf = train.select(*config.FEATURES, "quantity").toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[list(config.FEATURES)].to_numpy(dtype=float)])
    y = pdf["quantity"].to_numpy(dtype=float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    want = x @ beta
    got = train.select(stages.linear.prediction().alias("p")).toPandas()["p"].to_numpy()
    assert np.allclose(got, want, rtol=1e-6, atol=1e-9)


def test_linear_fit_leaves_rows_where_they_are(stages):
    own = jobs.ModelStages(stages.spark, stages.root, stages.st)
    own.features = stages.features
    assert own.linear.features == config.FEATURES
    assert "train" not in vars(own)  # the rows dealt anew for the forests


def test_cross_validated_linear_matches_refits(stages):
    folds = stages.folds
    pdf = folds.select(*config.FEATURES, "quantity", "fold").toPandas()
    rmses = []
    for k in range(5):
        tr, te = pdf[pdf.fold != k], pdf[pdf.fold == k]
        xt = np.column_stack([np.ones(len(tr)), tr[list(config.FEATURES)].to_numpy(dtype=float)])
        beta, *_ = np.linalg.lstsq(xt, tr["quantity"].to_numpy(dtype=float), rcond=None)
        xe = np.column_stack([np.ones(len(te)), te[list(config.FEATURES)].to_numpy(dtype=float)])
        rmses.append(float(np.sqrt(np.mean((te["quantity"].to_numpy() - xe @ beta) ** 2))))
    assert np.allclose(stages.cv_linear, rmses, rtol=1e-6)


def test_forest_predictions_within_training_range(stages):
    lo, hi = stages.train.agg(F.min("quantity"), F.max("quantity")).collect()[0]
    p = stages.forest_scored.agg(F.min("prediction"), F.max("prediction")).collect()[0]
    assert lo <= p[0] and p[1] <= hi


def test_learning_curve_ends_at_the_cross_validated_error(stages):
    small = config.ForestParams(num_trees=3, max_depth=3)
    curve = stages.learning_curve(small, steps=2).orderBy("size_pct").collect()
    n = stages.folds.count()
    rest = n - -(-n // 5)
    assert [(r.size_pct, r.train_rows) for r in curve] == [(50, rest // 2), (100, rest)]
    assert curve[-1].val_rmse_mean == pytest.approx(np.mean(stages.cv_forest(small)), rel=0.05)
