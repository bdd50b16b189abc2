"""Naive in-memory NumPy implementations of least squares and R², used as references in tests."""

from functools import cache

import numpy as np
import pandas as pd

from gridseer.queries import resampling_sql
from gridseer.targets import TARGET_BY_NAME
from tests.support import run_sql

SEGMENT_KEY = ["thing_cd", "target_nm"]
FIT_KEY = [*SEGMENT_KEY, "fold_number"]


def r2(labels, predictions):
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    if len(labels) < 2:
        return None
    if labels.min() == labels.max():
        return float(np.array_equal(labels, predictions))
    return (
        1 - ((labels - predictions) ** 2).sum() / ((labels - labels.mean()) ** 2).sum()
    )


def rmse(labels, predictions):
    return np.sqrt(np.mean((np.asarray(labels) - np.asarray(predictions)) ** 2))


def mean_ignoring_nulls(scores):
    non_null_scores = [score for score in scores if pd.notna(score)]
    return np.mean(non_null_scores) if non_null_scores else None


def input_columns(target_name, left_out=()):
    target = TARGET_BY_NAME[target_name]
    return [
        column
        for column, name in zip(target.input_columns, target.inputs, strict=True)
        if name not in left_out
    ]


def fit(train_df, columns, penalty=0.0):
    """Fit a minimum-norm least-squares model and return its prediction function."""
    features = train_df[columns].to_numpy(float)
    labels = train_df.label.to_numpy()
    feature_means = features.mean(axis=0)
    u, s, vt = np.linalg.svd(features - feature_means, full_matrices=False)
    s_inv = np.divide(
        s, s**2 + penalty * len(train_df), out=np.zeros_like(s), where=s > 1e-8
    )
    weights = vt.T @ (s_inv * (u.T @ (labels - labels.mean())))
    return (
        lambda df: labels.mean()
        + (df[columns].to_numpy(float) - feature_means) @ weights
    )


@cache
def folded_rows(folder, sql=resampling_sql.FOLDED_ROWS):
    return run_sql(folder, sql).to_pandas()


def fit_fold_models(folds_df, penalty=0.0, left_out=()):
    """Yield (key, train rows, test rows, model) for each fold that has training rows."""
    for key, fold in folds_df.groupby(FIT_KEY):
        train = fold[fold.data_set == "train set"]
        test = fold[fold.data_set == "test set"]
        if len(train):
            yield key, train, test, fit(train, input_columns(key[1], left_out), penalty)


def cross_validation(folds_df, **options):
    scores = [
        (
            *key,
            len(train),
            len(test),
            r2(train.label, model(train)),
            r2(test.label, model(test)),
        )
        for key, train, test, model in fit_fold_models(folds_df, **options)
    ]
    return pd.DataFrame(
        scores, columns=[*FIT_KEY, "n_train", "n_test", "train_r2", "test_r2"]
    )


def fold_predictions(folds_df):
    return pd.concat(
        split.assign(prediction=model(split))
        for _, *splits, model in fit_fold_models(folds_df)
        for split in splits
    )


def expected_forecasts(folds_df, scoring_df):
    """Add each target's mean prediction across fold models to `scoring_df`, which must have tiers and features."""
    predictions = {name: [] for name in TARGET_BY_NAME}
    for (region, name, _), _, _, model in fit_fold_models(folds_df):
        target = TARGET_BY_NAME[name]
        region_df = scoring_df[scoring_df.thing_cd == region]
        inputs = region_df[list(target.inputs)].set_axis(target.input_columns, axis=1)
        predictions[name].append(pd.Series(model(inputs), region_df.index))
    return scoring_df.assign(
        **{
            f"{name}_forecast": pd.concat(p).groupby(level=0).mean()
            for name, p in predictions.items()
        }
    )
