"""Trees for all regions, targets and folds are trained in shared Spark jobs and match independently trained trees."""

import re
import uuid
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from gridseer.models import binned_rows, families
from gridseer.models.binning import Ranges
from gridseer.models.boosting import Boosting
from tests.support import assert_same_rows, make_observation, to_pandas, write_tables
from tests.test_trees import (
    NOISY_LABEL_EXPR,
    STEP_LABEL_EXPR,
    fit_all,
    fit_and_predict,
    make_synthetic_fold,
)

# One job for binning and one for the errors, plus one per level of each boosted tree or of an entire small forest.
BOOSTING_JOBS, FOREST_JOBS = 2 + 2 * 6, 2 + 6


@pytest.fixture(scope="module")
def region_folder(tmp_path_factory):
    rng = np.random.default_rng(0)
    rows = [
        make_observation(
            stdr_de=f"{date(2024, 1, 1) + timedelta(day):%Y%m%d}",
            stdr_tm=day % 5,
            mtr_no=cell,
            dcr_estn_scr=cell + day % 5 + rng.normal(),
            falpha_co=int(rng.poisson(cell + day % 5)),
        )
        for day in range(0, 373, 3)
        for cell in range(12)
    ]
    regions = [{"thing_cd": 1, "thing_nm": "One"}]
    cells = [{"thing_cd": 1, "mtr_no": 1, "admd_cd": 10}]
    return write_tables(
        tmp_path_factory.mktemp("one"),
        grid_observations=rows,
        run_regions=regions,
        grid_cells=cells,
    )


def run_and_count_tree_jobs(spark, query_fn):
    """Return the result of ``query_fn`` as a pandas DataFrame and the number of tree-training Spark jobs it ran."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        pdf = to_pandas(query_fn())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stages = [
        tracker.getStageInfo(max(job.stageIds))
        for job in jobs
        if job and len(job.stageIds)
    ]
    return pdf, sum(
        bool(re.search(r"binned_rows\.py|RandomForest\.scala", stage.name))
        for stage in stages
        if stage
    )


def test_residuals_are_preserved_across_lineage_truncation(spark):
    data = make_synthetic_fold(spark, STEP_LABEL_EXPR)
    errors = [
        train
        for train, _ in Boosting(rate=0.1, max_trees=22, max_depth=2).curve(
            data.rows, data.folds[0]
        )
    ]
    assert errors == pytest.approx([errors[0] * 0.9**step for step in range(23)])


def test_bins_are_balanced_and_independent_of_partitioning():
    values = np.random.default_rng(0).normal(size=100_000)

    def get_cuts(n_parts):
        parts = (
            Ranges.merge(Ranges(part, part, np.ones(len(part))))
            for part in np.array_split(values, n_parts)
        )
        return Ranges.merge(*parts).cuts(256)

    assert list(get_cuts(1)) == list(get_cuts(3)) == list(get_cuts(50))
    assert list(np.bincount(get_cuts(1).searchsorted(values))) == pytest.approx(
        [len(values) / 256] * 256, rel=0.2
    )


def test_boosted_trees_match_mllib(spark):
    data = make_synthetic_fold(spark, NOISY_LABEL_EXPR)
    mllib = families.TreeFamily(
        "mllib", GBTRegressor, {"maxIter": 3, "maxDepth": 6, "stepSize": 0.15}, 5
    )
    train_df = data.rows.where("test_folds = 0")
    assert_same_rows(
        *(
            fit_and_predict(data, family, train_df)
            for family in (families.depth_limited_boosting(3), mllib)
        )
    )


def test_shuffled_and_collected_histograms_give_same_test_error(spark, monkeypatch):
    data = make_synthetic_fold(spark, NOISY_LABEL_EXPR, n=70_000)
    family = families.depth_limited_boosting(2)
    (collected_fit,) = fit_all(data, family)
    monkeypatch.setattr(binned_rows, "COLLECTED_TASKS", 1)
    (shuffled_fit,) = fit_all(data, family)
    assert shuffled_fit.test_error == pytest.approx(collected_fit.test_error, rel=1e-12)


def test_truncated_forest_matches_independently_trained_forest(spark):
    data = make_synthetic_fold(spark, NOISY_LABEL_EXPR)
    shallow = families.random_forest(3, 2, "shallow")
    (standalone,), (truncated, _) = fit_all(data, shallow), fit_all(
        data, shallow, families.random_forest(4, 9)
    )
    assert_same_rows(
        *(
            fit.model.transform(data.rows).select("id", "prediction")
            for fit in (truncated, standalone)
        )
    )
    assert truncated.test_error == pytest.approx(standalone.test_error)
