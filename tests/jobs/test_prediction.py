"""Evaluate the salary and termination models on holdout employees."""

import numpy as np
import pytest

from snapmart.jobs.prediction import salary_expectation_model, termination_risk_model
from snapmart.sources.warehouse import Warehouse
from tests.support.awkward import DUPLICATE_MEMBER_KEY
from tests.support.compare import collect_rows, run_sql
from tests.support.tables import DIMENSIONS, make_fact, write_tables


def write_mart(output_dir, facts):
    return write_tables(output_dir, mart_fact=facts, **DIMENSIONS)


def test_salary_model_outperforms_median_baseline(spark, larger_sample_dir, root):
    predictions = (
        salary_expectation_model(spark, larger_sample_dir, root)
        .drop("salary")
        .toPandas()
    )
    facts = run_sql("SELECT * FROM mart_fact", larger_sample_dir).to_pandas()
    joined = facts.merge(predictions, on="employee_id", validate="1:1").astype(
        {"salary": float}
    )
    assert len(joined) == len(facts)

    valid = joined[joined.salary > 0]
    group_keys = ["department_key", "job_level_key"]
    training = valid[~valid.is_holdout]
    holdout = valid[valid.is_holdout].join(
        training.groupby(group_keys).salary.median().rename("m"), on=group_keys
    )
    baseline_mae = (
        (holdout.m.fillna(training.salary.median()) - holdout.salary).abs().mean()
    )
    model_mae = (holdout.expected_salary - holdout.salary).abs().mean()
    assert 0.18 <= len(holdout) / len(valid) <= 0.22
    assert model_mae < 0.6 * baseline_mae
    assert Warehouse(spark, root).current().reports["salary_model"] == pytest.approx(
        {
            "holdout_rows": len(holdout),
            "model_error": model_mae,
            "baseline_error": baseline_mae,
        }
    )


def test_termination_model_auc_and_calibration_on_holdout(
    spark, larger_sample_dir, root
):
    holdout = (
        termination_risk_model(spark, larger_sample_dir, root)
        .where("is_holdout")
        .toPandas()
    )
    n_terminated = holdout.is_terminated.sum()
    n_active = (~holdout.is_terminated).sum()
    rank_sum = holdout.risk.rank()[holdout.is_terminated].sum()
    auc = (rank_sum - n_terminated * (n_terminated + 1) / 2) / (n_terminated * n_active)
    assert auc > 0.65
    assert holdout.risk.mean() == pytest.approx(holdout.is_terminated.mean(), abs=0.02)
    report = Warehouse(spark, root).current().reports["termination_model"]
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.001)


def test_holdout_data_does_not_leak_into_training(spark, tmp_path):
    def train_and_predict(output_dir, modified_ids):
        facts = [
            make_fact(f"E{i}", salary=40_000 + 500 * (i % 7), job_level_key=1 + i % 3)
            | {"status_key": 1 + i % 2}
            | (
                {"salary": 900_000, "status_key": 2, "age": 60}
                if f"E{i}" in modified_ids
                else {}
            )
            for i in range(100)
        ]
        source = write_mart(output_dir, facts)
        scores_df = salary_expectation_model(spark, source).join(
            termination_risk_model(spark, source), ["employee_id", "is_holdout"]
        )
        return {row.employee_id: row for row in scores_df.collect()}

    baseline = train_and_predict(tmp_path / "first", modified_ids=())
    holdout_ids = {
        employee_id for employee_id, row in baseline.items() if row.is_holdout
    }
    assert holdout_ids
    for employee_id, row in train_and_predict(
        tmp_path / "second", modified_ids=holdout_ids
    ).items():
        assert row.expected_salary == pytest.approx(
            baseline[employee_id].expected_salary
        )
        assert row.is_holdout or row.risk == pytest.approx(baseline[employee_id].risk)


def test_published_weights_recover_known_seniority_premium(spark, tmp_path, root):
    juniors = [make_fact(f"J{i}", job_level_key=1, salary=40_000) for i in range(300)]
    seniors = [make_fact(f"S{i}", job_level_key=3, salary=60_000) for i in range(300)]
    salary_expectation_model(spark, write_mart(tmp_path, juniors + seniors), root)
    weights_df = (
        Warehouse(spark, root)
        .current()
        .read("salary_weights")
        .where("feature = 'of_level'")
    )
    weight_by_level = dict(collect_rows(weights_df.select("label", "weight")))
    assert np.exp(
        weight_by_level["Senior"] - weight_by_level["Junior"]
    ) == pytest.approx(1.5, rel=0.01)


def test_salary_model_fits_one_weight_per_site_at_high_cardinality(
    spark, tmp_path, root
):
    sites = [
        {"location_key": i, "country": "Norland", "city": f"C{i}"} for i in range(5_000)
    ]
    site_salaries = np.random.default_rng(1).integers(30_000, 120_000, len(sites))
    facts = [
        make_fact(f"E{i}", location_key=i // 8, salary=site_salaries[i // 8])
        for i in range(40_000)
    ]
    source = write_tables(
        tmp_path, mart_fact=facts, **DIMENSIONS | {"mart_location": sites}
    )
    salary_expectation_model(spark, source, root)
    release = Warehouse(spark, root).current()
    assert release.read("salary_weights").where("feature = 'of_site'").count() == len(
        sites
    )
    report = release.reports["salary_model"]
    assert report["model_error"] < 0.3 * report["baseline_error"]


def test_orphan_keys_and_extreme_values_get_valid_scores(any_spark, awkward_dir):
    predictions = salary_expectation_model(any_spark, awkward_dir).toPandas()
    assert len(predictions) == 300
    assert (
        np.isfinite(predictions.expected_salary).all()
        and (predictions.expected_salary > 0).all()
    )
    assert not predictions.is_holdout[predictions.salary <= 0].any()

    risks = termination_risk_model(any_spark, awkward_dir).toPandas()
    known_status_facts = run_sql(
        f"SELECT * FROM mart_fact WHERE status_key IN (1, 2, {DUPLICATE_MEMBER_KEY})",
        awkward_dir,
    )
    assert sorted(risks.employee_id) == sorted(
        known_status_facts["employee_id"].to_pylist()
    )
    assert risks.risk.between(0, 1).all()


def test_identical_employees_get_baseline_predictions(spark, tmp_path):
    source = write_mart(tmp_path, [make_fact(f"E{i}") for i in range(30)])
    for (predicted_salary,) in collect_rows(
        salary_expectation_model(spark, source).select("expected_salary")
    ):
        assert predicted_salary == pytest.approx(50_000)
    assert (
        termination_risk_model(spark, source).where("risk BETWEEN 0 AND 0.1").count()
        == 30
    )


def test_no_predictions_without_valid_training_data(spark, tmp_path, empty_dir):
    source = write_mart(tmp_path, [make_fact("E1", salary=0)])
    assert collect_rows(salary_expectation_model(spark, source)) == [
        ("E1", 0, False, None)
    ]
    assert termination_risk_model(spark, empty_dir).count() == 0
