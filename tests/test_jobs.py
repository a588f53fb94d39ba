"""The multi-output jobs: what they store and what they return."""

import json

from epiclime.plans import models, reports, zones
from epiclime.sources.storage import zone_path, zone_root


def test_descriptive_reports_store_four_tables(spark, sf001):
    rows = reports.descriptive_reports(spark, sf001).collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r.report, []).append(json.loads(r.row_json.replace("NaN", "null")))
    assert set(by_report) == {"basic_stats_by_year", "summary_statistics", "correlations",
                              "temperature_analysis"}
    assert len(by_report["summary_statistics"]) == 1
    assert set(by_report["correlations"][0]) == {
        "temp_cases_correlation", "temp_hospitalization_correlation", "temp_severity_correlation"}
    root = zone_root(spark, sf001)
    stored = spark.read.parquet(zone_path(root, "refined", "descriptive_analysis",
                                          "basic_stats_by_year"))
    assert stored.inputFiles() and len(stored.inputFiles()) == 1


def test_regression_reports_store_predictions_scenarios_and_summary(spark, sf001):
    rows = models.regression_reports(spark, sf001).collect()
    kinds = {r.report for r in rows}
    assert kinds == {"predictions", "temperature_scenarios", "model_summary"}
    assert sum(r.report == "model_summary" for r in rows) == 4
    assert sum(r.report == "temperature_scenarios" for r in rows) == 5
    root = zone_root(spark, sf001)
    preds = spark.read.parquet(zone_path(root, "refined", "ml_analysis", "predictions"))
    assert {r.model_name for r in preds.select("model_name").distinct().collect()} == {
        "total_cases_model", "hospitalized_model", "severe_model", "icu_model"}
    # one file per model
    assert len(preds.inputFiles()) == 4


def test_zone_refresh_runs_every_step_in_order(spark, sf001):
    log = zones.zone_refresh_run(spark, sf001).orderBy("ordinal").collect()
    assert [r.step for r in log] == list(zones.STEP_NAMES)
    assert "annual_outcomes" in zones.STEP_NAMES and "multiyear_outcomes" in zones.STEP_NAMES
    empty = {r.step for r in log if not r.row_count}
    assert empty <= {"weather_fetch_failures"}


def test_one_pass_yearly_tables_equal_the_separate_jobs(spark, odd):
    from compare import same_rows
    from epiclime.plans import annual

    stored = annual.write_yearly_tables(spark, odd)
    for name, lazy in (("annual_outcomes", annual.annual_table),
                       ("multiyear_outcomes", annual.multiyear_table)):
        ok, why = same_rows([tuple(r) for r in stored[name].collect()],
                            [tuple(r) for r in lazy(spark, odd).collect()])
        assert ok, (name, why)


def test_stored_reports_round_trip_exactly(spark, sf001):
    """What the report jobs store equals the reports computed in memory."""
    from compare import same_rows
    from epiclime.plans import annual

    reports.descriptive_reports(spark, sf001)
    models.regression_reports(spark, sf001)
    table = annual.annual_table(spark, sf001)
    root = zone_root(spark, sf001)
    expected = {
        ("descriptive_analysis", "basic_stats_by_year"): reports.rates_by_year(table),
        ("descriptive_analysis", "summary_statistics"): reports.overall_summary(table),
        ("descriptive_analysis", "correlations"): reports.temperature_correlation_report(table),
        ("descriptive_analysis", "temperature_analysis"): reports.band_report(table),
        ("ml_analysis", "model_summary"): models.summary_of_models(models.outcome_fits(table)),
        ("ml_analysis", "temperature_scenarios"): models.scenario_table(spark),
    }
    for (folder, name), df in expected.items():
        stored = spark.read.parquet(zone_path(root, "refined", folder, name))
        assert stored.dtypes == df.dtypes, name
        ok, why = same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in df.collect()])
        assert ok, (name, why)


def test_validation_names_a_missing_table(spark, tmp_path):
    import pytest

    from epiclime.plans.serving import validate_table

    with pytest.raises(FileNotFoundError):
        validate_table(spark, str(tmp_path / "nothing_here"))
