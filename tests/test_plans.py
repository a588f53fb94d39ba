"""Physical plans: pruned scans, pushed filters and no Python in the batch jobs."""

import contextlib
import io

import pytest

from epiclime.plans import (
    annual,
    models,
    periods,
    quality,
    regional,
    reports,
    serving,
    summary,
    trusted,
)
from epiclime.sources.tables import read_cases


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


LAZY = {
    "annual": annual.annual_table,
    "multiyear": annual.multiyear_table,
    "monthly": periods.monthly_outcomes,
    "daily": periods.daily_outcomes_weather,
    "regional_rates": summary.monthly_regional_rates,
    "rates": reports.yearly_weather_means,
    "fits": models.outcome_regressions,
    "regional_fits": models.regional_outcome_regressions,
    "regional": regional.regional_annual_table,
    "weekly": regional.weekly_regional_incidence,
    "correlations": regional.regional_temperature_correlations,
    "quality": quality.case_file_quality,
    "duplicates": quality.case_exact_duplicates,
    "reinfections": quality.patient_reinfections,
    "quantiles": quality.approx_tavg_quantiles_by_year,
}


@pytest.mark.parametrize("name", sorted(LAZY))
def test_no_python_in_batch_plans(spark, sf001, name):
    plan = plan_text(LAZY[name](spark, sf001))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                 "FlatMapGroupsInPandas"):
        assert node not in plan, node


@pytest.mark.parametrize("name", ["annual", "monthly", "regional", "weekly", "reinfections"])
def test_case_scans_read_only_used_columns(spark, sf001, name):
    plan = plan_text(LAZY[name](spark, sf001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    case_scans = [s for s in schemas if "Date_of_Infection" in s]
    assert case_scans
    for s in case_scans:
        assert "Symptoms" not in s and "Long_COVID_Symptoms" not in s


def test_year_lookup_reaches_the_scan(spark, sf001, tmp_path):
    path = str(tmp_path / "annual")
    annual.annual_table(spark, sf001).write.parquet(path)
    plan = plan_text(serving.stored_rows_as_json(spark, path, 2022))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2022)]" in plan


def test_outcome_counts_aggregate_before_the_join(spark, sf001):
    plan = plan_text(annual.annual_table(spark, sf001))
    assert plan.count("partial_count") >= 1 and "partial_avg" in plan


def test_latest_version_has_no_window(spark, sf001):
    plan = plan_text(trusted.latest_patients(trusted.patient_versions(read_cases(spark, sf001))))
    assert "Window" not in plan


def test_trusted_cases_for_one_year_read_one_partition(spark, sf001):
    from pyspark.sql import functions as F

    stored = trusted.trusted_cases_by_year(spark, sf001)
    plan = plan_text(stored.where(F.col("year") == 2022))
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert filters and "(year#" in filters[0] and "= 2022)" in filters[0]


def test_patient_table_for_one_month_reads_one_partition(spark, sf001):
    from pyspark.sql import functions as F

    from epiclime.sources.storage import zone_path, zone_root

    trusted.case_latest_version(spark, sf001)
    path = zone_path(zone_root(spark, sf001), "trusted", "patients")
    plan = plan_text(spark.read.parquet(f"{path}/data").where(F.col("part") == 202201))
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert filters and "= 202201)" in filters[0]
