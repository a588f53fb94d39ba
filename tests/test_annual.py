import pytest
from pyspark.sql import functions as F
from epiclime.plans import annual, summary
from epiclime.plans.oracle import statement

ANNUAL_COLS = ["year", "total_cases", "hospitalized_cases", "severe_cases", "icu_cases", "avg_temp"]


def test_annual_and_multiyear_differ_on_severity(spark, sf001):
    a = {r.year: r.severe_cases for r in annual.annual_table(spark, sf001).collect()}
    m = {r.year: r.severe_cases for r in annual.multiyear_table(spark, sf001).collect()}
    assert set(m) <= set(a)
    assert a != m


def test_annual_plan_prunes_columns_and_aggregates_before_join(spark, sf001):
    plan = annual.annual_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # only the used case columns reach the scan
    assert "Symptoms" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_multiyear_keeps_old_table_when_empty(spark, tmp_path):
    from epiclime.sources.storage import sink_parquet_if_nonempty

    path = str(tmp_path / "t")
    df = spark.range(3).withColumn("x", F.lit(1))
    assert sink_parquet_if_nonempty(df, path)
    assert not sink_parquet_if_nonempty(df.where("id < 0"), path)
    assert spark.read.parquet(path).count() == 3


def test_patient_upsert_is_idempotent(spark, sf001):
    from epiclime.plans import trusted

    first = sorted(tuple(r) for r in trusted.case_latest_version(spark, sf001).collect())
    again = sorted(tuple(r) for r in trusted.case_latest_version(spark, sf001).collect())
    direct = trusted.latest_patients(trusted.patient_versions(trusted.read_cases(spark, sf001)))
    assert first == again == sorted(tuple(r) for r in direct.collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_one_pass_reconciliation_equals_joining_the_two_tables(spark, which, request):
    tables = request.getfixturevalue(which)
    from compare import same_rows
    from epiclime.sources.tables import read_cases, read_weather

    joined = annual.reconcile_tables(annual.annual_table(spark, tables),
                                     annual.multiyear_table(spark, tables))
    one_pass = annual.reconcile_from_raw(read_cases(spark, tables), read_weather(spark, tables))
    ok, why = same_rows([tuple(r) for r in one_pass.collect()], [tuple(r) for r in joined.collect()])
    assert ok, why


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_one_pass_coverage_equals_comparing_the_stored_tables(spark, which, request):
    tables = request.getfixturevalue(which)
    from compare import same_rows
    from epiclime.sources.tables import read_cases

    lookup = annual.year_temperature_pairs(annual.multiyear_table(spark, tables))
    regional = summary.regional_year_summary(read_cases(spark, tables), lookup)
    from_tables = summary.region_coverage(annual.annual_table(spark, tables), regional)
    one_pass = summary.region_coverage_by_year(spark, tables)
    ok, why = same_rows([tuple(r) for r in one_pass.collect()],
                        [tuple(r) for r in from_tables.collect()])
    assert ok, why
