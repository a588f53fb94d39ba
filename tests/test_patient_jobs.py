"""Stays, risk factors, lags and risk scores on small tables.  All patients in them are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from epiclime.operators.stays import daily_counts, grouped_percentiles, new_days
from epiclime.plans import hospital, patient_risk, weather_effects
from epiclime.sources.storage import zone_path, zone_root

DAY = dt.date(2022, 1, 1)
CASE = ("Patient_ID", "Region", "Date_of_Infection", "Hospitalized", "ICU_Admission", "Severity", "Hospital_Admission_Date",
        "Hospital_Discharge_Date", "Age", "Gender", "Preexisting_Condition", "COVID_Strain", "Vaccine_Type",
        "Smoking_Status", "Occupation", "Vaccination_Status", "Doses_Received", "BMI", "source_path", "landed_at")


def cases(spark, *rows):
    """A case table from dictionaries; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in CASE) for r in rows], ", ".join(f"{c} string" for c in CASE))


def test_overlapping_and_repeated_stays_count_once_a_day(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), f"p{rng.randrange(6)}", DAY + dt.timedelta(a), DAY + dt.timedelta(a + rng.choice([0, 0, 2, 9])))
            for a in [rng.randrange(40) for _ in range(80)]]
    rows += rows[:20]
    present = {}
    for region, patient, first, last in rows:
        for n in range((last - first).days + 1):
            present.setdefault((first + dt.timedelta(n), region), set()).add(patient)
    stays = spark.createDataFrame(rows, "region string, patient string, first date, last date")
    got = daily_counts(new_days(stays, ["region", "patient"], "first", "last"), ["region"], "first", "last").collect()
    assert {(r.date, r.region): r.present for r in got} == {k: len(v) for k, v in present.items()}
    assert len(got) == len(present)


def test_census_leaves_out_stays_without_patient_or_order(spark):
    stay = lambda patient, first, last: {
        "Patient_ID": patient, "Region": " Élan ", "Hospital_Admission_Date": first, "Hospital_Discharge_Date": last}
    got = hospital.daily_census(cases(
        spark, stay("p", "2022-01-01", "2022-1-2"), stay(" p ", "2022-01-02 08:00", "2022-01-02"), stay(" ", "2022-01-01", "2022-01-02"),
        stay(None, "2022-01-01", "2022-01-02"), stay("q", "2022-01-03", "2022-01-02"), stay("r", None, "2022-01-02"))).collect()
    assert sorted(map(tuple, got)) == [(DAY, "élan", 1), (DAY + dt.timedelta(1), "élan", 1)]


@pytest.mark.parametrize("lengths", [[3], [1, 2], [0, 0, 0, 7], list(range(10)), list(range(11)) + [50]])
def test_percentiles_from_counts(spark, lengths):
    rows = [(None, x, lengths.count(x)) for x in set(lengths)] + [(None, None, 4)]
    [got] = grouped_percentiles(spark.createDataFrame(rows, "k string, x int, n long"), ["k"], "x",
                                {"median": (1, 2), "p90": (9, 10)}).collect()
    least = lambda share: next(x for x in sorted(lengths) if 100 * sum(y <= x for y in lengths) >= share * len(lengths))
    assert (got.median, got.p90) == (least(50), least(90))


def test_disagreeing_rows_are_stored_apart(spark, odd):
    result = hospital.hospital_stay_by_year(spark, odd)
    apart = spark.read.parquet(zone_path(zone_root(spark, odd), "trusted", "hospital_stay_disagreements"))
    assert apart.count() == result.agg(F.sum("disagreeing")).first()[0] > 0
    assert apart.where("discharged >= admitted AND discharged >= infection_date").count() == 0


def test_a_condition_named_twice_counts_once(spark):
    row = {"Patient_ID": "p", "Date_of_Infection": "2022-01-01", "Age": "7"}
    counts = hospital.factor_counts(cases(
        spark, row | {"Preexisting_Condition": "Asthma; Diabetes;Asthma", "Hospitalized": "Yes"}, row | {"Preexisting_Condition": "Asthma"},
        row | {"Hospitalized": "Yes", "Age": "107"}, row | {"Age": "5\n"}, row | {"Date_of_Infection": "2022"}))
    got = {(r.factor, r.value): (r.total_cases, r.hospitalized, r.relative_risk) for r in hospital.relative_risks(counts).collect()}
    assert got["Preexisting_Condition", "Asthma"] == (2, 1, 1.0)
    assert got["Preexisting_Condition", "Diabetes"] == (1, 1, 3.0)
    assert got["Preexisting_Condition", None] == (2, 1, 1.0)
    assert got["Gender", None] == (4, 2, None)  # no row lies outside
    assert got["Age", "0-9"] == (2, 1, 1.0) and got["Age", None] == (2, 1, 1.0)


def test_lags_without_pairs_are_listed(spark):
    days = [{"Patient_ID": "p", "Date_of_Infection": str(DAY + dt.timedelta(n))} for n in (0, 2, 2, 3, 3, 3)]
    weather = spark.createDataFrame([(str(DAY + dt.timedelta(n)), t) for n, t in ((0, "3"), (0, "5"), (1, "8"), (2, "6"), (2, "n/a"))],
                                    "date string, tavg string")
    got = {r.lag_days: r for r in weather_effects.lagged_correlations(cases(spark, *days), weather).collect()}
    assert sorted(got) == list(range(29))
    # Temperatures 4, 8, 6 meet the counts 1, 0, 2, and then 0, 2, 3.
    assert got[0].days == 3 and got[0].cases_correlation == pytest.approx(-0.5)
    assert got[1].days == 3 and got[1].cases_correlation == pytest.approx(4 / (8 * 14 / 3) ** 0.5)
    assert (got[3].days, got[3].cases_correlation, got[28].days) == (1, None, 0)
    assert got[0].hospitalized_correlation is None
    none = weather_effects.lagged_correlations(cases(spark), weather).collect()
    assert len(none) == 29 and {(r.days, r.cases_correlation) for r in none} == {(0, None)}


def test_sources_agree_by_sets_of_values(spark):
    day = lambda n: DAY + dt.timedelta(n)
    schema = "point_id string, date date, tavg double"
    api = [("a", day(0), 1.0), ("a", day(1), 2.0), ("a", day(2), -0.0), ("a", day(3), 5.0), ("a", day(9), None), ("b", day(0), 1.0)]
    files = [("a", day(0), 1.0), ("a", day(0), 9.0), ("a", day(1), 3.0), ("a", day(2), 0.0), ("a", day(4), 5.0), ("c", day(0), float("nan"))]
    for times in (1, 3):
        got = weather_effects.agreement_by_year(spark.createDataFrame(api * times, schema), spark.createDataFrame(files * times, schema))
        assert sorted(map(tuple, got.collect())) == [("a", 2022, 4, 4, 3, 1), ("b", 2022, 1, 0, 0, 0)]


@pytest.mark.parametrize("inputs", ["sf001", "odd"])
def test_risks_are_calibrated_and_better_than_the_share(spark, inputs, request):
    tables = request.getfixturevalue(inputs)
    scored = patient_risk.hospitalization_risk_scores(spark, tables)
    assert scored.columns == ["Patient_ID", "infection_date", "hospitalized", "split", "risk"]
    assert scored.where("risk IS NULL OR risk < 0 OR risk > 1").count() == 0
    path = zone_path(zone_root(spark, tables), "refined", "ml_analysis", "hospitalization_risk_errors")
    stored = {r.split: r for r in spark.read.parquet(path).collect()}
    assert set(stored) == {"train", "test"} and sum(r.n for r in stored.values()) == scored.count()
    train = stored["train"]
    assert train.mean_probability == pytest.approx(train.share, abs=0.002)
    assert train.log_loss <= train.share_log_loss


def test_risk_follows_attributes_and_copes_with_new_ones(spark):
    person = lambda i, year, **more: {"Patient_ID": f"p{i}", "Date_of_Infection": f"{year}-05-01", "Gender": "x", "BMI": "27,4"} | more
    rows = [person(i, 2022, Age="85" if i % 2 else "25", Hospitalized="Yes" if i % 10 in (1, 3, 5, 7, 2) else "No") for i in range(400)]
    rows += [person(i, 2024, Age="85", Gender="never seen", Preexisting_Condition="a;b") for i in range(400, 402)]
    got = {r.Patient_ID: r for r in patient_risk.scored_cases(cases(spark, *rows)).collect()}
    assert got["p1"].risk == pytest.approx(0.8, abs=0.01) and got["p0"].risk == pytest.approx(0.2, abs=0.01)
    assert got["p400"].risk == got["p401"].risk > 0.5 and got["p400"].split == "test"


@pytest.mark.parametrize("flag, risk", [("Yes", 1.0), ("No", 0.0)])
def test_risk_with_one_outcome_only(spark, flag, risk):
    rows = [{"Patient_ID": "p", "Date_of_Infection": "2022-01-01", "Hospitalized": flag}] * 3
    assert {r.risk for r in patient_risk.scored_cases(cases(spark, *rows)).collect()} == {risk}


def test_no_risk_without_train_rows(spark):
    late = {"Patient_ID": "p", "Date_of_Infection": "2024-01-01"}
    assert [r.risk for r in patient_risk.scored_cases(cases(spark, late)).collect()] == [None]
