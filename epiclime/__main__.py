"""Command line: ``python -m epiclime <job> <tables_dir> [--zones URI] [--show N]``.

Runs one job (or ``zone_refresh_run`` for all of them) over the raw tables in
``tables_dir`` and prints the first rows of its result.  With ``spark-submit``
the same module runs on a cluster; pass the zone root with ``--zones`` or the
``epiclime.zone.root`` setting.
"""

from __future__ import annotations

import argparse
import logging

from epiclime.plans import (
    annual,
    hospital,
    ingest,
    models,
    patient_risk,
    periods,
    quality,
    regional,
    reports,
    serving,
    summary,
    trusted,
    weather_effects,
    zones,
)
from epiclime.session import build_session
from epiclime.sources.storage import ZONE_ROOT_CONF
from epiclime.streaming import incremental

JOBS = {
    "annual_outcomes": annual.annual_outcomes,
    "multiyear_outcomes": annual.multiyear_outcomes,
    "regional_summary": summary.regional_summary,
    "raw_input_counts": annual.raw_input_counts,
    "annual_preview": serving.annual_preview,
    "annual_reconciliation": annual.annual_reconciliation,
    "region_coverage_by_year": summary.region_coverage_by_year,
    "validate_multiyear_table": serving.validate_multiyear_table,
    "catalog_annual_table": serving.catalog_annual_table,
    "predictions_by_year": serving.predictions_by_year,
    "monthly_outcomes": periods.monthly_outcomes,
    "daily_outcomes_weather": periods.daily_outcomes_weather,
    "monthly_regional_rates": summary.monthly_regional_rates,
    "year_temperature_lookup": annual.year_temperature_lookup,
    "yearly_rates": reports.yearly_rates,
    "summary_statistics": reports.summary_statistics,
    "temperature_correlations": reports.temperature_correlations,
    "temperature_band_summary": reports.temperature_band_summary,
    "yearly_temperature_band": reports.yearly_temperature_band,
    "descriptive_reports": reports.descriptive_reports,
    "yearly_weather_means": reports.yearly_weather_means,
    "training_frame": models.training_frame,
    "feature_vectors": models.feature_vectors,
    "outcome_regressions": models.outcome_regressions,
    "regression_predictions": models.regression_predictions,
    "model_summary": models.model_summary,
    "scenario_predictions": models.scenario_predictions,
    "multiyear_regressions": models.multiyear_regressions,
    "regional_outcome_regressions": models.regional_outcome_regressions,
    "daily_case_temperature_regression": models.daily_case_temperature_regression,
    "regression_reports": models.regression_reports,
    "regional_annual_outcomes": regional.regional_annual_outcomes,
    "weekly_regional_incidence": regional.weekly_regional_incidence,
    "approx_distinct_patients_by_region": regional.approx_distinct_patients_by_region,
    "regional_temperature_correlations": regional.regional_temperature_correlations,
    "regional_band_summary": regional.regional_band_summary,
    "top_regions_by_year": regional.top_regions_by_year,
    "point_annual_temperature": regional.point_annual_temperature,
    "approx_distinct_patients_by_year": quality.approx_distinct_patients_by_year,
    "approx_tavg_quantiles_by_year": quality.approx_tavg_quantiles_by_year,
    "hospitalization_risk_scores": patient_risk.hospitalization_risk_scores,
    "hospital_census_daily": hospital.hospital_census_daily,
    "hospital_stay_by_year": hospital.hospital_stay_by_year,
    "outcome_risk_factors": hospital.outcome_risk_factors,
    "temperature_lag_correlations": weather_effects.temperature_lag_correlations,
    "weather_api_file_reconciliation": weather_effects.weather_api_file_reconciliation,
    "case_file_quality": quality.case_file_quality,
    "weather_point_year_quality": quality.weather_point_year_quality,
    "infection_date_values": quality.infection_date_values,
    "tavg_text_values": quality.tavg_text_values,
    "flag_value_census": quality.flag_value_census,
    "region_name_census": quality.region_name_census,
    "case_exact_duplicates": quality.case_exact_duplicates,
    "severity_mix_by_year": quality.severity_mix_by_year,
    "weather_year_coverage": quality.weather_year_coverage,
    "patient_reinfections": quality.patient_reinfections,
    "case_file_landing": trusted.case_file_landing,
    "trusted_cases_by_year": trusted.trusted_cases_by_year,
    "trusted_weather_daily": trusted.trusted_weather_daily,
    "case_quarantine": trusted.case_quarantine,
    "case_latest_version": trusted.case_latest_version,
    "weather_latest_reading": trusted.weather_latest_reading,
    "weather_fetch_ingest": ingest.weather_fetch_ingest,
    "weather_fetch_failures": ingest.weather_fetch_failures,
    "incremental_annual_refresh": incremental.incremental_annual_refresh,
    "zone_refresh_run": zones.zone_refresh_run,
    "yearly_mean_temperature": annual.yearly_mean_temperature,
    "yearly_case_counts": annual.yearly_case_counts,
    "late_case_rows_by_month": quality.late_case_rows_by_month,
}


def main(argv: list[str] | None = None) -> None:
    """Parses the command line and runs one job."""
    parser = argparse.ArgumentParser(prog="epiclime")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--zones", help="root URI of the raw, trusted and refined zones")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    conf = {ZONE_ROOT_CONF: args.zones} if args.zones else {}
    spark = build_session(master=args.master, **conf)
    JOBS[args.job](spark, args.tables_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
