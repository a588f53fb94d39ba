"""The command line entry point."""

from epiclime.operators.versions import read_version

from epiclime.__main__ import main
from epiclime.sources.storage import ZONE_ROOT_CONF, zone_path, zone_root


def test_cli_runs_a_job_into_the_given_zones(spark, sf001, tmp_path, capsys):
    zones = str(tmp_path / "zones")
    try:
        main(["annual_outcomes", sf001, "--zones", zones, "--show", "3"])
        stored = zone_path(zone_root(spark, sf001), "trusted", "joined_weather_covid")
        assert stored.startswith(zones)
        assert spark.read.parquet(stored).count() > 0
    finally:
        spark.conf.unset(ZONE_ROOT_CONF)
    assert "total_cases" in capsys.readouterr().out


def test_stream_cli_processes_landed_files(spark, sf001, tmp_path, capsys):
    from epiclime.streaming.__main__ import main as stream_main

    landing = tmp_path / "landing"
    spark.read.parquet(f"{sf001}/weather_daily.parquet").write.parquet(str(landing / "a"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream_main(["latest_readings", str(landing), out, ck,
                 "--schema-from", f"{sf001}/weather_daily.parquet"])
    first = read_version(spark, out, "point_id string").count()
    stream_main(["latest_readings", str(landing), out, ck,
                 "--schema-from", f"{sf001}/weather_daily.parquet"])
    assert read_version(spark, out, "point_id string").count() == first > 0
    assert "point_id" in capsys.readouterr().out


def test_stream_cli_regional_summary_needs_weather(spark, sf001, tmp_path, capsys):
    import pytest

    from epiclime.streaming.__main__ import main as stream_main

    landing = tmp_path / "landing"
    spark.read.parquet(f"{sf001}/case_records.parquet").write.parquet(str(landing / "a"))
    args = ["regional_summary", str(landing), str(tmp_path / "out"), str(tmp_path / "ck"),
            "--schema-from", f"{sf001}/case_records.parquet"]
    with pytest.raises(SystemExit):
        stream_main(args)
    stream_main(args + ["--weather", f"{sf001}/weather_daily.parquet"])
    assert read_version(spark, str(tmp_path / "out"), "year int").count() > 0
    assert "pct_hospitalized" in capsys.readouterr().out
