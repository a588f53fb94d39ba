"""Stored tables in versions: readers, stops at any step, and reads that fail."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from epiclime.operators.latest import merge_latest
from epiclime.operators.marks import last_run
from epiclime.operators.versions import current_version, read_version, write_version
from epiclime.streaming import weather as weather_streams

SCHEMA = "id int, at int, month int"


def merge(spark, path, values, partition_by):
    payload = [] if partition_by else ["month"]
    return merge_latest(spark, spark.createDataFrame(values, SCHEMA), path, ["id"], ["at"], payload,
                        ["id", "at", "month"], partition_by)


def rows(df):
    return sorted((r.id, r.at) for r in df.collect())


@pytest.mark.parametrize("partition_by", [None, "month"])
@pytest.mark.parametrize("step", ["data", "commits"])
def test_a_stop_before_or_after_any_write_leaves_the_old_version(spark, tmp_path, monkeypatch, partition_by, step):
    path = str(tmp_path / "table")
    merge(spark, path, [(1, 1, 1), (2, 1, 1), (3, 1, 2)], partition_by)
    merge(spark, path, [(2, 2, 1)], partition_by)
    old = [(1, 1), (2, 2), (3, 1)]
    write = DataFrameWriter.parquet
    for after in (False, True):
        def stop(self, to, after=after, *args, **kwargs):
            if f"/{step}" in to:
                if after and step == "data":
                    write(self, to)
                raise RuntimeError("stopped")
            write(self, to)

        monkeypatch.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(RuntimeError):
            merge(spark, path, [(1, 5, 1), (4, 1, 1), (3, 5, 2)], partition_by)
        monkeypatch.undo()
        assert rows(read_version(spark, path, SCHEMA)) == old
    assert rows(merge(spark, path, [(1, 5, 1), (4, 1, 3)], partition_by)) == [(1, 5), (2, 2), (3, 1), (4, 1)]


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_a_reader_keeps_its_version_during_the_next_merge(spark, tmp_path, partition_by):
    path = str(tmp_path / "table")
    reader = merge(spark, path, [(1, 1, 1), (2, 1, 2)], partition_by)
    assert rows(merge(spark, path, [(1, 2, 1), (3, 1, 1)], partition_by)) == [(1, 2), (2, 1), (3, 1)]
    assert rows(reader) == [(1, 1), (2, 1)]


def test_only_touched_parts_are_written(spark, tmp_path):
    path = str(tmp_path / "table")
    merge(spark, path, [(1, 1, 1), (2, 1, 2)], "month")
    merge(spark, path, [(3, 1, 2)], "month")
    assert current_version(spark, path) == (2, {"1": 0, "2": 1})
    assert rows(read_version(spark, path, SCHEMA, parts=[2, 7])) == [(2, 1), (3, 1)]


def test_a_version_can_be_empty(spark, tmp_path):
    path = str(tmp_path / "table")
    for values in ([], [(1, 1, 1)], [], []):
        got = write_version(spark.createDataFrame(values, SCHEMA), path)
        assert got.count() == read_version(spark, path, SCHEMA).count() == len(values)


def test_other_files_are_refused(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="not a table in versions"):
        write_version(spark.range(2), str(tmp_path / "plain"))


def fail_on(monkeypatch, part):
    """Makes every read of a path that holds ``part`` fail, as a store does that can't be reached."""
    read = DataFrameReader.parquet

    def failing(self, *paths, **options):
        if any(part in p for p in paths):
            raise OSError("the store can't be reached")
        return read(self, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", failing)


@pytest.mark.parametrize("part", ["commits", "data"])
def test_a_failed_read_is_no_missing_table(spark, tmp_path, monkeypatch, part):
    path = str(tmp_path / "table")
    merge(spark, path, [(1, 1, 1), (2, 1, 1)], None)
    fail_on(monkeypatch, part)
    with pytest.raises(OSError):
        merge(spark, path, [(3, 1, 1)], None)
    monkeypatch.undo()
    assert rows(read_version(spark, path, SCHEMA)) == [(1, 1), (2, 1)]


def test_unreadable_marks_are_no_missing_marks(spark, tmp_path):
    folder = tmp_path / "marks"
    folder.mkdir()
    (folder / "part-0.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        last_run(spark, str(folder))
    assert last_run(spark, str(tmp_path / "none")) == 0


RESPONSES = "request_id long, point_id string, year int, requested_at timestamp, payload string"


def response(spark, *made):
    """Made-up API responses: (request, year, temperature), each for one day of its year."""
    return spark.createDataFrame([(n, "p", year, None, f'{{"data": [{{"date": "{year}-01-01", "tavg": {t}}}]}}')
                                  for n, year, t in made], RESPONSES).selectExpr(
        "* EXCEPT (requested_at)", "timestamp_seconds(request_id) AS requested_at")


@pytest.mark.parametrize("stopped", ["rows", "chosen"])
def test_a_stopped_payload_batch_gives_the_full_result(spark, tmp_path, monkeypatch, stopped):
    paths = [str(tmp_path / "rows"), str(tmp_path / "rows_chosen")]

    def served():
        chosen = read_version(spark, paths[1], "request_id long").select("request_id")
        stored = read_version(spark, paths[0], "year int, tavg double, request_id long")
        return sorted((r.year, r.tavg) for r in stored.join(chosen, "request_id", "left_semi").collect())

    weather_streams.merge_payload_batch(response(spark, (1, 2020, 1.0), (2, 2021, 2.0), (3, 2022, 3.0)), *paths)
    batch = response(spark, (4, 2021, 5.0), (5, 2023, 6.0))
    write = weather_streams.write_version

    def stop(df, path, *args):
        if path.endswith(stopped):
            raise RuntimeError("stopped")
        return write(df, path, *args)

    monkeypatch.setattr(weather_streams, "write_version", stop)
    with pytest.raises(RuntimeError):
        weather_streams.merge_payload_batch(batch, *paths)
    monkeypatch.undo()
    assert served() == [(2020, 1.0), (2021, 2.0), (2022, 3.0)]
    weather_streams.merge_payload_batch(batch, *paths)
    assert served() == [(2020, 1.0), (2021, 5.0), (2022, 3.0), (2023, 6.0)]
