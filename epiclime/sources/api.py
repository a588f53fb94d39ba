"""Daily weather API: request tables, fetching on executors, and response parsing.

A fetch is one request per (point, year) for 1 January to 31 December.  The
requests are a DataFrame, so the cluster spreads them over tasks; each task
calls the injected ``fetch`` function and records either the response body or
the error, and a failed year never stops the others.  Responses are stored as
text first (the ``weather_payloads`` shape) and parsed afterwards, so a parse
change never needs a new fetch and task retries only repeat requests, never
lose them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiclime.functions import parse_lenient_date
from epiclime.operators.cleaning import WEATHER_READINGS

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("point_id", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("start", T.StringType()),
    T.StructField("end", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error", T.StringType()),
])

# The ``data`` array of a response: one element per day, readings as numbers.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType(
        [T.StructField("date", T.StringType())]
        + [T.StructField(r, T.DoubleType()) for r in WEATHER_READINGS]
    ))),
])

# fetch(lat, lon, start, end) -> (http_status or None, body or None, error or None)
Fetch = Callable[[float, float, str, str], tuple[int | None, str | None, str | None]]


def request_table(points: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """One request per point and year, last year included, for the whole calendar year."""
    years = F.sequence(F.lit(first_year), F.lit(last_year))
    return points.select("point_id", "lat", "lon", F.explode(years).alias("year")).select(
        "point_id", "lat", "lon", F.col("year").cast("int").alias("year"),
        F.format_string("%04d-01-01", "year").alias("start"),
        F.format_string("%04d-12-31", "year").alias("end"),
    )


def fetch_payloads(requests: DataFrame, fetch: Fetch, partitions: int | None = None,
                   pause_seconds: float = 0.0) -> DataFrame:
    """Runs ``fetch`` for every request on the executors.

    ``partitions`` bounds how many tasks call the API at once, and each task
    waits ``pause_seconds`` between its requests, so the request rate stays
    under ``partitions / pause_seconds`` per second.  Each output row
    has exactly one of ``payload`` and ``error`` set, and the ``request_id``
    is a hash of the point, the year and the request time, so the output has
    the shape of the stored ``weather_payloads`` table.
    """
    if partitions:
        requests = requests.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                if pause_seconds and not first:
                    time.sleep(pause_seconds)
                first = False
                # An aware UTC time, so the stored instant does not depend on
                # the session time zone.
                started = pd.Timestamp.now(tz="UTC")
                try:
                    status, body, error = fetch(r.lat, r.lon, r.start, r.end)
                except Exception as exc:  # a failed request is recorded, not raised
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                if body is None and error is None:
                    error = f"HTTP {status}"
                rows.append((r.point_id, r.lat, r.lon, r.year, r.start, r.end, started,
                             status, body, None if body is not None else error))
            yield pd.DataFrame(rows, columns=PAYLOAD_SCHEMA.fieldNames())

    fetched = requests.select("point_id", "lat", "lon", "year", "start", "end").mapInPandas(
        run, PAYLOAD_SCHEMA)
    request_id = F.xxhash64("point_id", "year", "requested_at").alias("request_id")
    return fetched.select(request_id, *PAYLOAD_SCHEMA.fieldNames())


def fetch_and_store(requests: DataFrame, fetch: Fetch, path: str,
                    partitions: int | None = None, pause_seconds: float = 0.0) -> DataFrame:
    """Runs the requests and appends their responses to the payload log at ``path``.

    The responses are stored before anything reads them: a fetch is not
    repeatable (the request time, and the service, change between runs), so
    parsing must work from the stored rows.  Returns the whole stored log.
    """
    fetch_payloads(requests, fetch, partitions, pause_seconds).write.mode("append").parquet(path)
    return requests.sparkSession.read.parquet(path)


def latest_successful_requests(payloads: DataFrame) -> DataFrame:
    """``request_id`` of the latest successful response per (point, year).

    Latest is by ``requested_at``, ties to the larger ``request_id``.  Only
    the small key columns are aggregated; the response bodies stay put.
    """
    ok = payloads.where(F.col("payload").isNotNull())
    best = ok.groupBy("point_id", "year").agg(
        F.max(F.struct("requested_at", "request_id")).alias("best"))
    return best.select(F.col("best.request_id").alias("request_id"))


def payload_rows(responses: DataFrame) -> DataFrame:
    """One row per element of each response's ``data`` array."""
    parsed = responses.select(
        "point_id", "year", "request_id",
        F.from_json("payload", RESPONSE_SCHEMA).alias("r"))
    exploded = parsed.select("point_id", "year", "request_id", F.inline("r.data"))
    return exploded.select(
        "point_id",
        F.col("year").cast("int").alias("year"),
        parse_lenient_date(F.col("date")).alias("date"),
        *WEATHER_READINGS,
        F.col("request_id").cast("bigint").alias("request_id"),
    )


def ingest_latest_payloads(payloads: DataFrame) -> DataFrame:
    """Daily weather rows from the latest successful response of each point and year."""
    winners = latest_successful_requests(payloads)
    chosen = payloads.join(winners, "request_id", "left_semi")
    return payload_rows(chosen)


def fetch_failures(payloads: DataFrame) -> DataFrame:
    """(point, year) pairs that never got a successful response, with their last error."""
    grouped = payloads.groupBy("point_id", "year").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("payload").isNotNull()).alias("any_success"),
        F.max(F.struct("requested_at", "request_id", "http_status", "error")).alias("last"),
    )
    return grouped.where(~F.col("any_success")).select(
        "point_id",
        F.col("year").cast("int").alias("year"),
        "attempts",
        F.col("last.requested_at").alias("last_requested_at"),
        F.col("last.http_status").cast("int").alias("last_status"),
        F.col("last.error").alias("last_error"),
    )

