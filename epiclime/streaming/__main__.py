"""Command line for the streaming jobs.

``python -m epiclime.streaming <job> <landing_dir> <out_path> <checkpoint_dir>
--schema-from <parquet> [--weather <parquet>] [--every "1 minute"]
[--files-per-batch N]``

Without ``--every`` the job processes what has landed and stops (run it on a
schedule); with it the job keeps running until it is stopped.  Either way it
resumes from ``checkpoint_dir``.
"""

from __future__ import annotations

import argparse
import logging

from epiclime.session import build_session
from epiclime.streaming import cases, weather

JOBS = {
    "annual_counts": cases.stream_annual_counts,
    "daily_counts": cases.stream_daily_counts,
    "regional_summary": cases.stream_regional_summary,
    "latest_readings": weather.stream_latest_readings,
    "payload_ingest": weather.stream_payload_ingest,
}


def main(argv: list[str] | None = None) -> None:
    """Parses the command line and runs one streaming job."""
    parser = argparse.ArgumentParser(prog="epiclime.streaming")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("landing_dir")
    parser.add_argument("out_path")
    parser.add_argument("checkpoint_dir")
    parser.add_argument("--schema-from", required=True,
                        help="a Parquet file or folder with the landing files' schema")
    parser.add_argument("--weather", help="daily weather Parquet (regional_summary only)")
    parser.add_argument("--every", default=None, help='batch interval, e.g. "1 minute"')
    parser.add_argument("--files-per-batch", type=int, default=None)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(master=args.master)
    schema = spark.read.parquet(args.schema_from).schema
    options = {"files_per_batch": args.files_per_batch, "every": args.every}
    if args.job == "regional_summary":
        if not args.weather:
            parser.error("regional_summary needs --weather")
        result = JOBS[args.job](spark, args.landing_dir, schema, spark.read.parquet(args.weather),
                                args.out_path, args.checkpoint_dir, **options)
    else:
        result = JOBS[args.job](spark, args.landing_dir, schema, args.out_path,
                                args.checkpoint_dir, **options)
    result.show(20, truncate=False)


if __name__ == "__main__":
    main()
