"""Command line for the batch and stream jobs.

    spark-submit --py-files tillroll.zip -m tillroll <job> [options]
    python -m tillroll <job> [options]

Jobs: ``transactions``, ``series``, ``views``, ``warehouse``, ``land``,
``stream``. Paths may be on any Hadoop-compatible store.
"""

from __future__ import annotations

import argparse
import logging

from tillroll.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    jobs = parser.add_subparsers(dest="job", required=True)

    tx = jobs.add_parser("transactions", help="sale CSV files -> monthly category aggregate (Parquet)")
    tx.add_argument("--input", required=True)
    tx.add_argument("--output", required=True)

    se = jobs.add_parser("series", help="raw grid snapshots -> curated partitioned table")
    se.add_argument("--raw-root", required=True)
    se.add_argument("--curated", required=True)
    se.add_argument("--table", default="retail.retail_sales")
    se.add_argument("--ingest-date", default=None)
    se.add_argument("--allow-partial-year", action="store_true")
    se.add_argument("--landed", action="store_true", help="raw root holds landed ingest_date=/category= folders")

    vi = jobs.add_parser("views", help="create or replace the cleaned, YoY and MoM views")
    vi.add_argument("--table", default="retail.retail_sales")

    wh = jobs.add_parser("warehouse", help="load a monthly aggregate and rebuild staging and fact tables")
    wh.add_argument("--aggregate", required=True, help="Parquet written by the transactions job")

    la = jobs.add_parser("land", help="land raw grid text by ingest date and series")
    la.add_argument("--raw-root", required=True)
    la.add_argument("--landing", required=True)
    la.add_argument("--dry-run", action="store_true")

    st = jobs.add_parser("stream", help="topic messages -> partitioned Parquet (+ quarantine)")
    source = st.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka-servers")
    source.add_argument("--message-folder")
    st.add_argument("--topic", default=None)
    st.add_argument("--starting-offsets", default="latest")
    st.add_argument("--output", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--quarantine", default=None)
    st.add_argument("--table", default=None)
    st.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    return parser


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments and run one job."""
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = build_session(args.master, app_name=f"tillroll-{args.job}")

    if args.job == "transactions":
        from tillroll.plans.transactions import run_monthly_aggregate_job

        run_monthly_aggregate_job(spark, args.input, args.output)
    elif args.job == "series":
        from pyspark.sql import functions as F

        from tillroll.plans.series import run_series_job
        from tillroll.sources.grid import read_grid_files, read_landed_snapshots

        if args.landed:
            lines = read_landed_snapshots(spark, args.raw_root)
            if args.ingest_date:
                lines = lines.filter(F.col("ingest_date") == F.lit(args.ingest_date).cast("date"))
        else:
            lines = read_grid_files(spark, args.raw_root, args.ingest_date)
        run_series_job(spark, lines, args.curated, args.table, allow_partial_year=args.allow_partial_year)
    elif args.job == "views":
        from tillroll.plans.series import create_series_views

        create_series_views(spark, args.table).show(truncate=False)
    elif args.job == "warehouse":
        from tillroll.plans.warehouse import build_marts, load_full_refresh

        load_full_refresh(spark, spark.read.parquet(args.aggregate))
        build_marts(spark)
    elif args.job == "land":
        from tillroll.plans.series import land_snapshots
        from tillroll.sources.grid import read_grid_files

        report = land_snapshots(read_grid_files(spark, args.raw_root), args.landing, dry_run=args.dry_run)
        report.orderBy("ingest_date", "category").show(truncate=False)
    elif args.job == "stream":
        from tillroll.streaming import ingest
        from tillroll.streaming.common import kafka_stream, message_file_stream, run_together

        if args.kafka_servers:
            messages = kafka_stream(spark, args.kafka_servers, args.topic, args.starting_offsets)
        else:
            messages = message_file_stream(spark, args.message_folder)
        queries = [ingest.start_ingest(spark, messages, args.output, args.checkpoint, args.available_now, args.table)]
        if args.quarantine:
            queries.append(
                ingest.start_quarantine(
                    spark, messages, args.quarantine, f"{args.checkpoint.rstrip('/')}_quarantine", args.available_now
                )
            )
        run_together(queries)
        if args.table:
            ingest.register_output(spark, args.table, args.output)


if __name__ == "__main__":
    main()
