"""Command line for the batch jobs.

    python -m visitlog.plans.cli cleanse  --log LOG_TABLE --out OUT
    python -m visitlog.plans.cli stats    --cleansed CLEANSED_TABLE --out OUT
    python -m visitlog.plans.cli xref     --contacts CONTACT_TABLE --cleansed CLEANSED_TABLE --out OUT
    python -m visitlog.plans.cli all      --log LOG_TABLE --contacts CONTACT_TABLE --out OUT
    python -m visitlog.plans.cli load     --log LOG_TABLE --out TABLE_FOLDER

Inputs are Parquet tables with the schemas in ``visitlog.schema``. With
``--text`` the log and contact inputs are folders of plain text files
instead, one record per line; ``load`` knows a file by its full path. Each run writes a new ``run-...`` folder under
OUT and prints it; the newest complete run is the current output.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from visitlog.plans import incremental, jobs
from visitlog.session import build_session
from visitlog.sources.cleansed import read_cleansed_visits
from visitlog.sources.tables import read_cleansed_table, read_contact_files, read_contact_table, read_log_table, read_release_files


def _log(spark: SparkSession, path: str, text: bool, first_id: int = 0) -> DataFrame:
    if not text:
        return read_log_table(spark, path)
    return read_release_files(spark, path, first_id=first_id)


def _visits(spark: SparkSession, path: str, text: bool) -> DataFrame:
    if not text:
        return read_cleansed_visits(read_cleansed_table(spark, path))
    return read_cleansed_visits(read_release_files(spark, path))


def _contacts(spark: SparkSession, path: str, text: bool) -> DataFrame:
    if not text:
        return read_contact_table(spark, path)
    return read_contact_files(spark, path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="visitlog", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["cleanse", "stats", "xref", "all", "load"])
    parser.add_argument("--log")
    parser.add_argument("--cleansed")
    parser.add_argument("--contacts")
    parser.add_argument("--out", required=True)
    parser.add_argument("--text", action="store_true", help="all inputs are plain text folders")
    args = parser.parse_args(argv)
    spark = build_session(f"visitlog-{args.job}")
    if args.job == "cleanse":
        print(os.path.dirname(jobs.run_cleanse(spark, _log(spark, args.log, args.text), args.out).lines))
    elif args.job == "stats":
        print(jobs.run_stats(spark, _visits(spark, args.cleansed, args.text), args.out).folder)
    elif args.job == "xref":
        visits = _visits(spark, args.cleansed, args.text)
        print(jobs.run_xref(spark, _contacts(spark, args.contacts, args.text), visits, args.out).folder)
    elif args.job == "all":
        out = jobs.run_all(spark, _log(spark, args.log, args.text), _contacts(spark, args.contacts, args.text), args.out)
        print(os.path.dirname(out.cleanse.lines), out.stats.folder, out.xref.folder, sep="\n")
    else:
        table = incremental.visit_table(args.out)
        lines = _log(spark, args.log, args.text, incremental.next_line_id(spark, table))
        loaded = incremental.load_release(spark, lines, table)
        print("loaded new files" if loaded else "no new files")


if __name__ == "__main__":
    main()
