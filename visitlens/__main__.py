"""Command line: rebuild the training table from a Parquet extract.

    python -m visitlens --tables /data/extract --target /warehouse/appointment_training \\
        --start 2016-01-01 --as-of 2020-07-01

The target receives a new version folder; readers of the target see the
previous version until the new one has finished writing.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime

from visitlens.params import MONDAY, SUNDAY, StudyParams
from visitlens.plans.refresh import refresh_training_table
from visitlens.plans.study import Study
from visitlens.session import build_session
from visitlens.sources.store import superseded_versions
from visitlens.sources.tables import read_tables


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="visitlens", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet files")
    parser.add_argument("--target", required=True, help="training table location (shared storage)")
    parser.add_argument("--start", required=True, type=datetime.fromisoformat)
    parser.add_argument("--as-of", default=None, type=datetime.fromisoformat,
                        help="the run's clock (default: now)")
    parser.add_argument("--site-source", default="main")
    parser.add_argument("--week-start", default=SUNDAY, choices=[SUNDAY, MONDAY])
    parser.add_argument("--event-cutoff", default=None, type=datetime.fromisoformat)
    args = parser.parse_args(argv)
    params = StudyParams(start=args.start, as_of=args.as_of or datetime.now(),
                         site_source=args.site_source, week_start=args.week_start,
                         event_cutoff=args.event_cutoff)
    spark = build_session()
    study = Study(read_tables(spark, args.tables), params)
    print(refresh_training_table(study, args.target))
    for old in superseded_versions(spark, args.target):
        print(f"superseded, safe to remove once nobody reads it: {old}", file=sys.stderr)


if __name__ == "__main__":
    main()
