"""Run one report over a folder of input tables.

usage: python -m feedlens REPORT DATA_DIR [--out PATH] [--show N]
"""

from __future__ import annotations

import argparse

from feedlens.catalog import REPORTS
from feedlens.session import local_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="feedlens")
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--replace", action="store_true", help="replace existing output at --out")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = local_session()
    df = REPORTS[args.report](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
