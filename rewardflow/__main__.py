"""Run one named job over a dataset folder and write its result as Parquet.

    python -m rewardflow JOB DATA_DIR OUT

Use ``spark-submit`` (or the session defaults) for the master and resources; jobs
that keep tables, feeds or checkpoints put them under ``spark.checkpoint.dir``.
The result folder must not exist yet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rewardflow.plans import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rewardflow", description="Run a rewardflow job.")
    parser.add_argument("job", choices=sorted(JOBS), help="job name")
    parser.add_argument("data_dir", help="dataset folder, one Parquet file per table")
    parser.add_argument("out", help="folder for the result, written as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rewardflow-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
