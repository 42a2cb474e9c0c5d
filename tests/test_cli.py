"""The command-line runner and the job registry."""

import inspect

import pytest

from rewardflow.__main__ import main
from rewardflow.plans import JOBS


def test_every_job_takes_spark_and_a_data_dir():
    for name, fn in JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "data_dir"], name


def test_runs_a_job_into_a_new_folder(spark, data_root, workdir):
    out = f"{workdir}/result"
    main(["total_points", f"{data_root}/sf0.001", out])
    assert spark.read.parquet(out).columns == ["key", "account_id", "rewards_point"]
    with pytest.raises(Exception):
        main(["total_points", f"{data_root}/sf0.001", out])
