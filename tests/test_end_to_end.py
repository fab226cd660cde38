"""End-to-end tests for the CSV-to-report pipeline, the CLI and empty input tables."""

import pytest

from earshot.cli import main
from earshot.plans import load_job_sql, jobs
from tests.support import assert_matches_sql, connect_duckdb, precompute_test_results

SMALL_GRID = {
    "factor_rank": (4, 20),
    "alpha": (20.0,),
    "reg_param": (1.0,),
    "max_iter": (3,),
}


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        jobs()
    )
    main(
        [
            "job",
            "artist_top_listeners",
            "--data",
            odd_dir,
            "--set",
            "k=2",
            "--save",
            f"{tmp_path}/top",
        ],
        spark,
    )
    expected_sql = f"FROM ({load_job_sql()['artist_top_listeners']}) WHERE rank <= 2"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/top"), connect_duckdb(odd_dir), expected_sql
    )


@pytest.fixture(scope="module")
def over_nothing(request, spark, empty_dir):
    return precompute_test_results(
        request, lambda name: jobs()[name](spark, empty_dir).collect()
    )
