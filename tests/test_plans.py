"""Plan shapes: where shuffles, Python and unpartitioned windows may appear."""

import pytest

from postgrain import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["daily_activity", "most_active_users", "cohashtag_pairs", "search_matches",
                                  "key_topics", "top_hashtags_per_month", "scroll_until_no_new_ids",
                                  "approx_daily_authors", "hydrate_ids"])
def test_no_python_in_jobs(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.most_active_users(spark, f"{data_dir}/sf0.001")
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line][0]
    assert "full_text" not in scan and "entities" not in scan and "quoted_status" not in scan


@pytest.mark.parametrize("name", ["cohashtag_top_pairs", "leaderboard_series"])
def test_unpartitioned_windows_follow_a_limit(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line and "windowspecdefinition(" in line and "partition" not in line.split("windowspecdefinition(")[1].split(",")[0]:
            below = "\n".join(lines[i + 1:])
            assert "Limit" in below, line


def test_top_k_per_month_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.top_hashtags_per_month(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_leaderboards_read_the_posts_once(spark, data_dir):
    plan = _plan(jobs.leaderboard_series(spark, f"{data_dir}/sf0.001"))
    # The other table holds the topics, computed before.
    assert plan.count("posts_raw.parquet") == 1
