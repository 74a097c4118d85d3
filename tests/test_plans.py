"""Physical plans: alignment aggregates before its shuffles, all in the JVM."""

from furrow.plans import alignment, ingest


def _plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_alignment_hashes_the_means_and_sorts_only_labels(spark, small_dir):
    plan = _plan(alignment.sensor_alignment(spark, small_dir))
    # One shuffle for the means of all feeds, one for the label feed's labels;
    # the join of the two reuses their partitioning or broadcasts the labels.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "HashAggregate(keys=[code" in plan
    sort_lines = [line for line in plan.splitlines() if "SortAggregate" in line]
    assert all("avg(" not in line for line in sort_lines)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [In(source" in plan


def test_coverage_is_hash_aggregated_only(spark, small_dir):
    plan = _plan(alignment.alignment_coverage(spark, small_dir))
    assert "SortAggregate" not in plan


def test_decoding_parses_each_line_once(spark, small_dir):
    plan = _plan(ingest.decode_readings(spark, small_dir))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def _exchanges_fed_by_partial_aggregates(plan: str) -> bool:
    """Every hash shuffle in ``plan`` sits directly on a partial aggregate."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = next((x for x in lines[i + 1:] if x.strip()), "")
            if not (("HashAggregate" in below or "SortAggregate" in below
                     or "ObjectHashAggregate" in below) and "partial_" in below
                    or "functions=[]" in below):
                return False
    return True


def test_hot_groups_are_combined_before_every_shuffle(spark, small_dir):
    from furrow.plans import profiles, windows
    for job in [alignment.sensor_alignment, windows.window_average, windows.merge_partials,
                windows.window_average_dedup, ingest.repeated_lines, profiles.unit_activity,
                profiles.late_readings_report, ingest.malformed_line_counts]:
        df = job(spark, small_dir)
        plan = df._jdf.queryExecution().executedPlan().toString()
        initial = plan.split("== Initial Plan ==")[-1]
        assert "Exchange hashpartitioning" in initial, job.__name__
        assert _exchanges_fed_by_partial_aggregates(initial), job.__name__
