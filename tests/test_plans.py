"""Physical plan properties that matter at scale."""

import os

from pyspark import TaskContext

from wardhouse import jobs
from wardhouse.operators.measures import sort_small


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_broadcast_dimensions_and_stay_in_the_jvm(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for name in ["regional_market_leaders", "demographic_outcomes", "facility_payer_mix", "severity_benchmark"]:
        plan = plan_of(getattr(jobs, name)(spark, tables))
        assert "BroadcastHashJoin" in plan, name
        assert "SortMergeJoin" not in plan, name
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_report_scans_prune_columns(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    plan = plan_of(jobs.payer_concentration(spark, tables))
    assert "ReadSchema: struct<payment_id:bigint,total_costs:decimal(15,2),has_complete_data:boolean>" in plan


def test_fact_build_does_not_shuffle_the_fact(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    df = jobs.fact_encounter_build(spark, tables)
    plan = plan_of(df)
    assert plan.count("BroadcastHashJoin") == 5
    assert "Exchange hashpartitioning" not in plan


def test_fact_rows_are_never_md5_hashed(spark, data_dir):
    from wardhouse.plans.fact import fact_table
    from wardhouse.plans.warehouse import derive_dimensions, staged

    stg = staged(jobs.discharges(spark, os.path.join(data_dir, "sf0.001")))
    plan = plan_of(fact_table(stg, derive_dimensions(stg), 500_000))
    assert "md5(" not in plan
    assert plan.count("BroadcastHashJoin") == 5


def test_no_python_or_cartesian_work_in_any_job(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    names = [
        "staging_clean", "staging_business_keys", "staging_load_audit", "check_row_counts",
        "check_null_foreign_keys", "check_duplicate_keys", "check_distinct_encounters", "check_measure_stats",
        "check_top_combinations", "check_constraints", "warehouse_validation", "analysis_reports",
        "regional_cost_quartiles",
    ]
    for name in names:
        plan = plan_of(getattr(jobs, name)(spark, tables))
        for bad in ("EvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_sorting_a_small_result_leaves_earlier_work_in_its_own_tasks(spark):
    def add_task(batches):
        for batch in batches:
            yield batch.assign(task=TaskContext.get().taskAttemptId())

    rows = spark.range(0, 40, 1, 8).mapInPandas(add_task, "id long, task long")
    found = sort_small(rows, "id").collect()
    assert [r.id for r in found] == list(range(40))
    assert len({r.task for r in found}) == 8
