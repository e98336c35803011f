"""Statements rebuilt from Spark's own event log carry their run tags and times."""

from pyspark.sql import functions as F

from cabspark.operators.runlog import PARSED_COLUMNS, run_durations
from cabspark.plans.tables import tagged
from cabspark.plans.run_reports import event_log_query_log
from cabspark.sources.logs import query_log_from_event_log


def test_tagged_jobs_become_statements(spark, event_log_dir, scratch):
    app = spark.sparkContext.applicationId
    with tagged(spark, "event-test", "external_stage", 1704067200.5):
        spark.range(1000).withColumn("k", F.col("id") % 7).groupBy("k").count().write.parquet(scratch + "/a")
    with tagged(spark, "event-test", "internal_stage", 1704067200.5):
        spark.range(10).write.parquet(scratch + "/b")
    log = query_log_from_event_log(spark, event_log_dir, application=app)
    mine = log.where(F.col("query_tag").contains('"project": "event-test"')).collect()
    assert len(mine) >= 2
    assert all(r.execution_status == "SUCCESS" and r.end_time >= r.start_time for r in mine)
    durations = {r.query_type: r for r in run_durations(log, "event-test").collect()}
    assert set(durations) == {"external_stage", "internal_stage"}
    assert durations["external_stage"].n_queries >= 1


def test_service_and_engine_statements_share_one_log(spark, event_log_dir, odd):
    with tagged(spark, "event-merge-test", "external_stage", 1704067200.5):
        spark.range(100).write.mode("overwrite").format("noop").save()
    log = event_log_query_log(spark, odd, event_log_dir)
    assert log.columns == ["source", *PARSED_COLUMNS]
    service = log.where(F.col("source") == "service")
    history = spark.read.parquet(f"{odd}/query_history.parquet")
    assert service.count() == history.select("query_id").distinct().count()
    assert service.select("query_id").distinct().count() == service.count()
    engine = log.where(F.col("source") == "engine")
    assert engine.where(F.col("query_tag").contains('"project": "event-merge-test"')).count() >= 1
    timed = {r.query_type for r in run_durations(log, "event-merge-test").collect()}
    assert timed == {"external_stage"}



def test_plain_and_zstd_logs_rebuild_the_same_statements(spark, scratch):
    import json
    import os

    import zstandard

    # Made-up event lines in Spark's event-log format, for this test only.
    events = [
        {"Event": "SparkListenerApplicationStart", "App Name": "x"},
        {"Event": "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart", "executionId": 0,
         "rootExecutionId": 0, "description": '{"project": "p", "type": "loading", "dag_timestamp": 1.5}',
         "details": "save", "physicalPlanDescription": "plan", "time": 1000},
        {"Event": "SparkListenerTaskEnd", "Stage ID": 1},
        {"Event": "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart", "executionId": 1,
         "rootExecutionId": 0, "description": "nested", "time": 1100},
        {"Event": "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd", "executionId": 0, "time": 4000},
        {"Event": "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart", "executionId": 2,
         "rootExecutionId": 2, "description": "failing", "time": 5000},
        {"Event": "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd", "executionId": 2, "time": 5500,
         "errorMessage": "boom"},
    ]
    text = "\n".join(json.dumps(e) for e in events) + "\n"
    plain, packed = os.path.join(scratch, "plain"), os.path.join(scratch, "packed")
    os.makedirs(plain)
    os.makedirs(os.path.join(packed, "eventlog_v2_app-1"))
    with open(os.path.join(plain, "app-1"), "w") as f:
        f.write(text)
    with open(os.path.join(packed, "eventlog_v2_app-1", "events_1_app-1.zstd"), "wb") as f:
        f.write(zstandard.ZstdCompressor().compress(text.encode()))
    results = []
    for folder in (plain, packed):
        rows = query_log_from_event_log(spark, folder).orderBy("query_id").collect()
        results.append([(r.query_id, r.execution_status, r.total_elapsed_time, r.query_text) for r in rows])
    assert results[0] == results[1] == [("app-1:0", "SUCCESS", 3000, "plan"), ("app-1:2", "FAIL", 500, None)]


def test_an_empty_event_log_folder_leaves_the_service_log(spark, odd, scratch):
    log = event_log_query_log(spark, odd, event_log_dir=scratch)
    history = spark.read.parquet(f"{odd}/query_history.parquet")
    assert log.count() == history.select("query_id").distinct().count()
    assert {r.source for r in log.select("source").distinct().collect()} == {"service"}


def test_usage_follows_tasks_to_their_statement(spark):
    import json

    from cabspark.operators.runlog import run_cluster_usage
    from cabspark.sources.logs import statement_usage, statements_of

    # Made-up event lines, for this test only: execution 1 is nested in 0, jobs 0 and 1 share stage 7.
    start = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
    tag = '{"project": "p", "type": "loading", "dag_timestamp": 60}'
    metrics = {"Executor Run Time": 5, "Input Metrics": {"Bytes Read": 11}, "Shuffle Write Metrics": {"Shuffle Bytes Written": 3}}
    events = [
        {"Event": start, "executionId": 0, "description": tag, "time": 0},
        {"Event": start, "executionId": 1, "rootExecutionId": 0, "description": tag, "time": 0},
        {"Event": start, "executionId": 2, "rootExecutionId": 2, "description": tag, "time": 0},
        {"Event": "SparkListenerJobStart", "Job ID": 0, "Stage IDs": [7], "Properties": {"spark.sql.execution.id": "1"}},
        {"Event": "SparkListenerJobStart", "Job ID": 1, "Stage IDs": [7, 8], "Properties": {}},
        {"Event": "SparkListenerTaskEnd", "Stage ID": 7, "Task Metrics": metrics},
        {"Event": "SparkListenerTaskEnd", "Stage ID": 7},
        {"Event": "SparkListenerTaskEnd", "Stage ID": 8, "Task Metrics": metrics},
    ]
    lines = [("a", json.dumps(e)) for e in events] + [("a", json.dumps(events[0])[:60])]
    lines = spark.createDataFrame(lines, "app string, line string")
    usage = run_cluster_usage(statements_of(lines), statement_usage(lines), "p").collect()
    assert [tuple(r)[1:] for r in usage] == [("loading", 2, 2, 5, 11, 0, 3)]
