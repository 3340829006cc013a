"""Tests for physical plan properties that affect cluster performance, shared storage configuration, and the CLI."""

import re
from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from sensorloom import __main__ as command_line
from sensorloom import storage
from sensorloom.plans import dashboards, fleet, ingest, shifts, signals, steps
from sensorloom.session import setting
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (shifts.shift_report, 0),
        (ingest.decode_readings, 0),
        (steps.encode_readings, 0),
        (fleet.last_valid_sample, 1),
        (dashboards.chart_downsample, 1),
        (fleet.stuck_sensors, 1),
        (signals.alarm_context, 1),
        (signals.smooth_readings, 1),
        (signals.seasonal_outliers, 1),
    ],
)
def test_jobs_run_in_jvm_with_expected_shuffle_count(spark, data_dir, job, shuffles):
    operators = extract_plan_operators(get_physical_plan(job(spark, data_dir)))
    assert operators.count("Exchange") == shuffles
    assert not [
        name
        for name in operators
        if re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", name)
    ]


@pytest.mark.parametrize("job", [signals.alarm_context, signals.smooth_readings])
def test_hot_key_plan_scans_and_shuffles_readings_once_after_sampling(
    spark, data_dir, at_scale, job
):
    result = job(spark, data_dir)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert (
        plan.count("- Exchange hashpartitioning(_slice_hash")
        == plan.count("ReusedExchange")
        == 1
    )
    # The only other exchange shuffles one summary row per hot-key slice.
    assert plan.count("- Exchange ") == 2


def test_config_is_restored_when_last_overlapping_context_exits(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    first_override = setting(spark, config_key, "4k")
    second_override = setting(spark, config_key, "4k")
    with ExitStack() as stack:
        with first_override:
            stack.enter_context(second_override)
        assert spark.conf.get(config_key, None) is not None
    assert spark.conf.get(config_key, None) is None


def test_payload_is_parsed_once(spark, data_dir):
    filtered = ingest.decode_readings(spark, data_dir).where(
        "measure > 1 AND location > ''"
    )
    assert get_physical_plan(filtered).count('{"body":') == 1


def test_predicate_pushdown_and_column_pruning(spark, data_dir):
    assert "StringStartsWith(file_path,light/2025-07-24--18/)" in get_physical_plan(
        shifts.shift_report(spark, data_dir)
    )
    plan = get_physical_plan(dashboards.loudest_locations(spark, data_dir))
    assert "EqualTo(topic,sound)" in plan
    assert (
        "ReadSchema: struct<topic:string,location:string,reading_time:timestamp_ntz,measure:double>"
        in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        dashboards.sample_readings_per_sensor,
        dashboards.search_readings,
        dashboards.loudest_locations,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(job(spark, data_dir))
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_stub_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert storage.new_scratch_path(
        make_stub_session({"spark.checkpoint.dir": "hdfs:///work/"}), "x"
    ).startswith("hdfs:///work/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(make_stub_session({}), "x")


def test_cli_runs_job_with_options(spark, data_dir, folder, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "build_session", lambda cores: spark)
    command_line.main(
        [
            "shift_report",
            data_dir,
            "--sensor",
            "gas",
            "--shift",
            "tarde",
            "--output",
            f"{folder}/out",
        ]
    )
    expected = collect_rows(shifts.shift_report(spark, data_dir, "gas", shift="tarde"))
    assert_same_rows(spark.read.parquet(f"{folder}/out"), expected)
    with pytest.raises(SystemExit):
        command_line.main(["query_shift", data_dir, "--shift", "dawn"])
    assert capsys.readouterr().err.startswith("bad_shift")
