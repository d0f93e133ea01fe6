import shlex

import pytest

from dustline.cli import main
from dustline.schema import POINT_SCHEMA
from tests.support import (
    parse_ts,
    list_data_files,
    get_generated_data_dir,
    write_parquet,
)


def test_extract_consolidate_and_report_end_to_end(spark, tmp_path, capsys):
    def run_cli(command):
        main(shlex.split(command), spark)
        return capsys.readouterr().out

    points_path = f"{get_generated_data_dir('sf0.001')}/sensor_points.parquet"
    run_cli(
        f"extract {points_path} {tmp_path}/export --lookback 36d --now 2024-11-11T00:00Z"
    )
    assert "node-000000" in run_cli(
        f"consolidate {tmp_path}/store --node {tmp_path}/export"
    )
    assert "list_no" in run_cli(f"devices {tmp_path}/store")
    assert "µg/m³" in run_cli(
        f"report {tmp_path}/store 2024-10-07 2024-11-01 --view text --devices node-000000"
    )
    run_cli(
        f"report {tmp_path}/store 2024-10-07 2024-11-01 --view hourly --metric vBat --save {tmp_path}/hours"
    )
    assert (
        not spark.read.parquet(f"{tmp_path}/hours").filter("indoor_mean > 3").isEmpty()
    )


@pytest.mark.parametrize(
    "commands",
    [
        ["extract-requests {points} {data}/extract_requests.parquet {out}"],
        ["extract-history {points} {out}"],
        ["flatten {data}/query_responses.parquet {out}"],
        ["import-responses {data}/query_responses.parquet {work} {out}"],
        ["audit --room {data}/room_export_files.parquet --quarantine {out}"],
        [
            "rebuild-impact {readings} --outdoor {data}/outdoor_export_files.parquet --save {out}"
        ],
        ["roll-up {readings} {out} 2024-10-01T00:00Z"],
        ["correct {data}/node_export_files.parquet {out}", "compact {out}"],
        [
            "import-devices {data}/legacy_device_files.parquet {work}",
            "export-devices {work} {out}",
        ],
        [
            "import-table {readings} {work}",
            "report {work} 2024-03-01 2024-12-01 --view daily --save {out}",
        ],
        ["watch-points {points} {out} {work} --table daily-report --zone Asia/Tokyo"],
        ["watch-indoor-outdoor {points} {readings} {out} {work}"],
        ["watch-responses {data}/query_responses.parquet {out} {work}"],
        ["watch-rooms {data}/room_export_files.parquet {out} {work}"],
        ["run peak_hour {data} --save {out}"],
    ],
    ids=lambda commands: commands[0].split()[0],
)
def test_commands_write_their_output(spark, tmp_path, commands):
    data_dir = get_generated_data_dir("sf0.001")
    inputs = {
        "points": f"{data_dir}/sensor_points.parquet",
        "readings": f"{data_dir}/stored_readings.parquet",
    }
    for command in commands:
        main(
            command.format(
                data=data_dir, out=tmp_path / "out", work=tmp_path / "work", **inputs
            ).split(),
            spark,
        )
    assert list_data_files(tmp_path / "out")


@pytest.mark.parametrize(
    ("options", "times"),
    [
        ("--lookback 30m --now 2024-10-07T12:00Z", ["2024-10-07T11:45"]),
        (
            "--lookback 2w --now 2024-10-07T12:00Z",
            ["2024-09-30T00:00", "2024-10-07T11:45"],
        ),
        ("""--all-time --where "ts < '2024-01-01'" """, ["2023-05-01T00:00"]),
    ],
)
def test_extract_filters_by_lookback_or_where_clause(spark, tmp_path, options, times):
    timestamps = ("2023-05-01T00:00", "2024-09-30T00:00", "2024-10-07T11:45")
    points_path = write_parquet(
        tmp_path / "points.parquet",
        POINT_SCHEMA,
        [{"ts": parse_ts(t), "rh": 1.0} for t in timestamps],
    )
    main(["extract", points_path, str(tmp_path / "out"), *shlex.split(options)], spark)
    (export_file,) = list_data_files(tmp_path / "out")
    assert [
        line.split(",")[1][:16] for line in export_file.read_text().splitlines()[1:]
    ] == times


def test_extract_supports_aliased_aggregates_and_fill(spark, tmp_path):
    options = "--range 2024-10-07T00:00Z 2024-10-08T00:00Z --select rh peak=max(pm_2_5) --tags --every 6h --fill 0"
    main(
        [
            "extract",
            f"{get_generated_data_dir('sf0.001')}/sensor_points.parquet",
            str(tmp_path),
            *options.split(),
        ],
        spark,
    )
    (export_file,) = list_data_files(tmp_path)
    lines = export_file.read_text().splitlines()
    assert lines[0] == "time,rh,peak" and len(lines) == 5


@pytest.mark.parametrize(
    "command",
    [
        "report store 2024-02-30 2024-03-01",
        "extract points out --lookback 2y",
        "run nothing data",
        "consolidate s",
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split(), spark)
    assert "dustline: error:" in capsys.readouterr().err
