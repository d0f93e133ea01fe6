"""Round-trip tests that check each job's output is read correctly by the downstream job."""

import json

from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st

from dustline.plans import ingest, report, upkeep
from dustline.schema import POINT_SCHEMA
from dustline.sources.store import read_store, unpivot_readings
from tests.awkward_study import EDGE_CASE_IDS
from tests.support import (
    assert_rows_equal,
    parse_ts,
    list_data_files,
    write_files,
    write_parquet,
)

NOON = parse_ts("2024-10-07T12:00")
NOON_TEXT = "2024-10-07T12:00Z"
TRICKY_IDS = [
    "None",
    "\\None",
    "a\nb",
    "a\r",
    'e"a%0Ab"',
    'e"None"',
    '"',
    "a,b",
    "#a",
    "\ufeffa",
    "\x00",
    "+ %",
    "x y",
]


@settings(
    deadline=None,
    max_examples=2,
    phases=[Phase.explicit, Phase.generate],
    database=None,
)
@given(
    ids=st.sets(
        st.text(max_size=6) | st.text('e",\\\r\n%0A', max_size=6),
        min_size=40,
        max_size=80,
    )
)
@example(ids={*EDGE_CASE_IDS, *TRICKY_IDS})
def test_device_ids_round_trip_from_points_through_export_to_report(
    spark, tmp_path_factory, ids
):
    tmp_dir = tmp_path_factory.mktemp("ids")
    points_path = write_parquet(
        tmp_dir / "p.parquet",
        POINT_SCHEMA,
        [{"device": d, "ts": NOON, "rh": 1.0} for d in ids],
    )
    selection = report.Selection("2024-10-07", "2024-10-08")
    summary = report.points_to_report(
        spark, points_path, str(tmp_dir / "store"), str(tmp_dir / "out"), selection
    )
    assert_rows_equal(
        summary.select("device", "readings"),
        [(device, 1) for device in ids - {"", "None"} - {"88439-b7"}],
    )


def test_archive_round_trips_all_columns_with_per_device_headers(spark, tmp_path):
    export_csv = (
        'device,time,pm.2.5,co2,"a,b",note,unused\n'
        '007,2024-11-03T06:10Z,1,400,None," say ""hi"", ",None\n'
        "007,2024-11-03T05:30Z,None,None,None,None,\n"
        'a/b=c:%41+é,2024-10-07T12:00Z,2,None,"e""x""",,None\n'
    )
    store, archive, restored = (
        str(tmp_path / name) for name in ("store", "archive", "restored")
    )
    ingest.ingest_node_exports(
        spark, write_files(tmp_path / "in", {"a.csv": export_csv}), store
    )
    upkeep.export_device_files(spark, store, archive, all_columns=True)
    upkeep.export_device_files(spark, store, archive, ["007"], all_columns=True)
    assert [file.read_text() for file in list_data_files(f"{archive}/device=007")] == [
        "time,pm.2.5,pm.10,tempF,rh,aqi,co2,note\n"
        "2024-11-03 01:30:00-04:00,,,,,,,None\n"
        '2024-11-03 01:10:00-05:00,1.0,,,,,400," say ""hi"", "\n'
    ]
    ingest.migrate_legacy_files(spark, archive, restored)
    assert_rows_equal(
        unpivot_readings(read_store(spark, restored)),
        unpivot_readings(read_store(spark, store)),
    )
    assert read_store(spark, restored, ["a/b=c:%41+é"]).first().extras == {
        "a,b": 'e"x"'
    }
