"""Generate a test dataset with edge cases that are rare in normal data.

All rows here, including the deliberately malformed lines, are synthetic.
"""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from airtally.items import ITEMS, column, columns
from airtally.sources.tables import SCHEMAS
from tests.building import (
    SCALE,
    make_timestamp,
    make_wind_record,
    make_measurement,
    make_revision,
)

NAN = float("nan")

# Shortly before the epoch, both DST transitions, the end of a 30-day block and New Year.
START_TIMES = [
    "1969-12-31 15:00",
    "2017-03-11 18:00",
    "2017-11-04 17:00",
    "2018-01-18 14:00",
]
START_TIMES += ["2018-12-31 10:00"]

STATION_POSITIONS = {
    1: (10.5, 10.5),  # inside a district
    2: (10.5, 11.0),  # on the boundary between two districts
    3: (11.0, 12.0),  # on a polygon vertex
    4: (10.9, 11.5),  # in the notch of a concave district
    5: (89.97, 20.0),  # near the North Pole
    6: (-16.0, 179.99),  # on either side of the antimeridian
    7: (-16.0, -179.98),
    8: (NAN, 10.0),
    9: (None, -1.0),
    **dict.fromkeys(
        range(10, 16), (48.0, 8.0)
    ),  # more co-located stations than the neighbour limit
}


def _random_reading(rng, item):
    good, normal, bad, very_bad = SCALE[item].bounds
    edge_values = [
        None,
        -1.0,
        NAN,
        0.0,
        -0.0,
        -good,
        good,
        normal,
        bad,
        very_bad,
        3 * very_bad,
    ]
    return (
        rng.choice(edge_values)
        if rng.random() < 0.3
        else round(rng.random() * 2 * bad, 3)
    )


def _generate_series(rng, station, start):
    """Yield records at irregular intervals, with readings that often repeat the previous value."""
    step_seconds = [
        0,
        0.25,
        600,
        1800,
        3600.000001,
        7200,
        10800,
        14400,
        18000,
        *[3600] * 40,
    ]
    time, readings = make_timestamp(start), {}
    for _ in range(40):
        for item in ITEMS:
            if column(item) not in readings or rng.random() < 0.3:
                readings[column(item)] = _random_reading(rng, item)
        delay = timedelta(hours=rng.choice([0, 0, 0, 6, 6.001, 72, 72.001, -20_000]))
        latitude, longitude = STATION_POSITIONS.get(station) or rng.choice(
            [(1.0, 1.0)] * 3 + [(1.0, 0.5)]
        )
        yield make_measurement(
            station,
            time,
            received_at=time + delay,
            address=rng.choice(["a, b", "a, b", "Z", "é", "😀", "￮", "", None]),
            latitude=latitude,
            longitude=longitude,
            **readings,
        )
        time += timedelta(seconds=rng.choice(step_seconds))


def _generate_measurements(rng):
    for station in [*STATION_POSITIONS, 20, 21, None, -1]:
        for start in START_TIMES:
            yield from _generate_series(rng, station, start)
    constant_readings = dict.fromkeys(columns(), 0.1)
    for hour in range(380, 480):
        yield make_measurement(
            30, hour, latitude=2.0, longitude=2.0, **constant_readings
        )
    yield from [
        make_measurement(31, 400, latitude=3.0, longitude=3.0, **constant_readings)
    ] * 500
    yield make_measurement(32, None, pm10=20.0)
    yield make_measurement(2**40, 0)


def _generate_wind(rng):
    for start in START_TIMES:
        for _ in range(50):
            time = make_timestamp(start) + timedelta(
                hours=rng.randrange(60), minutes=rng.choice([0, 10])
            )
            speed = rng.choice([None, -1, 0, 7, 20, 35])
            yield make_wind_record(
                time, speed, rng.choice([None, -1, 0, 22, 23, 337, 338, 360, 999])
            )
    yield make_wind_record(None, 5)


def _generate_revisions():
    yield make_revision(-1, 9, "upsert", 31, 400, pm10=1.0)
    yield make_revision(-2, 9, "delete", 31, 400)
    yield from [make_revision(-3, 5, "delete", 30, 381)] * 2
    yield make_revision(
        -4, 5, "upsert", 99, "2030-01-01", address="new, never delivered"
    )
    yield make_revision(-5, 5, None, 30, 382)
    yield make_revision(-6, 5, "delete", -1, START_TIMES[1])
    yield make_revision(-7, 5, "delete", 32, None)


def _generate_districts():
    square = [(10, 10), (11, 10), (11, 11), (10, 11), (10, 10)]
    concave = [(11, 10), (12, 10), (12, 11), (11.5, 10.5), (11, 11), (11, 10)]
    for district_id, ring in ((-1, square), (-2, concave)):
        boundary = [{"longitude": x, "latitude": y} for x, y in ring]
        yield {"district_id": district_id, "district_name": None, "boundary": boundary}


def _files(lines_by_file):
    for file_name, lines in lines_by_file.items():
        for line_no, text in enumerate(lines, start=1):
            yield {"file_name": file_name, "line_no": line_no, "line_text": text}


def _generate_measurement_lines():
    def make_line(
        time="2017-03-12 02:30", station="7", address="x", value="1", suffix=""
    ):
        return f"{time},{station},{address},-1,-1.0,0,0,0,0,{value},1{suffix}"

    times = [
        "2017-03-12 02:30:59",
        "2017-02-29 00:00",
        "2017-01-01 24:00",
        "2017-01-01T00:00",
        "",
    ]
    times += [
        "2017-01-01 00:00:60",
        "2017-1-1 00:00",
        " 2017-01-01 00:00",
        '"2016-02-29 01:00"',
    ]
    stations = [
        "+7",
        "-1",
        "007",
        "7.0",
        "",
        " 7",
        '"7"',
        str(2**63 - 1),
        str(2**63),
        "٧",
    ]
    addresses = ["", '""', '""""', '"a,""b"",c"', " a ", 'a"b', '"open', "a\\", '"a\\"']
    addresses += ["#", "null", "a\tb", "a\u2028b\x85", "a\x00b", '"a\x00""b"']
    addresses += ['"' + '""x' * 9000 + '"']
    values = [
        "NaN",
        "nan",
        "-NaN",
        "1e2",
        "-1E+0",
        "1d",
        "Infinity",
        ".5",
        "5.",
        "0x10",
        "1 ",
        "",
    ]
    return _files(
        {
            "odd name +%=[é]*.csv": [
                make_line(address="a first line that looks like data"),
                *(make_line(time=text) for text in times),
                *(make_line(station=text) for text in stations),
                *(make_line(address=text) for text in addresses),
                *(make_line(value=text) for text in values),
                *(
                    make_line(suffix=text)
                    for text in (",", ",x,y", ',"open', " ", "," * 30_000)
                ),
                make_line()[:-1] + '"12',
                *(
                    "",
                    " ",
                    "," * 9,
                    "," * 10,
                    make_line()[:-1],
                    make_line()[:-2],
                    make_line()[:-1] + ",x",
                ),
            ],
            "_007": ["", make_line()],
            "only_header.csv": ["date,station"],
        }
    )


def _generate_wind_lines():
    lines = [
        f"x,2017-03-12 02:30,H,1,{speed},1,1" for speed in (5, 2**31 - 1, 2**31, "1.0")
    ]
    return _files(
        {"gusts.csv": ["header", *lines, '"a,b",2017-03-12 02:30:00,"H",-1,+3,999,0']}
    )


def _generate_threshold_lines():
    lines = [
        "1,PM2x5,,1,2,3,4",
        "1,a PM2.5 b,u,1,2,3,NaN",
        "2,CO,u,NaN,2,3,4",
        "3,,u,1,2,3,4",
    ]
    return _files({"odd.csv": ["header", *lines], "empty.csv": ["header"]})


def write(source_dir, output_dir):
    """Copy the tables in ``source_dir`` to ``output_dir``, appending the edge-case rows."""
    rng = random.Random(1)
    edge_case_rows = {
        "measurements": _generate_measurements(rng),
        "wind": _generate_wind(rng),
        "measurement_revisions": _generate_revisions(),
        "districts": _generate_districts(),
        "measurement_lines": _generate_measurement_lines(),
        "wind_lines": _generate_wind_lines(),
        "threshold_lines": _generate_threshold_lines(),
    }
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            list(edge_case_rows.get(name, [])), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), f"{output_dir}/{name}.parquet"
        )
