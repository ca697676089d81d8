"""Generate a small edge-case dataset. All records, including the corrupt ones, are synthetic.

The data is skewed: one record accounts for a third of the flights, one day for a third of the rest, and one
file for most of the export lines. Counts and timestamps have ties, and every nullable column has nulls.
"""

import math
import random
from datetime import datetime, timedelta

from tests.support import append_part_file, date_string, make_export_lines, make_flight

CARRIERS = [
    "Q1",
    "Q1",
    "Q1",
    "Z4",
    "Z4",
    "OTHER",
    "",
    None,
    "q1",
    " Q1",
    "Q1\u00a0",
    "\tZ4",
    "Ｑ１",
    "é",
    "É",
]
AIRPORTS = (
    ["QKA"] * 20
    + [f"Q{n:02}" for n in range(36)]
    + [None, "OTHER", "qka", 'QKA, "gate"', "\U0001f6eb", "￠"]
)
BAD_DATES = [
    None,
    "",
    "2018-02-30",
    "2018-10",
    "10/05/2018",
    " 2018-10-05",
    "2018-10-05\n",
    "2018-1-5",
    "２０１８-10-05",
]
CLOCK_TIMES = [0, 59, 630, 630, 1435, 1435, 2359, 2400, 2575, -1, -130, None]
DELAYS = [
    -20.0,
    -0.0,
    0.0,
    3.0,
    3.0,
    7.5,
    14.999,
    15.0,
    60.0,
    60.001,
    400.0,
    None,
    math.nan,
]
DISTANCES = [
    100.0,
    250.5,
    600.0,
    600.0,
    601.0,
    730.25,
    1.0,
    0.0,
    -1.0,
    19999.0,
    None,
    math.nan,
]
DURATIONS = [45.0, 90.0, 90.0, 120.0, 121.0, 0.999, -99.0, None, math.nan]
MODELS = [
    "forest",
    "Forest",
    "baseline_draw",
    "baseline_majority",
    "Baseline/odd name=1",
]

HEADER = "FL_DATE,OP_CARRIER,OP_CARRIER_FL_NUM,ORIGIN,DEST,CRS_DEP_TIME,CRS_ARR_TIME,ARR_DELAY,CRS_ELAPSED_TIME,DISTANCE,"
TEXT_FIELDS = [
    "QKA",
    "QKA",
    '"QKA"',
    '"a,""b"""',
    " q ",
    "NA",
    '"NULL"',
    "null",
    '""',
    "",
    "\\",
    "#é",
    "a\rb",
]
NUMBER_FIELDS = [
    "5",
    "5",
    "-5",
    "70",
    ".5",
    "12.",
    '"30"',
    "1e3",
    " 5",
    "5d",
    "NaN",
    "",
    "9" * 12,
    "9" * 400,
    "٣",
]
MALFORMED_LINES = [
    "",
    " ",
    ",",
    '"open',
    'a"b,c',
    '"a"b,c',
    '"a" ,c',
    "," * 11,
    "x," * 3000,
    HEADER,
    "2018-10-01",
]


def _random_flight(rng, days):
    return make_flight(
        fl_date=(
            rng.choice(BAD_DATES)
            if rng.random() < 0.05
            else date_string(rng.choice(days))
        ),
        op_carrier=rng.choice(CARRIERS),
        op_carrier_fl_num=rng.choice([1, 1, 1, 2**53, 2**53 + 1, None]),
        origin=rng.choice(AIRPORTS),
        dest=rng.choice(AIRPORTS),
        crs_dep_time=rng.choice(CLOCK_TIMES),
        crs_arr_time=rng.choice(CLOCK_TIMES),
        arr_delay=rng.choice(DELAYS),
        crs_elapsed_time=rng.choice(DURATIONS),
        distance=rng.choice(DISTANCES),
        dep_delay=rng.choice([*DELAYS, math.inf]),
        cancelled=0.1,
    )


def _random_timestamp(rng):
    """Return one of a few distinct timestamps, one of which falls in a DST gap in the session time zone."""
    return datetime(2019, 3, 10, 2, 30) + timedelta(
        hours=rng.choice([-3, 0, 0, 21, 1000])
    )


def _generate_flights(rng):
    days = [*range(0, 360, 7), *[350] * 26]
    randomized = [_random_flight(rng, days) for _ in range(1500)]
    recurring = [
        make_flight(fl_date=date_string(day), arr_delay=rng.choice(DELAYS))
        for day in days
    ]
    year_typos = [make_flight(fl_date="0218-10-05"), make_flight(fl_date="9018-10-05")]
    records = (
        randomized
        + recurring
        + year_typos
        + rng.choices(randomized, k=60)
        + [make_flight(fl_date=date_string(343))] * 800
    )
    return [
        record | {"row_id": row_id}
        for record, row_id in zip(records, rng.sample(range(-50, 5000), len(records)))
    ]


def _generate_stream_records(rng, id_column, time_column):
    records = [
        _random_flight(rng, [343, 350, 370])
        | {id_column: n, time_column: _random_timestamp(rng)}
        for n in range(500)
    ]
    records += [
        make_flight(origin="NEW", op_carrier="N1")
        | {id_column: -n, time_column: _random_timestamp(rng)}
        for n in (1, 2, 3)
    ]
    records[0] |= make_flight(fl_date="0219-01-05")
    return records + rng.choices(records, k=40) + records[-1:] * 200


def _generate_predictions(rng, flights, models):
    row_ids = [record["row_id"] for record in flights] + [9999]
    predictions = [
        {
            "row_id": rng.choice(row_ids),
            "model": rng.choice(models),
            "predicted_class": rng.choice([0, 0, 0, 1, 2, -1, 3, None]),
            "scored_at": _random_timestamp(rng),
        }
        for _ in range(12_000)
    ]
    constant_predictions = [
        row | {"model": "timid", "predicted_class": 0} for row in predictions[:900]
    ]
    null_predictions = [
        row | {"model": "broken", "predicted_class": None} for row in predictions[:5]
    ]
    return predictions + predictions[:100] + constant_predictions + null_predictions


def _generate_export_lines(rng):
    def random_lines(count):
        field_choices = [
            TEXT_FIELDS,
            NUMBER_FIELDS,
            TEXT_FIELDS,
            TEXT_FIELDS,
            *[NUMBER_FIELDS] * 5,
        ]
        dates = [
            "2018-09-30",
            "2018-10-01",
            '"2018-11-15"',
            "2018-11-16",
            "2018-12-31",
            "2019-01-01",
            "2018-11-31",
        ]
        return [
            ",".join(map(rng.choice, [dates, *field_choices])) for _ in range(count)
        ]

    duplicate_lines = random_lines(20)
    return [
        *make_export_lines(
            1,
            HEADER,
            *random_lines(300),
            *MALFORMED_LINES,
            *duplicate_lines,
            *duplicate_lines,
        ),
        *make_export_lines(
            2, ",".join(f'"{name}"' for name in HEADER.split(",")), *duplicate_lines
        ),
        *make_export_lines(
            3, HEADER.replace("ARR_DELAY", "DEP_DELAY"), *random_lines(10)
        ),
        *make_export_lines(4, HEADER.replace("DEST", "ORIGIN"), *random_lines(10)),
        *make_export_lines(5, HEADER.lower(), *random_lines(3)),
        *make_export_lines(6, f'"{HEADER}', *random_lines(3)),
        *make_export_lines(7, "", *random_lines(3)),
        *make_export_lines(8, HEADER, *random_lines(3))[1:],
        *make_export_lines(9, HEADER),
        *make_export_lines(10, "DISTANCE,FL_DATE", "7,2018-10-02", "7"),
    ]


def write_edge_case_tables(data_dir):
    """Write each table as three part files, with the rows in random order."""
    rng = random.Random(7)
    flights = _generate_flights(rng)
    tables = {
        "flights": flights,
        "export_lines": _generate_export_lines(rng),
        "flight_feed": _generate_stream_records(rng, "message_id", "sent_at"),
        "upcoming_flights": _generate_stream_records(rng, "listing_id", "published_at"),
        "predictions": _generate_predictions(rng, flights, MODELS),
        "predictions_rerun": _generate_predictions(
            rng, flights, [*MODELS[1:], "newcomer"]
        ),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            append_part_file(data_dir, name, rows[part::3])
    return str(data_dir)
