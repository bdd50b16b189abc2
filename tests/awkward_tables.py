"""Small input tables with a high rate of edge cases and invalid values.

All data, including the malformed log lines, is synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta

from gridseer.schema import ROW_KEYS, WEEKDAYS
from tests.support import make_observation, write_tables

REGIONS = {
    1: "Busy: Town",
    2: "ÖSTRA [north] {2}*",
    3: "Two Days",
    4: "Nowhere",
    5: 'Flat, "quiet" ',
    6: "Few Rows",
    7: "누리벌 100%+",
}
UNLISTED_REGION = 9

_EDGE_CASE_VALUES = {
    "stdr_de": [
        None,
        "",
        "2024-03-05",
        " 20240305",
        "20240305\n",
        "20240230",
        "00000000",
        "99991231",
        "２０２４０３０５",
    ],
    "stdr_tm": [None, -1, 24, 99],
    "mtr_no": [None, -1],
    "admd_cd": [None, -1],
    "day_nm": [None, "-1", "MON", "Mon ", "월", ""],
    "hd_val": [None, math.nan, math.inf],
    "atp_val": [None, math.nan, -math.inf, -99.0],
    "dcr_estn_scr": [None, math.nan, math.inf, -1.0],
    "falpha_co": [None, -1],
}

_EDGE_CASE_NAMES = [
    "Aby",
    "aby",
    "Aby ",
    " Aby",
    'A "b", c',
    "ÖDMERE",
    "누리벌",
    "",
    "back\\slash",
    "#1",
    "two\nlines",
    "cr\r",
]

_LOG_HEADER = "learning_date,thing_nm,model,data_set,foldNumber,r2_score"

_LOG_FIELDS = [
    ["20230605", "a", "", '""', '"x,y"', 'x"y'],
    [
        "Aby",
        "aby ",
        '"A ""b"", c"',
        "누리벌",
        '""""',
        "a\rb",
        "$1\\",
        "",
        '""',
        '"open',
        'in"side',
        '"a"b',
    ],
    ["linear", "forest", '"ridge"', "", '"a""'],
    ["test set", "train set", '"test set"', "Test set", "test set "],
    ["0", "2.0", '"4"', '"3.0"', "10", "2.00", "", "٣"],
    [
        "0.5",
        "-12.25",
        "1",
        "",
        '""',
        '"0.125"',
        "n/a",
        ".5",
        "1.",
        "1e-3",
        "+1",
        "0.5\r",
    ],
]


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    observations = _make_observations(rng)
    return write_tables(
        folder,
        grid_observations=observations,
        observation_updates=_make_updates(rng, observations),
        run_regions=[
            {"thing_cd": code, "thing_nm": name} for code, name in REGIONS.items()
        ],
        grid_cells=[
            {
                "mtr_no": cell,
                "thing_cd": rng.choice([1, 1, 2, 3, 5, 9]),
                "admd_cd": rng.choice([cell // 5, None]),
            }
            for cell in range(-1, 44)
        ],
        scoring_requests=_make_requests(rng),
        past_predictions=_make_predictions(rng),
        fit_scores=_make_fit_scores(rng),
        log_files=_make_log_files(rng),
    )


def _make_clean_observation(rng, region, cell, day):
    slot = rng.randrange(4)
    return make_observation(
        thing_cd=region,
        stdr_de=day.strftime("%Y%m%d"),
        stdr_tm=slot,
        mtr_no=cell,
        admd_cd=cell // 5 + (cell % 7 == 0 and day.month > 3),
        day_nm=WEEKDAYS[day.weekday()],
        hd_val=None if cell == 3 else float(rng.randrange(4)),
        atp_val=None if cell == 4 else rng.choice([0.0, -0.0, 1.5, 3.0]),
        dcr_estn_scr={2: None, 3: -1.0}.get(
            cell // 5, round(cell + 3 * slot + rng.gauss(20, 2), 2)
        ),
        falpha_co={3: 0, 4: None, 5: -1}.get(
            cell // 5, rng.randrange(2 + cell % 5 + 9 * slot)
        ),
        loaded_at=datetime(day.year, day.month, day.day)
        + timedelta(hours=rng.choice([5, 5, 5.5, 24, 47, 48, 960])),
    )


def _make_dirty_observation(rng):
    """Generate a row with random edge cases. Cell 0 gets a third of rows; cells 30+ start too late to have history."""
    region = rng.choice([1, 1, 1, 1, 2, 2, UNLISTED_REGION])
    cell = 0 if rng.random() < 1 / 3 else rng.randrange(40)
    start_offset = 240 if cell >= 30 or cell == 8 else {1: -70, 2: 60}.get(region, 0)
    row = _make_clean_observation(
        rng,
        region,
        cell,
        date(2024, 1, 1) + timedelta(rng.randrange(start_offset, 375)),
    )
    return row | {
        column: rng.choice(values)
        for column, values in _EDGE_CASE_VALUES.items()
        if rng.random() < 0.05
    }


def _make_observations(rng):
    rows = [_make_dirty_observation(rng) for _ in range(2500)]
    rows += rng.sample(rows, 80)
    rows += [
        row | {"dcr_estn_scr": rng.random(), "falpha_co": None}
        for row in rng.sample(rows, 80)
    ]
    for column, sentinel in {
        "stdr_tm": -1,
        "mtr_no": -1,
        "admd_cd": -1,
        "day_nm": "-1",
    }.items():
        rows += [
            row | {column: value}
            for row in rng.sample(rows, 25)
            for value in (None, sentinel)
        ]
    duplicate_row = _make_clean_observation(rng, 1, 1, date(2024, 11, 5))
    rows += [duplicate_row | {"falpha_co": n % 3} for n in range(21)]

    rows += [
        _make_clean_observation(rng, 3, 1, date(2024, 12, day)) for day in (30, 31, 31)
    ]
    constant_labels = {"dcr_estn_scr": 37.25, "falpha_co": 2}
    rows += [
        _make_clean_observation(rng, 5, 1, date(2024, 1, 1) + timedelta(9 * n))
        | constant_labels
        for n in range(40)
    ]
    rows += [
        _make_clean_observation(rng, 6, 1, date(2024, month, 1))
        for month in (1, 2, 10, 11, 12)
    ]
    rows += [
        _make_clean_observation(rng, 7, 1 + n % 2, date(2024, 1, 1) + timedelta(6 * n))
        for n in range(60)
    ]
    rng.shuffle(rows)
    return rows


def _make_updates(rng, observations):
    rows = [_make_dirty_observation(rng) for _ in range(200)] + rng.sample(
        observations, 40
    )
    for row in rng.sample(observations, 300):
        column = rng.choice(
            ["admd_cd", "day_nm", "hd_val", "atp_val", "dcr_estn_scr", "falpha_co"]
        )
        loaded_at = row["loaded_at"] + timedelta(days=rng.choice([-1, 0, 0, 1]))
        rows.append(
            row
            | {
                column: rng.choice([None, _make_dirty_observation(rng)[column]]),
                "loaded_at": loaded_at,
            }
        )
    return rows + rng.sample(rows, 30)


def _make_requests(rng):
    rows = []
    for request_id in range(400):
        request = _make_dirty_observation(rng) | {
            "thing_cd": rng.choice([1, 1, 2, *REGIONS, UNLISTED_REGION])
        }
        request["mtr_no"] = 77 if rng.random() < 0.1 else request["mtr_no"]
        requested_at = datetime(2025, 1, 1) + timedelta(minutes=rng.randrange(9000))
        rows.append(
            {column: request[column] for column in ROW_KEYS}
            | {"request_id": request_id, "requested_at": requested_at}
        )
    return rows + rng.sample(rows, 40) + [rows[0]] * 200


def _make_predictions(rng):
    rows = []
    for _ in range(3000):
        region = rng.choice([1, 1, 1, 5])
        model = rng.choice(["linear", "forest", "Linear"])
        label = 0.1 if region == 5 else float(rng.randrange(-1, 9))
        error = 0 if region == 5 and model == "linear" else rng.randrange(-4, 5) / 2
        rows.append(
            {
                "thing_cd": 6 if rng.random() < 0.01 else region,
                "learning_date": rng.choice(["20230601", ""]),
                "target_nm": rng.choice(["beta", "alpha"]),
                "model": model,
                "fold_number": rng.randrange(3),
                "data_set": rng.choice(
                    ["train set", "test set", "test set", "Test set"]
                ),
                "mtr_no": rng.choice([None, *range(9)]),
                "admd_cd": rng.choice([None, 1, 1, 2]),
                "label": rng.choice([None, math.nan, *[label] * 12]),
                "prediction": rng.choice(
                    [None, math.nan, -math.inf, *[label + error] * 12]
                ),
            }
        )
    return rows


def _make_fit_scores(rng):
    scores = [
        None,
        math.nan,
        -math.inf,
        0.5,
        0.5,
        0.5 + 1e-11,
        0.5625,
        0.0005,
        -0.0001,
        -12345678.9,
        1.0,
    ]
    rows = [
        {
            "thing_nm": rng.choice(_EDGE_CASE_NAMES),
            "learning_date": rng.choice(["20240101", "20240201", "2024/03 01+%"]),
            "target_nm": rng.choice(["beta", "alpha"]),
            "model": rng.choice(
                ["linear", "forest", "gbt_depth", "gbt_leaf", "ridge", "Spline"]
            ),
            "fold_number": rng.choice([0, 1, 2, 10]),
            "train_score": rng.choice(scores),
            "test_score": rng.choice(scores),
        }
        for _ in range(300)
    ]
    return rows + [rows[0]] * 30


def _make_log_files(rng):
    def make_line():
        fields = [
            rng.choice(values if rng.random() < 0.3 else values[:3])
            for values in _LOG_FIELDS
        ]
        return rng.choice(
            ["", "\r", _LOG_HEADER, ",".join([*fields, "x"]), *[",".join(fields)] * 20]
        )

    def make_file_text():
        line_ending = rng.choice(["\n", "\r\n"])
        first_line = rng.choice([_LOG_HEADER, f"﻿{_LOG_HEADER}", make_line()])
        return line_ending.join(
            [first_line, *(make_line() for _ in range(80))]
        ) + rng.choice(["", "\r", line_ending])

    file_names = [
        f"{target}_log_2023{month:02}01.csv"
        for target in ("alpha", "beta")
        for month in (1, 2, 4)
    ]
    file_names += [
        "beta_log_20230101.csv.bak",
        "beta_log_2023011.csv",
        "old_beta_log_20230101.csv",
        f"{file_names[0]}\n",
    ]
    rows = [
        {"file_path": f"site_{site}/Logs/{name}", "file_text": make_file_text()}
        for site in range(2)
        for name in file_names
    ]
    rows += [
        {"file_path": f"{site}/{file_names[0]}", "file_text": text}
        for site, text in (("x", None), ("y", ""))
    ]
    return [*rows, {"file_path": file_names[0], "file_text": make_file_text()}]
