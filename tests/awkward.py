"""Small edge-case versions of all input tables. All values, including the corrupted text, are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from tests.helpers import write_table

CONSTANT_SHOP = 2
ONE_DAY_SHOP = 3
UNREGISTERED_SHOP = 4
OUTLIER_SHOP = 5
CLOSED_SHOP = 6
THREE_DAY_SHOP = 7

_EDGE_CASE_TIMES = [
    None,
    "",
    " 14:03 ",
    "n/a",
    "24:10:00",
    "7",
    "007:00",
    "-1:00",
    "+3:00",
    "１２:00",
    "12\n:00",
    "\t9:00",
]
_EDGE_CASE_TIMESTAMPS = [
    "2022-02-30 12:00:00 +0000 UTC",
    "2022-07-30T12:00:00 +0000 UTC",
    "2022-7-29 12:00:00 +0000 UTC",
    "2022-07-28 24:00:00 +0000 UTC",
    "2022-07-27 12:00:00",
    "2022-07-26 12:30:00 -0330 UTC",
    "0000-01-01 12:00:00 +0000 UTC",
    "soon",
    "",
]


def write_edge_case_tables(data_dir: str) -> None:
    """Write every input table to ``data_dir``."""
    rng = random.Random(5)
    tables = {
        "till_lines": _generate_till_lines(rng),
        "shops": [
            {"shop_id": shop_id, "location_id": location_id, "district_id": district_id}
            for shop_id, location_id, district_id in [
                (1, 1, 1),
                (2, 1, 2),
                (3, None, None),
                (5, 2, 9),
                (6, 2, 1),
                (7, 1, None),
            ]
        ],
        "bucket_files": _generate_bucket_files(),
        "weather_history": _generate_weather_history(rng),
        "weather_forecasts": _generate_weather_forecasts(rng),
        "foot_traffic": _generate_foot_traffic(rng),
        "planner_estimates": _generate_planner_estimates(rng),
        "imported_models": _generate_imported_models(),
        "holidays": [
            {"ds": date(2022, 8, day), "holiday": flag}
            for day, flag in [(2, 0), (2, 1), (2, 1), (3, None), (5, 0)]
        ],
        "inflation": [
            {"ds": day, "inflation_rate": None if day.day == 31 else day.month / 3}
            for day in _date_range(date(2022, 4, 15), 150)
            if day.day != 10
        ],
        "consumer_climate": [
            {"ds": date(2022, month, 1), "consumption_climate": value}
            for month, value in [
                (5, -3.5),
                (7, None),
                (8, 2.0),
            ]
        ],
        "unemployment": _generate_unemployment(),
    }
    for name, records in tables.items():
        rng.shuffle(records)
        write_table(data_dir, name, records)


def _date_range(start: date, n_days: int) -> list[date]:
    return [start + timedelta(days=offset) for offset in range(n_days)]


def _inject_nulls(rng: random.Random, **values) -> dict:
    return {
        name: None if rng.random() < 0.04 else value for name, value in values.items()
    }


def _generate_till_lines(rng: random.Random) -> list[dict]:
    def make_line(
        shop_id: int,
        day: date | None,
        price: int | None,
        order_time: str | None = "14:00",
        delay_days: int = 1,
    ) -> dict:
        uploaded_at = datetime.combine(
            day or date(2022, 1, 1), datetime.min.time()
        ) + timedelta(days=delay_days, hours=2)
        name = rng.choice(["cone", "Cone", "cone ", ""])
        item = _inject_nulls(rng, item_name=name, quantity=rng.randint(-1, 3))
        order = {
            "order_id": rng.randint(1, 3),
            "shop_id": shop_id,
            "order_date": day,
            "order_time": order_time,
        }
        return {**order, **item, "item_price": price, "uploaded_at": uploaded_at}

    summer_days = _date_range(date(2022, 6, 20), 70)
    lines = [
        make_line(
            shop_id,
            day,
            rng.randint(1500, 14000),
            f"{rng.randint(9, 23)}:05:00",
            rng.choice([1, 1, 1, 2, 200]),
        )
        for shop_id, days in [
            (1, _date_range(date(2020, 6, 1), 900)),
            (UNREGISTERED_SHOP, summer_days),
            (CLOSED_SHOP, summer_days[:40]),
        ]
        for day in days
        if day.weekday() != 1
        for _ in range(5)
    ]
    lines += [make_line(CONSTANT_SHOP, day, 33333) for day in summer_days]
    lines += [make_line(OUTLIER_SHOP, day, 230001 + 7 * day.day) for day in summer_days]
    lines += [
        make_line(THREE_DAY_SHOP, day, 6000 * day.day)
        for day in _date_range(date(2022, 7, 30), 3)
    ]
    lines += [
        make_line(THREE_DAY_SHOP, day, 100 * day.day, "15:00")
        for day in _date_range(date(2022, 7, 30), 3)
    ]
    lines += [
        make_line(ONE_DAY_SHOP, date(2022, 8, 1), 6000),
        make_line(8, None, 500),
        make_line(9, date(2015, 12, 31), 230000),
    ]
    lines += [
        make_line(1, date(2022, 7, 30), 10, order_time)
        for order_time in _EDGE_CASE_TIMES
    ]
    lines += [
        make_line(1, date(2022, 7, 5), None),
        make_line(1, date(2022, 7, 12), -900),
        make_line(1, date(2023, 1, 1), 40000),
    ]
    lines += [
        make_line(1, date(2022, 7, 19), price, delay_days=delay_days)
        for price, delay_days in [(7000, 1), (50, 9), (-50, 9)]
    ]
    lines += [make_line(1, date(2022, 7, 26), price) for price in (800, -800)]
    return lines + lines[:40]


def _generate_weather_history(rng: random.Random) -> list[dict]:
    def make_reading(
        location_id: int, observed_at: datetime, raw_timestamp: str | None = None
    ) -> dict:
        values = _inject_nulls(
            rng,
            temp=rng.choice(
                [-10.0, 0.0, 40.0, 41.0, *[round(rng.gauss(18, 6), 2)] * 20]
            ),
            feels_like=round(rng.gauss(18, 6), 2),
            pressure=1013.1,
            humidity=rng.randint(30, 99),
            wind_speed=round(rng.uniform(0, 9), 2),
            wind_deg=rng.randint(0, 359),
            rain_1h=rng.choice([None, None, 0.1, 0.2, 1.7]),
            clouds_all=rng.randint(0, 100),
            weather_id=rng.choice([500, 800, 801]),
            weather_main=rng.choice(
                ["Rain", "Clear", "clear", "Clear ", "", "it's=odd"]
            ),
        )
        dt_iso = f"{observed_at} +0000 UTC" if raw_timestamp is None else raw_timestamp
        epoch_seconds = int((observed_at - datetime(1970, 1, 1)).total_seconds())
        utc_offset = 7200 if observed_at < datetime(2022, 8, 5, 15) else 3600
        return {
            "location_id": location_id,
            "dt": epoch_seconds,
            "dt_iso": dt_iso,
            "timezone": utc_offset,
            **values,
        }

    noon_times = [
        datetime(2020, 6, 1, 12) + timedelta(days=offset)
        for offset in range(900)
        if offset % 17
    ]
    hourly_times = [
        datetime(2022, 7, 20) + timedelta(hours=offset)
        for offset in range(24 * 20)
        if offset % 13
    ]
    readings = [make_reading(1, observed_at) for observed_at in noon_times]
    readings += [
        make_reading(location_id, observed_at)
        for location_id in (1, 2)
        for observed_at in hourly_times
    ]
    readings += [
        make_reading(1, datetime(2022, 7, 1), timestamp)
        for timestamp in _EDGE_CASE_TIMESTAMPS
    ] + [make_reading(3, hourly_times[0])]
    readings += readings[::25] + [readings[800]] * 600
    rng.shuffle(readings)
    return [{**values, "reading_id": i * 1000} for i, values in enumerate(readings)]


def _generate_weather_forecasts(rng: random.Random) -> list[dict]:
    def make_forecast(issued_at: str, valid_at: str) -> dict:
        values = _inject_nulls(
            rng,
            temperature=round(rng.gauss(20, 5), 2),
            humidity=rng.randint(80, 160) / 2,
            clouds=rng.randint(0, 200) / 2,
            wind_speed=round(rng.uniform(0, 9), 2),
            wind_deg=rng.randint(0, 700) / 2,
            rain=rng.choice([0.0, 0.25, 1.5]),
            probability=rng.choice([0.0, 0.1, 0.5]),
            accumulated=rng.random(),
        )
        return {
            "location_id": 1,
            "forecast_dt_iso": issued_at,
            "slice_dt_iso": valid_at,
            **values,
        }

    leads_by_issue_time = {
        datetime(2022, 7, 31): range(48),
        datetime(2022, 7, 31, 6): [lead for lead in range(48) if lead != 33],
        datetime(2022, 8, 1): [
            lead for lead in range(-12, 18 * 24, 6) if lead // 24 != 5
        ],
        datetime(2022, 10, 14): range(0, 16 * 24, 6),
    }
    forecasts = [
        make_forecast(
            f"{issued_at} +0000 UTC", f"{issued_at + timedelta(hours=lead)} +0000 UTC"
        )
        for issued_at, leads in leads_by_issue_time.items()
        for lead in leads
    ]
    forecasts += [
        make_forecast("2022-07-23 00:00:00 +0000 UTC", timestamp)
        for timestamp in _EDGE_CASE_TIMESTAMPS
    ]
    forecasts += [
        make_forecast(timestamp.replace("12:", "00:"), "2022-08-02 12:00:00 +0000 UTC")
        for timestamp in _EDGE_CASE_TIMESTAMPS
    ]
    forecasts += [
        {**row, "slice_dt_iso": row["slice_dt_iso"].replace("+0000", "+0200")}
        for row in forecasts[8:14]
    ]
    return forecasts + forecasts[::7]


def _generate_foot_traffic(rng: random.Random) -> list[dict]:
    timestamps = [
        f"{day} {time_of_day} +0200"
        for day in _date_range(date(2022, 7, 1), 45)
        for time_of_day in ("00:00:00", "13:00:00")
    ]
    timestamps += [
        "2022-09-01 22:00:00 -0330",
        "2022-09-03 23:45:00 -0030",
        "2022-09-05 12:00:00 +2500",
        *_EDGE_CASE_TIMESTAMPS,
    ]
    counts = [
        {
            "location_id": 1,
            "time_of_measurement": timestamp,
            "pedestrians_count": rng.choice([None, 0, 120, 700]),
        }
        for timestamp in timestamps
    ]
    return counts + counts[::5]


def _generate_planner_estimates(rng: random.Random) -> list[dict]:
    estimates = [
        {
            "shop_id": shop_id,
            "planner": planner,
            "origin": origin,
            "ds": day,
            **_inject_nulls(
                rng,
                estimate_low=333.33,
                estimate=rng.uniform(-50, 700),
                estimate_high=450.0,
            ),
        }
        for shop_id in (1, CONSTANT_SHOP, ONE_DAY_SHOP, OUTLIER_SHOP, 99)
        for planner in ("owner", "Owner", "owner ")
        for origin in (date(2022, 7, 1), date(2022, 7, 23), date(2022, 8, 1))
        for day in _date_range(origin - timedelta(days=1), 18)
        if rng.random() < 0.9
    ]
    return estimates + estimates[::9]


def _generate_imported_models() -> list[dict]:
    def make_fourier_term(
        name: str | None,
        mode: str | None,
        period: float | None = 365.25,
        a: float | None = 0.1,
    ) -> dict:
        return {
            "name": name,
            "mode": mode,
            "period": period,
            "n": 2,
            "a": a,
            "b": -0.05,
        }

    def make_regressor(
        name: str | None, mode: str | None = "additive", std: float | None = 6.0
    ) -> dict:
        return {"name": name, "mode": mode, "mu": 15.0, "std": std, "beta": 0.1}

    base_model = {
        "shop_id": 1,
        "origin": date(2022, 8, 1),
        "growth": "linear",
        "t_start": date(2022, 6, 1),
        "t_days": 60,
        "y_scale": 900.0,
        "k": 0.1,
        "m": 0.4,
        "sigma": 0.05,
        "changepoints": [{"s": 0.3, "delta": -0.2}, {"s": 0.6, "delta": 0.0}],
        "waves": [
            make_fourier_term("yearly", "multiplicative"),
            make_fourier_term("weekly", "additive", 7.0),
        ],
        "regressors": [
            make_regressor("temp"),
            make_regressor("temp", "multiplicative"),
            make_regressor("holiday"),
        ],
    }
    overrides = [
        {},
        {"growth": "logistic", "cap": 1100.0},
        {"growth": "logistic"},
        {"growth": "Logistic", "cap": 1100.0, "sigma": -0.1},
        {"growth": "logistic", "cap": 1100.0, "m": -900.0},
        {"t_days": 0},
        {"changepoints": [], "waves": [], "regressors": [], "sigma": 0.0},
        {"changepoints": [{"s": None, "delta": 0.0}]},
        {"changepoints": [{"s": 5.0, "delta": None}]},
        {
            "waves": [
                make_fourier_term("yearly", None),
                make_fourier_term("yearly", "Multiplicative"),
                make_fourier_term("Yearly", None),
                make_fourier_term(None, None),
            ]
        },
        {
            "waves": [
                make_fourier_term("yearly", "additive", 0.0),
                make_fourier_term("yearly", "multiplicative", -math.tau),
            ]
        },
        {"waves": [make_fourier_term("weekly", "multiplicative", a=None), None]},
        {
            "regressors": [
                make_regressor("cov_lock", None),
                make_regressor("inflation_rate", "multiplicative"),
            ]
        },
        {
            "regressors": [
                make_regressor("temp", std=0.0),
                make_regressor(None, "multiplicative"),
                None,
            ]
        },
        {"shop_id": UNREGISTERED_SHOP},
        {"origin": date(2023, 3, 1), "regressors": [make_regressor("inflation_rate")]},
    ]
    return [
        {**base_model, **override, "model_id": model_id}
        for model_id, override in enumerate(overrides)
    ]


def _generate_unemployment() -> list[dict]:
    reports = [
        (1, "01/05/2022", "9,5", " 7.25 "),
        (1, "01/05/2022", "9,5", " 7.25 "),
        (1, "01/07/2022", "-", "8"),
        (1, "01/08/2022", "10", None),
        (1, "31/06/2022", "1,0", "1,0"),
        (1, "1/6/2022", "1,0", "1,0"),
        (1, "2022-06-01", "1,0", "1,0"),
        (1, "01/06/2022\n", "1,0", "1,0"),
        (2, "15/07/2022", "-3,0", "4,"),
    ]
    return [
        dict(
            zip(
                ("district_id", "report_date", "unemp_district", "unemp_centre"), report
            )
        )
        for report in reports
    ]


def _generate_bucket_files() -> list[dict]:
    files = [
        (
            "a/orders2021.csv",
            "date;time;item_price\n2021-12-31;9:05;250\n\n2021-12-31;;-40\n2021-02-29;9:05;1\n \n",
        ),
        (
            "a/orders2022.csv",
            " item_price ;item_name;date;date\r\n450; Eis ;2021-12-31;x\r\n4,5;;2022-01-01;x\r\n1;2\r\n",
        ),
        (
            "a/old-orders2020.csv",
            "date;item_price\n2020-01-01;1234567890123\ndate;item_price\n2020-01-01;7\r",
        ),
        ("a/orders2019.csv", "Date;item_price\n2019-01-01;5"),
        ("a/orders2018.csv", "\ndate;item_price\nlonely"),
        ("a/orders2017.csv", None),
        ("a/orders2016.csv", ""),
        ("a/ORDERS2016.CSV", "date;item_price\n2016-01-01;5"),
        ("a/orders2016.csv.bak", "date;item_price\n2016-01-01;5"),
        (
            "a/holidays.csv",
            "ds,Holiday\nHoliday , ds\n1,2022-01-01\n,2022-01-01\n2,2022-01-02\n0,2022-01-03,\n,2022-1-4",
        ),
        ("b/holidays.csv", "\r\nds,Holiday\r\n2022-01-01,0\r\n"),
        ("c/holidays.csv", "only a title"),
        ("holidays.csv", "title\nds,Holiday\n2022-05-01,1"),
        (
            "a/inflation_rate.csv",
            "when,Core  Rate,b\n2022-01-01,-1.5,n/a\n2022-01-01,1.,2\n2022-02-01,1\nsoon,1,2",
        ),
        ("a/consumption_climate.csv", "Date\n2022-01-01"),
        (
            "a/unemployment.csv",
            "Date;Unemp District\r\n01/02/2022; 9,5 \r\n30/02/2022;1\r\n2022-02-01;1\r\n",
        ),
    ]
    return [
        {"file_id": file_id, "shop_id": 20, "file_path": path, "file_text": text}
        for file_id, (path, text) in enumerate(files)
    ]
