"""Business rules for the shop chain: thresholds, opening hours, calendars and feature lists. Amounts are in euros."""

from datetime import date

SHOP_KEYS = ("shop_id",)
LOCATION = ("location_id",)
DISTRICT_KEYS = ("district_id",)
SPLIT_KEYS = (*SHOP_KEYS, "origin")
INTERVAL = ("yhat_lower", "yhat", "yhat_upper")

# Days outside these inclusive bounds reflect flat fees or bulk orders and are excluded from training and scoring.
DAILY_REVENUE_BOUNDS = (60.0, 2300.0)
# Tighter, exclusive bounds for the descriptive reports.
REPORT_REVENUE_BOUNDS = (60.0, 2200.0)
# Hours with revenue above this threshold are excluded from training and scoring.
MAX_HOURLY_REVENUE = 500.0
# Exclusive upper bound on a plausible till line price, in cents.
MAX_LINE_PRICE = 40000

# Published forecasts are clipped to these lower bounds.
DAILY_FORECAST_FLOOR = 200.0
HOURLY_FORECAST_FLOOR = 0.0
# Capacity of a saturating trend, as a multiple of the maximum daily revenue in the training data.
CAPACITY_FACTOR = 1.2
# With fewer training days, a daily model has more parameters than rows and its forecast can be unreliable.
MIN_RELIABLE_TRAINING_DAYS = 64

# Inclusive (start, end) hours of the day.
TRADING_HOURS = (12, 23)
FORECAST_HOURS = (12, 22)
DAYTIME_HOURS = (8, 22)
# The hourly forecast uses the weather forecast issued at this hour on the previous day.
MORNING_ISSUE_HOUR = 6

HORIZON_DAYS = 16
DAYS_PER_WEEK = 7

# Date range covered by the calendar reports.
REPORT_START = date(2016, 1, 1)
REPORT_END = date(2022, 12, 31)

# Default forecast origins (first forecast day): one in high season, one in autumn.
SUMMER_ORIGIN = date(2022, 8, 1)
AUTUMN_ORIGIN = date(2022, 10, 14)

# Historical forecast origins used for backtesting.
BACKTEST_ORIGINS = (
    date(2022, 3, 30),
    date(2022, 4, 9),
    date(2022, 4, 21),
    date(2022, 5, 1),
    date(2022, 5, 13),
    date(2022, 5, 25),
    date(2022, 6, 6),
    date(2022, 6, 18),
    date(2022, 6, 30),
    date(2022, 7, 11),
    date(2022, 7, 23),
    date(2022, 8, 1),
    date(2022, 8, 13),
    date(2022, 8, 25),
    date(2022, 9, 2),
    date(2022, 9, 21),
    date(2022, 10, 2),
    date(2022, 10, 14),
    date(2022, 10, 23),
    date(2022, 11, 5),
)

# Pandemic lockdowns as inclusive (start, end) date ranges.
HARD_LOCKDOWNS = (
    (date(2020, 3, 22), date(2020, 4, 21)),
    (date(2020, 12, 16), date(2021, 1, 9)),
)
PARTIAL_LOCKDOWNS = (
    (date(2020, 4, 22), date(2020, 5, 3)),
    (date(2020, 10, 10), date(2020, 12, 15)),
    (date(2021, 3, 31), date(2021, 5, 18)),
    (date(2021, 11, 2), date(2021, 12, 9)),
)
LOCKDOWNS = HARD_LOCKDOWNS + PARTIAL_LOCKDOWNS

# Temperature bin edges, in degrees Celsius.
TEMPERATURE_BIN_EDGES = (-10, 0, 10, 15, 20, 25, 30, 35, 40)

DAILY_WEATHER = ("temp", "humidity", "wind_speed", "wind_deg", "rain", "clouds")
DAILY_FEATURES = (
    *DAILY_WEATHER,
    "holiday",
    "inflation_rate",
    "consumption_climate",
    "cov_lock",
    "unemp_district",
)
HOURLY_WEATHER = ("temp", "humidity", "wind_speed", "rain_1h", "clouds_all")
