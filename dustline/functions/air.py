"""Temperature, heat index and PM2.5 categories."""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from dustline.functions.sql import literal


class Category(NamedTuple):
    upper_limit: float
    name: str
    color: str
    symbol: str
    shown_range: str

    @property
    def label(self) -> str:
        return f"{self.symbol} {self.name} ({self.shown_range} µg/m³)"


# The US EPA's 2012 PM2.5 breakpoints in µg/m³ (inclusive upper limits), with display attributes for reports.
PM25_CATEGORIES = (
    Category(12.0, "Good", "green", "🟢", "0–12"),
    Category(35.4, "Moderate", "yellow", "🟡", "12.1–35.4"),
    Category(55.4, "Unhealthy for Sensitive Groups", "orange", "🟠", "35.5–55.4"),
    Category(150.4, "Unhealthy", "red", "🔴", "55.5–150.4"),
    Category(250.4, "Very Unhealthy", "purple", "🔷", "150.5–250.4"),
    Category(float("inf"), "Hazardous", "maroon", "🔵", "250.5+"),
)
MODERATE_LIMIT = PM25_CATEGORIES[1].upper_limit

# Terms of the Rothfusz heat index regression: (coefficient, temperature exponent, humidity exponent).
_ROTHFUSZ_TERMS = (
    (-42.379, 0, 0),
    (2.04901523, 1, 0),
    (10.14333127, 0, 1),
    (-0.22475541, 1, 1),
    (-0.00683783, 2, 0),
    (-0.05481717, 0, 2),
    (0.00122874, 2, 1),
    (0.00085282, 1, 2),
    (-0.00000199, 2, 2),
)

# Pairs of PM2.5 concentration in µg/m³ and the corresponding US air quality index (AQI).
_AQI_BREAKPOINTS = (
    (0.0, 0),
    (12.0, 50),
    (35.4, 100),
    (55.4, 150),
    (150.4, 200),
    (250.4, 300),
    (350.4, 400),
    (500.4, 500),
)


def celsius_to_fahrenheit(celsius: str) -> Column:
    """Convert degrees Celsius to degrees Fahrenheit."""
    return expr(f"({celsius}) * 9 / 5 + 32")


def heat_index(temp_f: str = "temp_f", rh: str = "rh") -> Column:
    """Compute the heat index in °F, or null if either input is null.

    Uses Steadman's linear approximation below 80 °F or 40 % humidity. Otherwise uses the
    Rothfusz regression, with a high-humidity adjustment at temperatures up to 87 °F.
    """
    t, r = f"({temp_f})", f"({rh})"
    regression = " + ".join(
        " * ".join([f"{coefficient}D", *[t] * t_power, *[r] * r_power])
        for coefficient, t_power, r_power in _ROTHFUSZ_TERMS
    )
    humidity_adjustment = (
        f"IF({r} > 85 AND {t} <= 87, (({r} - 85) / 10) * ((87 - {t}) / 5), 0)"
    )
    linear_approximation = f"0.5 * ({t} + 61 + 1.2 * ({t} - 68) + 0.094 * {r})"
    return expr(
        f"IF({t} >= 80 AND {r} >= 40, {regression} + {humidity_adjustment}, {linear_approximation})"
    )


def _map_category(pm_2_5: str, get_value: Callable[[Category], str]) -> Column:
    branches = " ".join(
        f"WHEN ({pm_2_5}) <= double('{category.upper_limit}') THEN {literal(get_value(category))}"
        for category in PM25_CATEGORIES
    )
    return expr(f"CASE {branches} END")


def pm25_category(pm_2_5: str) -> Column:
    """Return the category name for a PM2.5 concentration, or null if it is missing."""
    return _map_category(pm_2_5, lambda category: category.name)


def pm25_color(pm_2_5: str) -> Column:
    """Return the category color for a PM2.5 concentration."""
    return _map_category(pm_2_5, lambda category: category.color)


def pm25_label(pm_2_5: str) -> Column:
    """Return the category display label (symbol, name and range) for a PM2.5 concentration."""
    return _map_category(pm_2_5, lambda category: category.label)


def pm25_aqi(pm_2_5: str) -> Column:
    """Compute the unrounded AQI for a PM2.5 concentration, extrapolating linearly above the last breakpoint."""
    segments = [
        (
            f"{pm_2_5} <= {high}D",
            f"{low_aqi} + ({pm_2_5} - {low}D) * {high_aqi - low_aqi} / ({high}D - {low}D)",
        )
        for (low, low_aqi), (high, high_aqi) in pairwise(_AQI_BREAKPOINTS)
    ]
    branches = " ".join(
        f"WHEN {condition} THEN {formula}" for condition, formula in segments[:-1]
    )
    return expr(f"CASE {branches} ELSE {segments[-1][1]} END")
