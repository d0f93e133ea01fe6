"""Strict per-row timestamp parsing and local time formatting.

Spark's cast alone is too lenient for sensor exports: it parses ``12:30`` as a time today and ``2024`` as
January 1. Strings are therefore validated against the two accepted formats before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, rpad

from dustline.functions.sql import literal
from dustline.functions.times import local_time

# Accepted formats, in regex syntax that is valid in both Java and Python.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIMESTAMP_PATTERN = (
    DATE_PATTERN
    + r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:[0-5][0-9])?"
)
SPREADSHEET_TIMESTAMP_PATTERN = (
    r"([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) ([0-9]{1,2}:[0-9]{2})"
)


def _matches(text: str, pattern: str) -> str:
    anchored_pattern = literal(r"\A" + pattern + r"\z")
    return f"{text} RLIKE {anchored_pattern}"


def _parse_timestamp(text: str, offsets_allowed: bool) -> Column:
    text = f"trim({text})"
    has_offset = f"endswith({text}, 'Z') OR substr({text}, -6, 1) IN ('+', '-')"
    zone_suffix = f"IF({has_offset}, {literal('') if offsets_allowed else 'NULL'}, 'Z')"
    seconds_padding = f"IF(substr({text}, 17, 1) = ':', '', ':00')"
    return expr(f"""try_cast(CASE
            WHEN {_matches(text, ISO_TIMESTAMP_PATTERN)}
                THEN concat(substr({text}, 1, 16), {seconds_padding}, substr({text}, 17), {zone_suffix})
            WHEN {_matches(text, SPREADSHEET_TIMESTAMP_PATTERN)}
                THEN regexp_replace({text}, {literal(SPREADSHEET_TIMESTAMP_PATTERN)}, '$3-$1-$2 $4:00Z')
        END AS timestamp_ltz)""")


def parse_instant(text: str) -> Column:
    """Parse a timestamp using its offset, defaulting to UTC. Invalid input becomes null."""
    return _parse_timestamp(text, offsets_allowed=True)


def parse_wall_clock(text: str) -> Column:
    """Parse a local wall-clock time, represented as if it were UTC. Input with an offset becomes null."""
    return _parse_timestamp(text, offsets_allowed=False)


def parse_date(text: str) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format. Invalid input becomes null."""
    return expr(f"IF({_matches(text, DATE_PATTERN)}, try_cast({text} AS date), NULL)")


def localize(wall_clock: str, zone: str) -> Column:
    """Localize a ``parse_wall_clock`` value to ``zone``, returning a struct of ``outcome`` and ``ts``.

    The outcome is ``invalid`` for null input, ``ambiguous`` (null ``ts``) in a DST overlap,
    ``shifted`` (to the transition time) in a DST gap, and ``ok`` otherwise.
    Assumes that DST transitions shift by one hour and occur on the hour.
    """
    zone = literal(zone)
    earliest_utc = f"to_utc_timestamp({wall_clock}, {zone})"
    hour_start = f"timestamp_seconds(floor(unix_seconds({wall_clock}) / 3600) * 3600)"
    return expr(f"""CASE
            WHEN {wall_clock} IS NULL
                THEN struct('invalid' AS outcome, NULL AS ts)
            WHEN from_utc_timestamp({earliest_utc} + INTERVAL 1 HOUR, {zone}) = {wall_clock}
                THEN struct('ambiguous' AS outcome, NULL AS ts)
            WHEN from_utc_timestamp({earliest_utc}, {zone}) != {wall_clock}
                THEN struct('shifted' AS outcome, to_utc_timestamp({hour_start}, {zone}) AS ts)
            ELSE struct('ok' AS outcome, {earliest_utc} AS ts)
        END""")


def format_local_time(ts: str, zone: str) -> Column:
    """Local time with its offset, as in ``2024-11-03 01:30:00-05:00``.

    A fraction that is not zero has six digits. The offsets of the years before standard time
    keep their seconds.
    """
    local_text = local_time(ts, zone).cast("string")
    width = expr(f"IF(pmod(unix_micros({ts}), 1000000) = 0, 19, 26)")
    offset_seconds = f"(unix_seconds(from_utc_timestamp({ts}, {literal(zone)})) - unix_seconds({ts}))"
    offset = expr(
        f"""concat(
            IF({offset_seconds} < 0, '-', '+'), lpad(abs({offset_seconds}) DIV 3600, 2, '0'),
            ':', lpad(abs({offset_seconds}) DIV 60 % 60, 2, '0'),
            IF({offset_seconds} % 60 = 0, '', ':' || lpad(abs({offset_seconds}) % 60, 2, '0')))"""
    )
    return concat(rpad(local_text, width, "0"), offset)
