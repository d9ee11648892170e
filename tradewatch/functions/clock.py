"""UTC date and time expressions based on epoch microseconds, independent of the session time zone."""

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(value: str, divisor: int) -> str:
    """Divide and round toward negative infinity, so pre-1970 timestamps are bucketed correctly."""
    return f"(({value} - pmod({value}, {divisor}L)) div {divisor}L)"


def period_index(ts: str, seconds: int) -> str:
    """Return the index of the period containing `ts`, counted from the epoch."""
    return floor_div(f"unix_micros({ts})", seconds * MICROS_PER_SECOND)


def period_start(ts: str, seconds: int) -> str:
    """Truncate `ts` to the start of its period."""
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {seconds * MICROS_PER_SECOND}L))"


def add_seconds(ts: str, seconds: int | str) -> str:
    """Add `seconds`, an integer or a SQL expression, to `ts`."""
    return f"timestamp_micros(unix_micros({ts}) + ({seconds}) * {MICROS_PER_SECOND}L)"


def utc_date(ts: str) -> str:
    """Return the UTC date of `ts`."""
    return f"date_from_unix_date(int({period_index(ts, DAY)}))"


def hour_of_day(ts: str) -> str:
    """Return the UTC hour of `ts`, from 0 to 23."""
    return f"int(pmod(unix_micros({ts}), {DAY * MICROS_PER_SECOND}L) div {HOUR * MICROS_PER_SECOND}L)"


def day_of_week(ts: str) -> str:
    """Return the UTC day of the week, from 1 (Sunday) to 7 (Saturday).

    The four-day offset accounts for the epoch falling on a Thursday.
    """
    micros_per_day = DAY * MICROS_PER_SECOND
    return f"int(pmod(unix_micros({ts}) + {4 * micros_per_day}L, {7 * micros_per_day}L) div {micros_per_day}L + 1)"
