"""Time helpers that do not depend on the session time zone.

Epoch columns are UTC seconds.  Wall-clock values are built as
``timestamp_ntz`` from the epoch and converted explicitly to the wanted zone,
so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall(epoch: Column | str) -> Column:
    """UTC wall time of epoch seconds, as ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", _col(epoch), _epoch_ntz())


def local_wall(epoch: Column | str, tz: str) -> Column:
    """Wall time of epoch seconds in zone ``tz``, as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall(epoch))


def utc_date(epoch: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(epoch) / SECONDS_PER_DAY).cast("int"))


def local_date(epoch: Column | str, tz: str) -> Column:
    """Calendar date of epoch seconds in zone ``tz``."""
    return F.to_date(local_wall(epoch, tz))


def wall_to_epoch(wall_ntz: Column, tz: str) -> Column:
    """Epoch seconds of a wall time read in zone ``tz``."""
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), wall_ntz)
    return F.timestamp_diff("SECOND", _epoch_ntz(), utc)


def floor_minute(seconds: Column) -> Column:
    """Round a second count down to a whole minute."""
    return seconds - F.pmod(seconds, F.lit(60))


def let(value: Column, body) -> Column:
    """Bind ``value`` once and evaluate ``body(value)``.

    Catalyst would otherwise copy a shared sub-expression into every place
    that reads it (including pushed-down filters); a one-element
    ``transform`` gives it a single evaluation and keeps plans small.
    """
    return F.get(F.transform(F.array(value), body), 0)


def calendar_age(later: Column, earlier: Column) -> Column:
    """Calendar interval ``later - earlier`` of two ``timestamp_ntz`` wall times.

    Subtract field by field; borrow a day when the time of day is negative,
    then borrow the length of the earlier time's month when the days are
    negative, then twelve months when the months are negative.  When
    ``later`` precedes ``earlier`` the interval of the swapped pair is negated.
    Returns ``struct(years, months, days, hours, minutes, seconds)``.
    """
    def tod(ts: Column) -> Column:
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)

    def fields(p: Column) -> Column:
        swap = p["a"] < p["b"]
        hi = F.when(swap, p["b"]).otherwise(p["a"])
        lo = F.when(swap, p["a"]).otherwise(p["b"])
        return F.struct(
            F.when(swap, F.lit(-1)).otherwise(F.lit(1)).alias("sign"),
            F.year(hi).alias("hy"), F.month(hi).alias("hm"), F.dayofmonth(hi).alias("hd"),
            tod(hi).alias("ht"),
            F.year(lo).alias("ly"), F.month(lo).alias("lm"), F.dayofmonth(lo).alias("ld"),
            tod(lo).alias("lt"), F.dayofmonth(F.last_day(F.to_date(lo))).alias("llen"))

    def borrow(f: Column) -> Column:
        secs0 = f["ht"] - f["lt"]
        day_borrow = F.when(secs0 < 0, 1).otherwise(0)
        days0 = f["hd"] - f["ld"] - day_borrow
        return F.struct(f["sign"].alias("sign"), f["hy"].alias("hy"), f["ly"].alias("ly"),
                        f["hm"].alias("hm"), f["lm"].alias("lm"), f["llen"].alias("llen"),
                        (secs0 + day_borrow * SECONDS_PER_DAY).alias("secs"), days0.alias("days0"))

    def parts(b: Column) -> Column:
        month_borrow = F.when(b["days0"] < 0, 1).otherwise(0)
        days = b["days0"] + month_borrow * b["llen"]
        months0 = b["hm"] - b["lm"] - month_borrow
        year_borrow = F.when(months0 < 0, 1).otherwise(0)
        sign, secs = b["sign"], b["secs"]
        return F.struct(
            (sign * (b["hy"] - b["ly"] - year_borrow)).alias("years"),
            (sign * (months0 + year_borrow * 12)).alias("months"),
            (sign * days).alias("days"),
            (sign * F.floor(secs / 3600)).cast("int").alias("hours"),
            (sign * F.floor(F.pmod(secs, F.lit(3600)) / 60)).cast("int").alias("minutes"),
            (sign * F.pmod(secs, F.lit(60))).cast("int").alias("seconds"))

    pair = F.struct(later.alias("a"), earlier.alias("b"))
    return let(let(let(pair, fields), borrow), parts)


def duration_seconds(text: Column | str) -> Column:
    """Seconds of a duration text such as ``1d;6h;30m``.

    Parts are separated by ``;``; ``<n>d``, ``<n>h`` and ``<n>m`` add days,
    hours and minutes, and any other part counts one hour.
    """
    parts = F.filter(F.split(F.trim(_col(text)), ";"), lambda p: F.trim(p) != "")

    def seconds(p: Column) -> Column:
        m = F.regexp_extract(F.trim(p), r"^(\d+)\s*([dhm])$", 0)
        n = F.regexp_extract(F.trim(p), r"^(\d+)", 1).try_cast("bigint")
        unit = F.lower(F.regexp_extract(F.trim(p), r"([dhmDHM])$", 1))
        per = F.when(unit == "d", 86400).when(unit == "h", 3600).otherwise(60)
        return F.when(m != "", n * per).otherwise(F.lit(3600).cast("bigint"))

    return F.aggregate(F.transform(parts, seconds), F.lit(0).cast("bigint"), lambda a, x: a + x)
