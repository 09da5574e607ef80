"""Date handling for feeds that store every time as text.

Feeds write times in several shapes (``2022-05-01 10:00:00``, ISO with ``Z`` or
an offset, a bare date, junk). The calendar day is read from the leading
``yyyy-MM-dd`` as written, ignoring any zone offset, so a document stamped
``2022-05-31T23:30:00-05:00`` belongs to May 31st. Text that does not start with
a real date gives NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading date, then the very end of the text, a space or 'T'.
_DAY_THEN_SEPARATOR = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|\z)"
# A leading date with anything after it.
_DAY_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_day(text: Column | str, separator_required: bool = True) -> Column:
    """Calendar day from the first ten characters of ``text``.

    With ``separator_required`` the date must be followed by nothing, a space or
    'T'; otherwise any suffix is accepted. Impossible dates such as 2022-02-30
    give NULL, as does any text not in the shape.
    """
    t = _col(text)
    pattern = _DAY_THEN_SEPARATOR if separator_required else _DAY_PREFIX
    return F.when(t.rlike(pattern), F.substring(t, 1, 10).try_cast("date"))


def day_between(text: Column | str, first: dt.date, last: dt.date, separator_required: bool = True) -> Column:
    """True when the leading day of ``text`` lies in ``[first, last]``.

    Such texts also lie between the two days as text, which a Parquet scan can use to skip rows."""
    t = _col(text)
    within = t >= F.lit(first.isoformat())
    if last < dt.date.max:
        within = within & (t < F.lit((last + dt.timedelta(days=1)).isoformat()))
    return within & leading_day(t, separator_required).between(F.lit(first), F.lit(last))


def month_label(day: Column | str) -> Column:
    """Unpadded month text such as ``2022-5``; NULL for a NULL day."""
    d = _col(day)
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.month(d).cast("string"))


def padded_month(day: Column | str) -> Column:
    """Padded month text such as ``2022-05``; NULL for a NULL day."""
    d = _col(day)
    return F.concat(
        F.year(d).cast("string"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0")
    )


def month_key(day: Column | str) -> Column:
    """Integer ``yyyyMM`` of a day, used to partition stored tables."""
    d = _col(day)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_start(day: Column | str) -> Column:
    """First day of the day's month."""
    return F.trunc(_col(day), "month")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def epoch_timestamp(seconds: Column) -> Column:
    """Time of an epoch second; null outside the years 1 to 9999 instead of an overflow."""
    return F.when(seconds.between(-62135596800, 253402300799), F.timestamp_seconds(seconds))
