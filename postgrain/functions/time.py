"""Post times and local calendar fields.

Statuses carry their creation time as text, normally in the API's form
``Wed Oct 10 20:19:24 +0000 2018`` and sometimes as ISO-8601
(``2021-03-14T06:59:59.000Z``).  Anything else reads as null rather than
failing the job.  Local fields are the wall clock of a named zone, by default
US Eastern, computed with ``convert_timezone`` so the session zone does not
matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/New_York"

_API_FORM = r"^[A-Za-z]{3} [A-Za-z]{3} \d{1,2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
_ISO_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
_ISO_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_post_time(c: str | Column) -> Column:
    """The instant a status was created, or null when the text is not a time."""
    s = _col(c)
    # Spark does not parse a day-of-week name, so it is cut off first.
    api = F.try_to_timestamp(F.substring(s, 5, 64), F.lit("MMM d HH:mm:ss Z yyyy"))
    iso_text = F.when(s.rlike(_ISO_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    iso = iso_text.try_cast("timestamp")
    return (F.when(s.rlike(_API_FORM), api)
            .when(s.rlike(_ISO_FORM), iso))


def local_time(ts: str | Column, zone: str = LOCAL_ZONE) -> Column:
    """The wall clock of ``ts`` in ``zone``, as a zone-less timestamp."""
    return F.convert_timezone(None, F.lit(zone), _col(ts))


def month_name(ts_local: str | Column) -> Column:
    """``JAN`` .. ``DEC``."""
    return F.upper(F.date_format(_col(ts_local), "MMM"))


def calendar_fields(ts_local: str | Column) -> dict[str, Column]:
    """Calendar parts of a local timestamp; all null when it is null.

    Weekdays count from 0 = Monday to 6 = Sunday.
    """
    t = _col(ts_local)
    return {
        "date": F.to_date(t),
        "year": F.year(t),
        "month_number": F.month(t),
        "month_name": month_name(t),
        "day": F.dayofmonth(t),
        "weekday_num": F.weekday(t),
        "date_weekday": F.date_format(t, "EEEE"),
        "time": F.date_format(t, "HH:mm:ss"),
        "hour": F.hour(t),
    }


def month_start(date: str | Column) -> Column:
    return F.trunc(_col(date), "month")
