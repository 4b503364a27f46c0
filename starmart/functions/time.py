"""Time-zone independent handling of local sale times.

Sale times are ``timestamp_ntz`` wall-clock values. Some reports compare
them with UTC arrival instants by reading the wall clock as UTC. Casting an
NTZ value to an instant would apply the session time zone, so the instant
is built from the epoch arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def ntz_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` wall clock read as UTC."""
    day = F.unix_date(F.to_date(ts)).cast("long") * _MICROS_PER_DAY
    minutes = F.hour(ts).cast("long") * 60 + F.minute(ts).cast("long")
    # SECOND carries the fraction of the second as well (0 to 59.999999).
    micro = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return day + minutes * 60_000_000 + micro


def ntz_as_utc(ts: Column) -> Column:
    """The instant (``timestamp``) whose UTC wall clock equals the NTZ value."""
    return F.timestamp_micros(ntz_micros(ts))


def hour_window_start(ts: Column) -> Column:
    """Start of the UTC hour holding an NTZ wall clock read as UTC, as an instant."""
    micros = ntz_micros(ts)
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(micros / hour).cast("long") * hour)
