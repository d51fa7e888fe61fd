"""Codes and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def padded_code(prefix: str, number: Column, width: int) -> Column:
    """``prefix`` plus ``number`` zero-padded to at least ``width`` digits.

    Wider numbers widen the code instead of being cut (``lpad`` would cut
    1000 to ``100``).
    """
    return F.format_string(f"{prefix}%0{width}d", number)


def calendar_date(ts: Column) -> Column:
    """Calendar date of a timestamp without time zone, as stored."""
    return F.to_date(ts)


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` label of a timestamp without zone.

    Formatting goes through the date so that no session time zone is applied.
    """
    return F.date_format(F.to_date(ts), "yyyy-MM")


def arrival_order(loaded_at: Column, reading_id: Column) -> Column:
    """A number that grows with the arrival time and, at equal times, with the id.

    It has a fixed width, so an aggregate can keep the latest row in a hash table,
    which it can't with a struct of the two. The time is taken apart by the calendar, so
    that no session time zone is applied.
    """
    seconds = F.unix_date(F.to_date(loaded_at)).cast("long") * 86400 + F.hour(loaded_at) * 3600 + F.minute(loaded_at) * 60
    micros = seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), loaded_at) * 1_000_000).cast("long")
    # Ids lie between -10**19 and 10**19.
    return micros.cast("decimal(18,0)") * F.lit("2" + "0" * 19).cast("decimal(20,0)") + reading_id.cast("decimal(20,0)")
