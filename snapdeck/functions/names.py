"""Reading and writing snapshot names.

A snapshot is named ``<prefix><competition code>_<yyyyMMdd>``.  The code is the
text between the prefix and the last underscore; the date is the text after the
last underscore, valid only when it is exactly eight digits forming a real day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdeck.spec import SNAPSHOT_PREFIX


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_prefix(name, prefix: str = SNAPSHOT_PREFIX) -> Column:
    """Whether the name starts with the snapshot prefix (case-sensitive)."""
    return _col(name).startswith(prefix)


def _code_length(name: Column, prefix: str) -> Column:
    """Characters between the prefix and the last underscore (negative when there are none)."""
    tail = F.substring_index(name, "_", -1)
    return F.length(name) - F.lit(len(prefix)) - F.length(tail) - F.lit(1)


def competition_code(name, prefix: str = SNAPSHOT_PREFIX) -> Column:
    """Text between the prefix and the last underscore; NULL when the name has neither.

    Plain string functions, not a regular expression: this runs on every row
    of the largest tables.
    """
    name = _col(name)
    size = _code_length(name, prefix)
    return F.when(name.startswith(prefix) & (size >= 0),
                  name.substr(F.lit(len(prefix) + 1), size))


def name_date(name, prefix: str = SNAPSHOT_PREFIX) -> Column:
    """The date after the last underscore, or NULL unless it is eight digits of a real day."""
    name = _col(name)
    tail = F.substring_index(name, "_", -1)
    readable = name.startswith(prefix) & (_code_length(name, prefix) >= 0) & tail.rlike("^[0-9]{8}$")
    return F.when(readable, F.try_to_date(tail, "yyyyMMdd"))


def snapshot_name(code, day, prefix: str = SNAPSHOT_PREFIX) -> Column:
    """``prefix + code + '_' + yyyyMMdd`` of ``day``."""
    return F.concat(F.lit(prefix), _col(code), F.lit("_"), F.date_format(_col(day), "yyyyMMdd"))


def midnight(day) -> Column:
    """Midnight of a date as a timestamp without zone."""
    return _col(day).cast("timestamp_ntz")
