"""Value rules: missing measures, feed stats, verdicts and logo encoding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdeck import spec


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def evaluated_once(expr: Column) -> Column:
    """Wrap an expensive expression so that Spark evaluates it once per row.

    The optimizer may copy an aliased expression into every filter and
    projection that reads the alias.  A one-element ``explode`` is a generator,
    and predicates on a generator's output are never pushed below it, so the
    expression stays in one place.  Use it as the only generator of a select.
    """
    return F.explode(F.array(expr))


def timestamp_value(value) -> Column:
    """A timestamp without zone from a Column, a ``datetime`` or ISO text.

    A ``datetime`` is written out as text and cast, so the session time zone
    never shifts it.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(value).cast("string").cast("timestamp_ntz")


def is_missing(c) -> Column:
    """NULL or NaN: both count as a missing measure."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values, NULL included, are kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def stat_text(stat: Column) -> Column:
    """A stat's text: ``value`` when that key is present (even if null), else ``displayValue``."""
    return F.when(F.map_contains_key(stat, "value"), stat["value"]).otherwise(stat["displayValue"])


def stat_number(text: Column) -> Column:
    """Read a stat's text as a double; text that is not a number, and NaN, give NULL."""
    return nan_to_null(text.try_cast("double"))


def stat_value(stats: Column, name: str) -> Column:
    """Value of the last stat called ``name`` in an entry's stats, NULL when absent."""
    same = F.filter(stats, lambda s: s["name"] == F.lit(name))
    last = F.try_element_at(same, F.lit(-1))
    return stat_number(stat_text(last))


def verdict(total_rows: Column, distinct_teams: Column, null_issues: Column,
            expected: Column, name_ok: Column) -> Column:
    """PASS when the name is readable and the profile is exactly (n, n, 0)."""
    ok = (
        name_ok
        & expected.isNotNull()
        & (total_rows == expected)
        & (distinct_teams == expected)
        & (null_issues == 0)
    )
    return F.when(F.coalesce(ok, F.lit(False)), F.lit(spec.PASS)).otherwise(F.lit(spec.FAIL))


# Characters other than letters and digits that a data URI keeps as they are.
URI_SAFE_PUNCTUATION = " _.-~=:/;,()"

# Percent escapes that the form encoder writes for characters of URI_SAFE_PUNCTUATION,
# restored to the character itself (space and "_.-" are handled separately).
_RESTORED = {"%7E": "~", "%3D": "=", "%3A": ":", "%2F": "/", "%3B": ";", "%2C": ",",
             "%28": "(", "%29": ")"}

SVG_URI_PREFIX = "data:image/svg+xml;utf8,"


def collapse_whitespace(text) -> Column:
    """Trim, and turn every run of Unicode white space (U+001C..U+001F included) into one space."""
    return F.trim(F.regexp_replace(_col(text), r"(?U)[\s\x1c-\x1f]+", " "))


def percent_encode(text) -> Column:
    """UTF-8 percent-encoding that keeps letters, digits and ``URI_SAFE_PUNCTUATION``.

    Spark's form encoder keeps letters, digits and ``.-*_`` and writes a space as
    ``+``.  A literal ``+`` is already ``%2B`` by then, so ``+`` can become a space
    again; ``*`` is escaped, and the escapes of the other kept characters are undone.
    """
    out = F.url_encode(_col(text))
    out = F.replace(out, F.lit("+"), F.lit(" "))
    out = F.replace(out, F.lit("*"), F.lit("%2A"))
    for escape, char in _RESTORED.items():
        out = F.replace(out, F.lit(escape), F.lit(char))
    return out


def svg_data_uri(svg) -> Column:
    """An inline ``data:`` URI of an SVG text, white space compacted first."""
    return F.concat(F.lit(SVG_URI_PREFIX), percent_encode(collapse_whitespace(svg)))
