"""Column expressions used by staging, loading and the marts.

Every function returns a built-in Spark ``Column`` so the work stays inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from conflux.providers import UNMAPPED_LOWER

HEX = "[0-9A-Fa-f]"
# A UUID: 32 hex digits, any case, with the 8-4-4-4-12 hyphens present or left out.
UUID_PATTERN = f"^{HEX}{{8}}-?{HEX}{{4}}-?{HEX}{{4}}-?{HEX}{{4}}-?{HEX}{{12}}\\z"
# An optionally signed decimal integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A zone-less timestamp as the exports write it, optionally with a fraction of a second.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
# Accepted spellings of a boolean field, compared case-insensitively.
TRUE_WORDS = ("true", "t", "yes", "on", "1")
FALSE_WORDS = ("false", "f", "no", "off", "0")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uuid_key(c: Column | str) -> Column:
    """UUID text as compared and stored: lower case. NULL stays NULL."""
    return F.lower(col_of(c))


def canonical_uuid(c: Column | str) -> Column:
    """Lower-case 8-4-4-4-12 text of a UUID written with or without hyphens.

    Values that are not UUIDs are returned lower-cased and otherwise unchanged, so the
    caller can validate them separately.
    """
    c = col_of(c)
    digits = F.lower(F.regexp_replace(c, "-", ""))
    formatted = F.concat_ws(
        "-",
        F.substring(digits, 1, 8),
        F.substring(digits, 9, 4),
        F.substring(digits, 13, 4),
        F.substring(digits, 17, 4),
        F.substring(digits, 21, 12),
    )
    return F.when(c.rlike(UUID_PATTERN), formatted).otherwise(F.lower(c))


def normalize_status(c: Column | str, status_map: Mapping[str, str], unmapped: str) -> Column:
    """Map a processor's own status word to the conformed one.

    Matching is exact and case-sensitive. Other words stay unchanged, or are lower-cased
    when ``unmapped`` is ``"lower"``; NULL stays NULL.
    """
    c = col_of(c)
    fallback = F.lower(c) if unmapped == UNMAPPED_LOWER else c
    expr = None
    for raw_word, conformed in status_map.items():
        cond = c == F.lit(raw_word)
        expr = F.when(cond, F.lit(conformed)) if expr is None else expr.when(cond, F.lit(conformed))
    return fallback if expr is None else expr.otherwise(fallback)


def is_mapped_status(c: Column | str, status_map: Mapping[str, str]) -> Column:
    """True when the raw word is one of the processor's mapped words (exact case)."""
    return col_of(c).isin(list(status_map))


# JSON text up to and including its next number; \\G starts where the last match ended, never inside a string.
_UP_TO_NUMBER = r'''\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'''
# Numbers that the JSON parser would write differently, such as 1.50 and 1e3.
_REWRITTEN_NUMBER = r"-0|[0-9][.eE]"
# A private-use character that marks a number kept as text.
_NUMBER_MARK = "\ue000"


def json_text(c: Column | str, key: str) -> Column:
    """Text of a top-level key of a JSON object.

    A string comes back without quotes, a number as written, a nested value as compact
    JSON. A missing key, a JSON null, a non-object document or NULL input gives NULL. When
    the key repeats, the last value wins.

    The parser reads a fraction as a floating-point number and drops how it was written. So
    in documents that may hold one, numbers are first turned into marked strings.
    """
    c = col_of(c)
    kept = F.when(c.rlike(_REWRITTEN_NUMBER), F.regexp_replace(c, _UP_TO_NUMBER, f'$1"{_NUMBER_MARK}$2"')).otherwise(c)
    value = F.from_json(kept, f"`{key}` STRING").getField(key)
    marked = value.contains(_NUMBER_MARK)
    return F.when(marked, F.regexp_replace(value, f'^{_NUMBER_MARK}|"{_NUMBER_MARK}([^"]*)"', "$1")).otherwise(value)


def widen_amount(c: Column | str) -> Column:
    """Amounts in minor units, widened to 64 bits without scaling."""
    return col_of(c).cast("bigint")


def date_parts(c: Column | str) -> dict[str, Column]:
    """Calendar year, month and day of a zone-less timestamp; no zone shift is applied."""
    c = col_of(c)
    return {
        "year": F.year(c).cast("int"),
        "month": F.month(c).cast("int"),
        "day": F.dayofmonth(c).cast("int"),
    }


def build_time(as_of: dt.datetime | None = None) -> Column:
    """The timestamp stamped on dimension rows: the query start time, or ``as_of`` (UTC unless it names a zone)."""
    if as_of is None:
        return F.current_timestamp()
    # Without a zone, Python would read the time in the zone of this process.
    return F.lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def random_id() -> Column:
    """A random version-4 UUID per row."""
    return F.expr("uuid()")


def stable_id(*natural_key: Column | str) -> Column:
    """A UUID-shaped id derived from the natural key, identical on every rebuild."""
    digest = F.md5(F.concat_ws(":", *[col_of(k) for k in natural_key]))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def parse_boolean(c: Column | str) -> Column:
    """Boolean from the accepted spellings; anything else (or NULL) gives NULL."""
    w = F.lower(col_of(c))
    return F.when(w.isin(*TRUE_WORDS), F.lit(True)).when(w.isin(*FALSE_WORDS), F.lit(False))
