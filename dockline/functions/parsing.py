"""Parsing of the feed's text fields into typed values.

All functions return ``Column`` expressions, so they stay inside Spark's
generated code; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockline.spec import LABEL_FORMAT, LABEL_REGEX

# Day range of Spark's DATE type, 0001-01-01 to 9999-12-31, in days since
# 1970-01-01.
_MIN_DAY = -719162
_MAX_DAY = 2932896
_MS_PER_DAY = 86_400_000


def label_of(filename: Column) -> Column:
    """The file name with every ``.json`` removed: the snapshot label."""
    return F.replace(filename, F.lit(".json"), F.lit(""))


def format_label(ts: Column) -> Column:
    """A snapshot time as its file label, ``yyyy-MM-dd_HH-mm-ss``."""
    return F.date_format(ts, LABEL_FORMAT)


def snapshot_time(filename: Column, strict: bool = True) -> Column:
    """Snapshot time of a feed file name, ``yyyy-MM-dd_HH-mm-ss.json``.

    Only the last path segment counts, so landing-relative names such as
    ``zone_07/2024-01-05_13-00-00.json`` work too. Strict parsing fails the
    job on a name that does not fit; otherwise the result is NULL for such
    names.
    """
    label = label_of(F.regexp_extract(filename, r"([^/]*)$", 1))
    if strict:
        return F.to_timestamp_ntz(label, F.lit(LABEL_FORMAT))
    return F.try_to_timestamp(label, F.lit(LABEL_FORMAT)).cast("timestamp_ntz")


def path_snapshot_time(path: Column) -> Column:
    """Snapshot time of the last label found in a landing-relative path.

    Feed files carry the label in their own name; snapshot folders written
    by the sink carry it in a folder name. A path without a label fails.
    """
    label = F.regexp_extract(path, ".*" + LABEL_REGEX, 1)
    return F.to_timestamp_ntz(label, F.lit(LABEL_FORMAT))


def zoneless_timestamp(text: Column) -> Column:
    """An ISO-8601 string as a zoneless timestamp.

    A trailing ``Z`` or UTC offset is dropped without shifting the clock;
    text that is not a timestamp becomes NULL.
    """
    return text.try_cast("timestamp_ntz")


def strict_cast(text: Column, to: str, what: str) -> Column:
    """Cast ``text`` to ``to``; a non-NULL value that does not cast fails the job.

    This does not depend on the session's ANSI setting.
    """
    message = F.concat(F.lit(f"cannot cast {what} value '"),
                       F.coalesce(text, F.lit("")), F.lit(f"' to {to}"))
    return F.coalesce(
        text.try_cast(to),
        F.when(text.isNotNull(), F.raise_error(message)).cast(to),
    )


def feed_date(text: Column) -> Column:
    """Install and removal dates: ISO ``yyyy-MM-dd`` or epoch milliseconds.

    All-digit text is the UTC calendar day of that many milliseconds after
    1970-01-01. Anything else (empty text, junk, impossible dates, days out
    of range) is NULL. Whitespace is not trimmed.
    """
    millis = text.try_cast("bigint")
    days = F.floor(millis / F.lit(_MS_PER_DAY))
    epoch_day = F.when(
        days.between(_MIN_DAY, _MAX_DAY),
        F.date_from_unix_date(days.cast("int")),
    )
    iso = F.try_to_date(text, "yyyy-MM-dd")
    return (
        F.when(text.rlike(r"\A[0-9]+\z"), epoch_day)
        .when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso)
    )
