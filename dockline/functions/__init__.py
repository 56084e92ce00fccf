"""Column expressions used across the library."""

from dockline.functions.parsing import (
    feed_date,
    format_label,
    label_of,
    snapshot_time,
    strict_cast,
    zoneless_timestamp,
)
