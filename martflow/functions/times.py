"""Parse timestamps from strings. Results are ``timestamp_ntz``, so the session time zone has no effect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions.names import column

_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def to_timestamp(text: Column | str, fmt: str | None = None) -> Column:
    """Parse a timestamp in format ``fmt`` (ISO by default). Nulls are preserved; unparseable values fail the job."""
    text = column(text)
    parsed = (
        text.try_cast("timestamp_ntz")
        if fmt is None
        else F.to_timestamp_ntz(text, F.lit(fmt))
    )
    parse_error = F.raise_error(
        F.concat(F.lit("unreadable time: '"), text.cast("string"), F.lit("'"))
    )
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def real_time(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for other formats and invalid dates or times."""
    return F.when(
        column(text).rlike(_TIMESTAMP_PATTERN), column(text).try_cast("timestamp_ntz")
    )
