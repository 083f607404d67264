"""Column expressions shared by the jobs. All of them run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event timestamps: date and time with an optional fraction, a space or 'T'
# between them and an optional trailing 'Z'. The text carries no zone and is
# read as UTC.
EVENT_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"


def channels(type_col: Column) -> Column:
    """Channels of a pixel type (type / 8 + 1) for the known types, else null."""
    return F.when(type_col.isin(0, 16, 24), F.shiftright(type_col, 3) + 1).cast("int")


def expected_bytes(rows: Column, cols: Column, type_col: Column) -> Column:
    """rows * cols * channels as a 64-bit integer, null where it does not fit one."""
    return F.try_multiply(rows.cast("bigint") * cols.cast("bigint"), channels(type_col).cast("bigint"))


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch, rounded down (also before 1970)."""
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(1000))) / 1000).cast("bigint")


def parse_event_ts(text: Column) -> Column:
    """Event timestamp text as a UTC timestamp, null when it is not a date-time.

    The text is given an explicit 'Z' so that the session time zone plays no
    part.
    """
    core = F.regexp_replace(text, "Z$", "")
    return F.when(
        text.rlike(EVENT_TS_PATTERN),
        F.concat(F.regexp_replace(core, "T", " "), F.lit("Z")).try_cast("timestamp"),
    )


def millis_text(ms: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSS' of epoch milliseconds, in UTC."""
    # A zone-free timestamp cast to text keeps its wall-clock time; date_format
    # would take it through the session time zone.
    start = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    text = F.timestamp_add("MILLISECOND", ms, start).cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0"))


def short_millis_text(ms: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.f' in UTC with trailing zeros of the fraction dropped.

    At least one fraction digit is kept: '.0', '.12', '.345'.
    """
    trimmed = F.regexp_replace(millis_text(ms), "0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def split_list(text: Column) -> Column:
    """Comma-separated list with trailing empty items dropped and items trimmed.

    Null text gives null, and text of commas only an empty list.
    """
    items = F.split(F.regexp_replace(text, ",+$", ""), ",", -1)
    return F.when(text.rlike("^,+$"), F.array().cast("array<string>")).otherwise(F.transform(items, lambda s: F.trim(s)))


def list_size(text: Column) -> Column:
    """Number of items of a comma-separated list, null for null text."""
    return F.when(text.isNotNull(), F.size(split_list(text))).cast("int")


def safe_name(text: Column) -> Column:
    """Percent-encode every character other than ASCII letters, digits, '-', '_', '.'.

    ``url_encode`` leaves '*' alone and writes a space as '+', so both are
    fixed up; a literal '+' is already '%2B' by then.
    """
    enc = F.url_encode(text)
    return F.replace(F.replace(enc, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A"))


def snapshot_name(camera_id: Column, ts_ms: Column) -> Column:
    """'<camera id>-T-<epoch ms>.png' with the id made safe for a file name."""
    return F.concat(safe_name(camera_id), F.lit("-T-"), ts_ms.cast("string"), F.lit(".png"))
