"""Parse price histories downloaded as CSV text, with one file per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.sources.tables import BAR_VALUES

HEADER_START = "Date,"

# Valid field formats. Spark's casts alone would also accept padding, NaN and exponents.
TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d"
NUMBER_PATTERN = r"(?:-?\d+(?:\.\d+)?)?"
VOLUME_PATTERN = r"\d{0,18}"
VALUE_PATTERNS = dict.fromkeys(BAR_VALUES, NUMBER_PATTERN) | {"volume": VOLUME_PATTERN}


def parse_histories(files: DataFrame) -> DataFrame:
    """Parse each file's ``body`` into one row per data line.

    Valid rows have ``ts``, the seven bar values and a null ``reason``. Invalid rows have the first
    validation error in ``reason`` and the raw text in ``line``. Headers and empty lines are
    skipped.
    """
    raw_ts = F.get("fields", 0)
    ts = F.when(_matches(raw_ts, TIME_PATTERN), raw_ts.try_cast("timestamp"))
    values = {
        name: F.get("fields", position).try_cast(
            "long" if name == "volume" else "double"
        )
        for position, name in enumerate(BAR_VALUES, start=1)
    }
    return (
        _explode_data_lines(files)
        .withColumn("fields", F.split("line", ","))
        .withColumn("ts", ts)
        .withColumns({**values, "reason": _rejection_reason()})
        .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        .drop("fields")
    )


def _explode_data_lines(files: DataFrame) -> DataFrame:
    text, line = F.col("text"), F.col("line")
    return (
        files.select(
            "file_id",
            "symbol",
            F.posexplode(F.split("body", "\n")).alias("pos", "text"),
        )
        .select(
            "file_id",
            (F.col("pos") + 1).alias("line_no"),
            "symbol",
            F.left(text, F.length(text) - text.endswith("\r").cast("int")).alias(
                "line"
            ),
        )
        .filter((line != "") & ~line.startswith(HEADER_START))
    )


def _rejection_reason() -> Column:
    """Return a line's first validation error, or null if it is valid.

    Most lines match a single full-line regex; only the rest are validated field by field.
    """
    line_pattern = ",".join([TIME_PATTERN, *VALUE_PATTERNS.values()])
    reason = (
        F.when(F.size("fields") != 1 + len(BAR_VALUES), "wrong number of fields")
        .when(F.col("ts").isNull(), "bad date")
        .when(_matches(F.col("line"), line_pattern), None)
    )
    for position, (name, pattern) in enumerate(VALUE_PATTERNS.items(), start=1):
        reason = reason.when(
            ~_matches(F.get("fields", position), pattern), f"bad {name}"
        )
    return reason


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
