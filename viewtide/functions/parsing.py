"""Strict string parsers. Invalid input returns null instead of raising or being coerced."""

import uuid
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The API's subset of ISO 8601 durations: the pattern, designators and seconds per unit.
DURATION_PATTERN = r"\AP(\d+D)?T(\d+H)?(\d+M)?(\d+S)?\z"
DURATION_LETTERS = "PDTHMS"
DURATION_UNITS = {"D": 86400, "H": 3600, "M": 60, "S": 1}

COUNTER_PATTERN = r"\A\s*[+-]?\d+\s*\z"

# RFC 3339 dates and timestamps. The patterns check the format; the cast rejects invalid dates.
_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
DATE_PATTERN = rf"\A{_DAY}\z"
INSTANT_PATTERN = rf"\A{_DAY}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})\z"

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark stops reading after the first JSON value and ignores trailing content. To detect this, a
# sentinel object is appended before parsing; the input is well-formed if the parser reaches it.
# The key is random so that it cannot collide with any input.
END_SENTINEL_KEY = f"_end_{uuid.uuid4().hex}"
END_SENTINEL_JSON = f'{{"{END_SENTINEL_KEY}":true}}'


def parse_duration(text: Column) -> Column:
    """Parse ``P[nD]T[nH][nM][nS]`` into seconds; null for other formats or on 64-bit overflow."""

    def to_seconds(unit: str) -> Column:
        # Splitting on designators is several times faster than one regex per unit.
        digits = F.substring_index(text, unit, 1)
        for designator in DURATION_LETTERS.partition(unit)[0]:
            digits = F.substring_index(digits, designator, -1)
        amount = F.when(text.contains(unit), digits.try_cast("long")).otherwise(0)
        return F.try_multiply(amount, F.lit(DURATION_UNITS[unit]))

    return F.when(
        text.rlike(DURATION_PATTERN), reduce(F.try_add, map(to_seconds, DURATION_UNITS))
    )


def parse_counter(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign and whitespace padding."""
    number = text.try_cast("long")
    # The cast alone would also trim control characters. Values that round-trip skip the regex.
    return F.when((number.cast("string") == text) | text.rlike(COUNTER_PATTERN), number)


def parse_instant(text: Column) -> Column:
    """Parse an RFC 3339 timestamp. The UTC offset is required."""
    return F.when(text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def overflows_int(number: Column) -> Column:
    """Check whether a number is non-null and outside the signed 32-bit integer range."""
    return number.isNotNull() & ~number.between(-(2**31), 2**31 - 1)
