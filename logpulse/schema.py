"""Fixed schemas and constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Separator between lines packed into one message: space, two pipes, space.
SEP = " || "
# The same separator as a Java regular expression, for split().
SEP_PATTERN = r" \|\| "

# Weekday names as date_format(..., "E") writes them, in report order.
WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# The 29 characters Python's str.isspace() accepts; the publisher strips
# them from both ends of every line: TAB, LF, VT, FF, CR, U+001C-U+001F,
# space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Layout of the log time inside square brackets.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# End-of-file marker message sent after each published file.
END_MARKER_KEY = b"Stop"
END_MARKER_VALUE = b"Bye...."

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_size", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
    ]
)
REQUEST_COLUMNS = [f.name for f in REQUEST_SCHEMA.fields]

# Rows as a topic reader returns them (the Kafka source's column layout).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
