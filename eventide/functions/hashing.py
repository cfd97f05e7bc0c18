"""Java's 32-bit ``String.hashCode`` as a SQL function.

``h = 31*h + c`` over the UTF-16 code units, wrapping at 2^32 and read as a
signed int.  Spark's own ``hash`` is Murmur3, a different function, so the
value is computed from the UTF-16BE encoding with a SQL lambda; it stays in
the JVM and is registered so SQL callers can use it by name.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

STRING_HASH_FUNCTION = "java_string_hash"

STRING_HASH_BODY = """
    CASE WHEN s IS NULL THEN NULL ELSE CAST(
      aggregate(
        sequence(0, octet_length(encode(s, 'UTF-16BE')) DIV 2),
        CAST(0 AS BIGINT),
        (h, i) -> CASE WHEN i = 0 THEN h ELSE pmod(h * 31 + CAST(conv(hex(substring(
            encode(s, 'UTF-16BE'), 2 * i - 1, 2)), 16, 10) AS BIGINT), 4294967296) END,
        h -> CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END)
      AS INT) END
"""


def register_string_hash(spark: SparkSession, name: str = STRING_HASH_FUNCTION) -> str:
    """Register ``name(s STRING) RETURNS INT`` for SQL use; returns the name."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
              f"RETURN {STRING_HASH_BODY}")
    return name


def string_hash(col: Column) -> Column:
    """The same hash as a column expression (no registration needed)."""
    utf16 = F.encode(col, "UTF-16BE")
    units = F.octet_length(utf16) / 2

    def fold(h, i):
        unit = F.conv(F.hex(F.substr(utf16, i * 2 - 1, F.lit(2))), 16, 10).cast("bigint")
        return F.when(i == 0, h).otherwise(F.pmod(h * 31 + unit, F.lit(4294967296)))

    folded = F.aggregate(F.sequence(F.lit(0), units.cast("int")), F.lit(0).cast("bigint"), fold,
                         lambda h: F.when(h >= 2147483648, h - 4294967296).otherwise(h))
    return F.when(col.isNotNull(), folded.cast("int"))
