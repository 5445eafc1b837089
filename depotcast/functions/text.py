"""Expressions for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, format_string, lit

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def stripped(column: str) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty.

    Nearly all values start and end with a visible ASCII character. A fast path that checks those
    two bytes is several times cheaper than trimming every value.
    """
    quoted_col = f"`{column}`"
    return expr(f"""
        CASE WHEN {quoted_col} >= '!' AND {quoted_col} <= '~'
              AND substring(binary({quoted_col}), -1) BETWEEN binary('!') AND binary('~')
             THEN {quoted_col}
             ELSE nullif(btrim({quoted_col}, '{WHITESPACE}'), '')
        END
        """)


def padded_key(prefix: str, ordinal: Column, width: int) -> Column:
    """Build a zero-padded key such as ``SKU-007``. Ordinals over `width` digits aren't truncated."""
    return concat(lit(prefix), format_string(f"-%0{width}d", ordinal))
