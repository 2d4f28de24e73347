"""String expressions with JVM ``String`` semantics.

The collector logs were written for JVM consumers, so field splitting,
trimming and lengths follow ``java.lang.String`` rules. Spark's built-ins
differ in small ways (``split`` keeps trailing empty fields, ``trim`` strips
only spaces, ``length`` counts code points); these helpers close the gap with
built-in expressions only, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to and including U+0020, the set JVM String.trim() removes.
_CONTROL_CHARS = "".join(chr(i) for i in range(0x21))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_split(c, sep: str) -> Column:
    """Split on a literal separator, dropping trailing empty fields.

    Matches ``String.split(sep)``: ``""`` gives ``[""]``, a value made only
    of separators gives ``[]``, inner and leading empty fields are kept.
    """
    c = _col(c)
    quoted = re.escape(sep)
    if len(sep) == 1:
        # rtrim looks only at the end of the text; a regex would scan it all.
        stripped = F.rtrim(c, F.lit(sep))
    else:
        stripped = F.regexp_replace(c, f"(?:{quoted})+\\z", "")
    return (F.when(c.isNull(), F.lit(None))
            .when((stripped == "") & (c != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted, -1)))


def split_words(c) -> Column:
    """Space-separated tokens with JVM split rules (empty tokens are words)."""
    return jvm_split(c, " ")


def trim_controls(c) -> Column:
    """Trim characters up to U+0020 from both ends, as ``String.trim()``."""
    return F.btrim(_col(c), F.lit(_CONTROL_CHARS))


def utf16_length(c) -> Column:
    """Length in UTF-16 code units; a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("long")


# Text removed from reported app fields, in the order it is removed: a newline,
# a TAB, then the five literal characters \p{C} (a regex class sent as text).
SCRUB_LITERALS = ("\n", "\t", "\\p{C}")
# Inventory rows only drop newlines and TABs.
LINE_BREAK_LITERALS = ("\n", "\t")


def scrub(c, literals=SCRUB_LITERALS, control_chars: bool = False) -> Column:
    """Remove each literal in turn (null stays null).

    With ``control_chars=True`` every Unicode control/format character is
    removed as well, which is what the literal ``\\p{C}`` was meant to do.
    """
    out = _col(c)
    for lit in literals:
        out = F.replace(out, F.lit(lit), F.lit(""))
    if control_chars:
        out = F.regexp_replace(out, r"\p{C}", "")
    return out


def text_or_null(c) -> Column:
    """Render a value as JVM string concatenation does: null becomes 'null'."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def row_to_map(*cols: str) -> Column:
    """Named columns as a name-to-text map (values cast to string, nulls kept)."""
    parts = []
    for c in cols:
        parts += [F.lit(c), F.col(c).cast("string")]
    return F.create_map(*parts)
