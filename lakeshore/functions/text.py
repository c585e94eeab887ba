"""Text expressions, all native Spark functions so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions.columns import col_of

# Unicode white space as Python's str.strip understands it: the Unicode White_Space
# property plus the four ASCII information separators (U+001C..U+001F).
WHITE_SPACE_CLASS = r"[\s\x1c-\x1f]"
_OUTER_WHITE_SPACE = rf"(?U)^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
_WHITE_SPACE_RUN = rf"(?U){WHITE_SPACE_CLASS}+"
# A private-use character that marks word starts for title casing; it never occurs in text.
_WORD_MARK = "\ue000"


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    ``trim`` only removes ASCII spaces, so tabs and non-breaking spaces would survive it.
    """
    return F.regexp_replace(col_of(c), _OUTER_WHITE_SPACE, "")


def normalise_key(c: Column | str) -> Column:
    """Strip and lower-case text used as a matching key; empty results become null."""
    s = F.lower(strip_text(c))
    return F.when(s != "", s)


def blank_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def title_text(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``'ac/dc'`` gives ``'Ac/Dc'``, where ``initcap`` alone would give ``'Ac/dc'``, because
    ``initcap`` starts words only after a space. A marker and a space are put after every
    non-letter, so each run of letters starts a word for ``initcap``, and the markers are
    removed again. Only native string functions are used, so the expression stays inside
    whole-stage code generation.
    """
    c = col_of(c)
    marked = F.regexp_replace(c, r"(\P{L})", "$1" + _WORD_MARK + " ")
    return F.regexp_replace(F.initcap(marked), _WORD_MARK + " ", "")


def split_words(c: Column | str) -> Column:
    """Pieces of text between runs of Unicode white space, without empty pieces."""
    stripped = strip_text(c)
    return F.when(stripped != "", F.split(stripped, _WHITE_SPACE_RUN))


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), r"[^0-9]", "")


def whole_number_text_to_long(c: Column | str) -> Column:
    """Parse integers written as float text (``'12.0'``) into a long; anything else gives null.

    ``try_cast('12.0' AS BIGINT)`` is null, so the text goes through a wide decimal first and
    only whole values within the long range survive. That decimal rounds, so digits behind
    the point are also looked for in the text.
    """
    text = col_of(c).cast("string")
    d = text.try_cast("decimal(38,8)")
    whole = text.rlike("[eE]") | ~text.rlike(r"\.[0-9]*[1-9]")
    return F.when((d == F.floor(d)) & whole, d.try_cast("bigint"))


def float_text(c: Column | str) -> Column:
    """An integer written the way a float-typed writer does: decimal digits and ``.0``."""
    c = col_of(c)
    return F.when(c.isNotNull(), F.concat(c.cast("string"), F.lit(".0")))
