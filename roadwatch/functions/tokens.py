"""Word tokens for search.

A text is lower-cased (Unicode) and split into maximal runs of letters, digits and
underscores, which may be joined by a single apostrophe or period (``o'higgins``,
``av.grecia``). Accents are not folded, so ``nandu`` and ``ñandú`` are different words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers match a text of any length without using the stack.
TOKEN_PATTERN = r"[\p{L}\p{N}_]++(?:['.][\p{L}\p{N}_]++)*+"


def tokens(text: Column) -> Column:
    """Array of the text's word tokens, in order and with repeats; null for null."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
