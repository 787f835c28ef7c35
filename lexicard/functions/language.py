"""Language labels of translations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten languages the card API translates into, as it spells them.
CANONICAL_LANGUAGES = [
    "German", "French", "Italian", "Spanish", "Portuguese (Brazil)", "Japanese",
    "Chinese Simplified", "Chinese Traditional", "Russian", "Korean",
]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_fold(col: Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept as is."""
    return F.translate(col, _UPPER, _LOWER)


def canonical_language(raw: Column | str) -> Column:
    """The canonical name a stored spelling stands for, or NULL.

    Leading and trailing ASCII spaces are removed and ASCII case is ignored,
    so 'german', 'German ' and 'GERMAN' all give 'German'.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    key = ascii_fold(F.regexp_replace(c, r"^ +| +$", ""))
    lookup = F.create_map(*[x for name in CANONICAL_LANGUAGES
                            for x in (F.lit(name.lower()), F.lit(name))])
    return F.element_at(lookup, key)
