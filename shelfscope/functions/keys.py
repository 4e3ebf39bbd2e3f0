"""Keys that compare equal ignoring letter case and accents.

Catalog keys (product ids, category and company names) are equal if they are
equal after Unicode case folding and without combining marks: ``Sony``, ``SONY``
and ``Söny`` are one key, ``Łódz`` and ``Lodz`` are two.  A folded key is a plain
string made by built-in functions, so joins and groupings on it can hash.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _bare(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))


@cache
def _folding() -> tuple[str, str, dict[str, str]]:
    """Characters and what each folds to, then characters that fold to several.

    Combining marks stand last and have no counterpart, which removes them.
    Hangul syllables (U+AC00 on) have neither case nor accents.
    """
    single, several, marks = {}, {}, []
    for c in map(chr, [*range(0x41, 0x5B), *range(0x80, 0xAC00), *range(0xF900, 0x10000)]):
        folded = _bare(_bare(c).casefold())
        if not folded:
            marks.append(c)
        elif len(folded) > len(_bare(c)):
            several[c] = folded
        elif len(folded) > 1:
            continue  # a composed vowel sign: neither case nor accent
        elif folded != c:
            single[c] = folded
    return "".join([*single, *marks]), "".join(single.values()), several


def fold(col: str | Column) -> Column:
    """The key of ``col`` under case- and accent-insensitive comparison."""
    text = F.col(col) if isinstance(col, str) else col
    letters, folded, several = _folding()
    wide = text
    for character, spelled in several.items():
        wide = F.replace(wide, F.lit(character), F.lit(spelled))
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(wide, letters, folded)).otherwise(F.lower(text))


def same_key(left: str | Column, right: str | Column) -> Column:
    """Join condition: two keys are equal ignoring case and accents."""
    return fold(left) == fold(right)
