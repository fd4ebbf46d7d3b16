"""Case- and accent-folding for matching and search.

Folded text -- lower case, precomposed Latin letters replaced by their
base letter, combining accents removed (vowel signs of other scripts stay) -- is the key for case- and
accent-insensitive equality, joins, ordering and LIKE patterns.  The
letter table is generated from Unicode decompositions.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _latin_fold_table() -> tuple[str, str]:
    src, dst = [], []
    for cp in range(0x00C0, 0x2000):
        ch = chr(cp)
        if ch != ch.lower():
            continue
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_SRC, _DST = _latin_fold_table()


def fold(c: Column) -> Column:
    """Lower-case, accent-free form of a text column."""
    return F.regexp_replace(F.translate(F.lower(c), _SRC, _DST), r"[\u0300-\u036f]+", "")
