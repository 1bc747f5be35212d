"""Clustering keys for spelling variants.

Two keys group spellings that a person would call the same value:

* the token fingerprint: lower-case, accents folded, punctuation deleted, the
  distinct white-space separated tokens sorted and joined by one space;
* the character-bigram key: lower-case, accents folded, everything but letters
  and digits deleted, the distinct two-character substrings sorted and
  concatenated. It catches inserted or removed spaces.

Both are pure Column expressions (``translate``, ``regexp_replace``, array
functions), so key computation is vectorised and needs no Python UDF.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadworthy.functions.text import col_of


def _accent_table(first: int = 0x00C0, last: int = 0x1EFF) -> tuple[str, str]:
    """Accented Latin letters and their base letters, built by rule.

    A letter up to the Latin Extended Additional block (U+1EFF) folds to the first character of its canonical decomposition when that is an ASCII
    letter (ä -> a, É -> E, š -> s). Letters without such a decomposition,
    like ø or ß, are left alone.
    """
    src, dst = [], []
    for cp in range(first, last + 1):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, ACCENT_BASES = _accent_table()


def fold_accents(c: str | Column) -> Column:
    return F.translate(col_of(c), ACCENTED, ACCENT_BASES)


def fingerprint_key(c: str | Column) -> Column:
    """Token fingerprint: 'Škoda  octavia-RS' and 'OCTAVIA RS SKODA' share one key."""
    cleaned = F.regexp_replace(fold_accents(F.lower(col_of(c))), r"(?U)[^\p{L}\p{N}\s]", "")
    tokens = F.filter(F.split(cleaned, r"(?U)\s+"), lambda t: t != F.lit(""))
    return F.array_join(F.array_sort(F.array_distinct(tokens)), " ")


def bigram_key(c: str | Column, n: int = 2) -> Column:
    """Sorted distinct character n-grams of the letters and digits; a shorter text keys itself."""
    s = F.regexp_replace(fold_accents(F.lower(col_of(c))), r"(?U)[^\p{L}\p{N}]", "")
    grams = F.transform(
        F.sequence(F.lit(1), F.length(s) - F.lit(n - 1)),
        lambda i: F.substring(s, i, n),
    )
    # sequence(1, 0) would count down, so short texts take the first branch.
    return F.when(F.length(s) < F.lit(n), s).otherwise(
        F.array_join(F.array_sort(F.array_distinct(grams)), "")
    )
