"""Column expressions shared by the text operators: words of a text, and hashes of word windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once.

    A column that a lambda refers to is otherwise computed again for each
    element that the lambda sees.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column, between: str = BETWEEN_WORDS, ends: str | None = BLANKS) -> Column:
    """The words of a text as an array; empty for a null text.

    ``between`` is the pattern that parts words.  ``ends`` lists the same
    characters, to trim them off first; with None, texts that begin or end
    with a separator are trimmed by the pattern.
    """
    text = F.coalesce(text, F.lit(""))
    text = F.btrim(text, F.lit(ends)) if ends else F.regexp_replace(text, f"^{between}|{between}$", "")
    return F.when(text != "", F.split(text, between)).otherwise(F.array().cast("array<string>"))


def window_hashes(words: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` words, in order; empty if there are fewer words.

    A run's hash combines those of the two shorter runs that begin and end it,
    so the work for a word grows with the logarithm of the width.
    """
    def longer(runs: Column, step: int) -> Column:
        return let(runs, lambda r: F.transform(r, lambda h, i: F.xxhash64(h, F.get(r, i + step))))

    runs, reach = F.transform(words, lambda w: F.xxhash64(w)), 1
    while reach < width:
        step = min(reach, width - reach)
        runs, reach = longer(runs, step), reach + step
    return let(runs, lambda r: F.slice(r, 1, F.greatest(F.size(r) - width + 1, F.lit(0))))
