"""Column expressions on text shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A null text has no words.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row.

    A lambda that indexes an outer array would otherwise compute that array
    again for each element once the optimizer has merged the projections.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of `text` in order; an empty array for null.

    Splitting at one literal character is several times faster than at a pattern.
    """
    spaced = F.coalesce(text, F.lit(""))
    for other in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def lines(text: Column) -> Column:
    """The lines of `text` (split at line feeds); an empty array for null."""
    return F.coalesce(F.split(text, "\n"), F.array().cast("array<string>"))


def has_word(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


def window_hashes(tokens: Column, width: int) -> Column:
    """A 64-bit hash of each run of `width` words, in order."""

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, width)]))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), windows)


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a `width`-word window that occurs twice or more.

    Window hashes are sorted with their positions, so repeats are neighbours; this
    takes n log n steps for a text of n words. Texts without a repeated window stop
    at a count of the distinct hashes.
    """
    none, reach = F.lit(0).cast("long"), F.lit(width).cast("long")

    def repeated(ordered: Column) -> Column:
        """Sorted starts of the windows whose hash a neighbour has too."""
        again = F.filter(ordered, lambda k, j: (k["hash"] == F.get(ordered, j - 1)["hash"]) | (k["hash"] == F.get(ordered, j + 1)["hash"]))
        return F.sort_array(F.transform(again, lambda k: k["at"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, j: F.least(reach, F.coalesce(F.get(starts, j + 1) - p, reach)))
        return F.aggregate(steps, none, lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        keyed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), none).otherwise(let(let(keyed, repeated), covered))

    return let(window_hashes(tokens, width), count)
