"""Document fingerprints from closed syncmers of words.

A run of ``k`` words is an anchor when the smallest hash among its inner runs
of ``s`` words lies at one of its edges.  Whether a run is an anchor depends on
its own words alone, so the same passage gives the same anchors wherever it
stands, and an edit changes only the anchors it touches.  A document's
fingerprint keeps the smallest anchor hashes up to a fixed number, which makes
its length independent of the text's and its overlap with another fingerprint
an estimate of the texts' overlap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agroweather.llm.columns import let, words_of

# Words longer than this count as several, so text written without spaces has
# anchors too.
LONGEST_WORD = 24
WORD_PIECE = r"[^\x20\x09-\x0D]{1,%d}" % LONGEST_WORD
KEPT = 128


def _run_hashes(items: Column, length: int) -> Column:
    """The hash of each run of ``length`` items."""
    starts = F.sequence(F.lit(0), F.size(items) - length)
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(items, i + p) for p in range(length)]))


def syncmers(text: Column, k: int = 4, s: int = 2) -> Column:
    """The anchors of a text in order, as structs of ``position`` (number of
    words before it) and ``hash``.  A text of fewer than ``k`` words is one
    anchor as a whole; an empty or NULL text has none."""
    if not 0 < s < k:
        raise ValueError("s must be positive and smaller than k")
    inner_runs = k - s + 1

    def anchors(words: Column) -> Column:
        hashes = F.transform(words, lambda w: F.xxhash64(w))
        return let(hashes, lambda each: let(_run_hashes(each, s), chosen))

    def chosen(inner: Column) -> Column:
        def at_edge(i: Column) -> Column:
            sides = F.least(F.get(inner, i), F.get(inner, i + inner_runs - 1))
            middle = [F.get(inner, i + j) for j in range(1, inner_runs - 1)]
            return sides <= (F.least(*middle) if len(middle) > 1 else middle[0]) if middle else F.lit(True)

        # Every s-th inner run and the last one cover all words of the run.
        places = sorted({*range(0, inner_runs, s), inner_runs - 1})
        starts = F.filter(F.sequence(F.lit(0), F.size(inner) - inner_runs), at_edge)
        return F.transform(starts, lambda i: F.struct(
            i.alias("position"), F.xxhash64(*[F.get(inner, i + p) for p in places]).alias("hash")))

    whole = lambda words: F.array(F.struct(F.lit(0).alias("position"),
                                           F.xxhash64(F.array_join(words, " ")).alias("hash")))
    none = F.array().cast("array<struct<position:int,hash:bigint>>")
    return let(words_of(text, WORD_PIECE), lambda words: F.when(F.size(words) == 0, none)
               .when(F.size(words) < k, whole(words)).otherwise(anchors(words)))


def fingerprint(text: Column, k: int = 4, s: int = 2, kept: int = KEPT) -> Column:
    """The ``kept`` smallest distinct anchor hashes in rising order, each cut
    to 32 bits; all of them when there are fewer."""
    short = F.transform(syncmers(text, k, s), lambda a: F.shiftright(a["hash"], 32).cast("int"))
    return F.slice(F.sort_array(F.array_distinct(short)), 1, kept)


def as_text(prints: Column) -> Column:
    """A fingerprint as text, eight hexadecimal digits for each hash; empty
    for a text without words."""
    return F.array_join(F.transform(prints, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(left: Column, right: Column, kept: int = KEPT) -> Column:
    """Estimated share of anchors two texts have in common: twice the shared
    ones over the sum of both, from 0 to 1.  1 when neither has any."""

    def share(union: Column) -> Column:
        both = F.size(F.array_intersect(F.array_intersect(union, left), right))
        jaccard = both / F.size(union)
        return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(2 * jaccard / (1 + jaccard))

    return let(F.slice(F.sort_array(F.array_union(left, right)), 1, kept), share)
