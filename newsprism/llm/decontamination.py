"""Benchmark passages in training documents, found by spaced seeds.

A seed is the hash of the words at a few fixed places of a short window; the
words between them may differ, so a passage is still met when some of its words
were replaced. Around each seed that a document shares with a benchmark item,
the item is laid over the document and compared word by word.

Words are runs of anything but white space, a-z and A-Z alike. Null and empty
texts, and items shorter than ``SHORTEST`` words, match nothing. Repeated rows
are reported once. All work is done by DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places of the words that count, by mask.
MASKS = ((0, 1, 3, 6), (0, 2, 3, 7))
SHORTEST = 8
#: Words of an item that are compared at once, and how many of them must agree.
WINDOW, AGREEING = 13, 10
#: Longer items are compared in pieces of so many words, which overlap so that each window lies in one.
PIECE = 64
#: Seeds of benchmark items that are looked up in one pass over the documents; more take more passes.
SEEDS_AT_ONCE = 50_000
#: Bits of the table that sorts out most other seeds before any row is spread out.
TABLE_BITS = 21

_WHITE = r"[\x20\x09-\x0D]+"


def word_codes(text: Column) -> Column:
    """Hashes of the words, in order."""
    words = F.filter(F.split(F.lower(text), _WHITE), lambda w: w != "")
    return F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w))


def _seeds(codes: Column, mask: int) -> Column:
    """The seed at every place; null where the window passes the end."""
    def at(k: Column) -> Column:
        picked = [F.get(codes, k + step) for step in MASKS[mask]]
        return F.when(picked[-1].isNotNull(), F.xxhash64(F.lit(mask), *picked))

    return F.transform(codes, lambda _, k: at(k))


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, however often the result uses it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def _membership(known: Iterable[int]) -> Callable[[Column], Column]:
    """A test that every known seed passes, and about one in a thousand others."""
    words = [0] * (1 << TABLE_BITS - 6)
    for seed in known:
        for place in (seed, seed >> 32):
            place &= (1 << TABLE_BITS) - 1
            words[place >> 6] |= 1 << (place & 63)
    table = F.split(F.lit(",".join(str(w - (1 << 64) if w >> 63 else w) for w in words)), ",").cast("array<bigint>")

    def test(seed: Column) -> Column:
        places = [p.bitwiseAND((1 << TABLE_BITS) - 1).cast("int") for p in (seed, F.shiftright(seed, 32))]
        bits = [F.getbit(F.get(table, F.shiftright(p, 6)), p.bitwiseAND(63)) for p in places]
        return (bits[0] == 1) & (bits[1] == 1)

    return test


def _around(place: Column) -> Column:
    """First word of a document that an item's piece may cover if they share the seed at ``place``."""
    return F.greatest(place - (PIECE - 1), F.lit(0))


def _shared_seeds(documents: DataFrame, known: Iterable[int]) -> DataFrame:
    """A row for each place of a document where a known seed may begin, with the words around it."""
    may_be_known = _membership(known)

    def hits(codes: Column) -> Column:
        placed = [F.filter(F.transform(_seeds(codes, mask), lambda seed, k: F.struct(k.alias("place"), seed.alias("seed"))),
                           lambda x: may_be_known(x["seed"])) for mask in range(len(MASKS))]
        return F.transform(F.concat(*placed), lambda x: F.struct(
            x["place"].alias("place"), x["seed"].alias("seed"), F.slice(codes, _around(x["place"]) + 1, 2 * PIECE).alias("around")))

    return documents.select("doc_id", F.inline(_with(word_codes(F.col("text")), hits)))


def agreeing_words(item: Column, passage: Column) -> Column:
    """Most words that agree in any ``WINDOW`` successive places of the item (all, if it is shorter)."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(item) - (WINDOW - 1), F.lit(1)))
    return _with(F.zip_with(item, passage, lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0))), lambda same: F.array_max(
        F.transform(starts, lambda k: F.aggregate(F.slice(same, k, WINDOW), F.lit(0), lambda a, b: a + b))))


def find_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item in it: ``doc_id``, ``item_id``, ``n_words``, ``n_agreeing``.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. ``n_agreeing`` counts the words of the best place in the document,
    for items of over ``PIECE`` words those of the best piece; a row needs ``AGREEING`` of ``WINDOW`` successive words, or the same share
    of a shorter item.
    """
    items = benchmark.select("item_id", word_codes(F.col("text")).alias("words")).where(F.size("words") >= SHORTEST)
    begins = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)), F.lit(PIECE - WINDOW + 1))
    items = items.select("item_id", F.size("words").alias("n_words"), F.explode(F.transform(begins, lambda k: F.slice("words", k + 1, PIECE))).alias("item"))
    seeds = _with(F.col("item"), lambda codes: F.array(*[_seeds(codes, mask) for mask in range(len(MASKS))]))
    placed = (items.select("item_id", "n_words", "item", F.explode(seeds).alias("seeds"))
              .select("item_id", "n_words", "item", F.posexplode("seeds").alias("item_place", "seed")))
    placed = placed.where(F.col("seed").isNotNull()).distinct()
    passes = -(-placed.count() // SEEDS_AT_ONCE)
    found = None
    for k in range(max(passes, 1)):
        some = placed.where(F.pmod("seed", F.lit(max(passes, 1))) == k)
        known = (row.seed for row in some.select("seed").distinct().collect())
        part = _compare(_shared_seeds(documents, known), some)
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("n_words").alias("n_words"), F.max("n_agreeing").alias("n_agreeing"))


def _compare(seeds: DataFrame, items: DataFrame) -> DataFrame:
    """Lay the items over the documents at the seeds they share, and keep where enough words agree."""
    # a word before the document's first one is null, so the item's places keep their order
    shift = F.col("place") - F.col("item_place")
    before = F.array_repeat(F.lit(None).cast("bigint"), F.greatest(-shift, F.lit(0)))
    passage = F.concat(before, F.slice("around", F.greatest(shift, F.lit(0)) - _around(F.col("place")) + 1, F.size("item")))
    hits = seeds.join(F.broadcast(items), "seed").select("doc_id", "item_id", "n_words", "item", passage.alias("passage"))
    judged = hits.select("doc_id", "item_id", "n_words", agreeing_words(F.col("item"), F.col("passage")).alias("best"),
                         F.size(F.filter(F.arrays_zip("item", "passage"), lambda x: x["item"] == x["passage"])).alias("n_agreeing"))
    enough = F.col("best") * WINDOW >= AGREEING * F.least(F.col("n_words"), F.lit(WINDOW))
    return judged.where(enough).drop("best")
