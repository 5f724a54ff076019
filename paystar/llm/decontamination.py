"""Documents that contain benchmark items, found by fingerprints of item-sized windows.

A window as long as an item starts at every place where a document and an item of that length
share a five-word shingle. Windows that share none can't be similar, so they need no fingerprint.
Each window and item has a SimHash of 64 bits. Their bits are cut into one block more than the
allowed distance, so that any two fingerprints within that distance agree in a whole block, which
serves as a join key. Exact shingle similarity then decides. Everything is a DataFrame
expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.llm.tasks import staged

_SHINGLE = 5
_LANES = 0x0001000100010001  # every 16th bit


def _words(text: str) -> Column:
    """Runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column) -> Column:
    starts = F.when(F.size(words) >= _SHINGLE, F.sequence(F.lit(1), F.size(words) - _SHINGLE + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, _SHINGLE)))


def _simhash(shingles: Column) -> Column:
    """A bit is set where more than half of the shingles' hashes have it; 16-bit lanes add four bits at a time."""
    zero = F.lit(0).cast("bigint")
    bits = []
    for shift in range(16):
        lanes = F.aggregate(shingles, zero, lambda a, h: a + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(_LANES)))
        bits.append(F.transform(F.array(lanes), lambda s: reduce(lambda a, b: a.bitwiseOR(b), [
            F.when(F.shiftrightunsigned(s, 16 * lane).bitwiseAND(F.lit(0xFFFF)) * 2 > F.size(shingles), F.shiftleft(F.lit(1).cast("bigint"), 16 * lane + shift)).otherwise(zero)
            for lane in range(4)]))[0])
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _numbered(shingles: Column) -> Column:
    """Shingles marked with how often they came before, so that sets of them count repeats."""
    repeats = F.transform(shingles, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(shingles, 1, i), lambda other: other == h))))
    return F.when(F.size(F.array_distinct(shingles)) == F.size(shingles), F.transform(shingles, lambda h: F.xxhash64(h, F.lit(0)))).otherwise(repeats)


def _blocks(radius: int) -> list[tuple[int, int]]:
    """(first bit, number of bits) of ``radius`` + 1 blocks that cover 64 bits."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _block(fingerprint: Column, first: int, n: int) -> Column:
    return F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << n) - 1))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text", similarity: float = 0.75, radius: int = 20, shingles_at_once: int = 1_000_000) -> DataFrame:
    """(id, item id, similarity, first_word, n_words): each document and item it contains, with the best window.

    Similarity is the shared number of five-word shingles against their number in either, repeats
    included. At the default radius, one fingerprint in a thousand with similarity 0.75 is out of
    reach, and neighbouring windows make up for most of these. Items with fewer than five words
    match nothing, and so do null texts. A document shorter than an item is one window. The
    benchmark is broadcast in parts of about ``shingles_at_once`` shingles, one scan of the documents each.
    """
    items = (
        benchmark.select(F.col(item_col).alias("item"), _words(item_text_col).alias("words")).where(F.size("words") >= _SHINGLE)
        .select("item", F.size("words").alias("width"), _shingles(F.col("words")).alias("shingles"))
    )
    n_shingles = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    n_parts = -(-n_shingles // shingles_at_once)
    texts = docs.select(F.col(id_col).alias("id"), _words(text_col).alias("words")).where(F.size("words") >= _SHINGLE)
    places = texts.select("id", "words", F.posexplode("words").alias("at", "word")).where(F.col("at") <= F.size("words") - _SHINGLE)
    grams = places.select("id", "words", "at", F.xxhash64(F.slice("words", F.col("at") + 1, _SHINGLE)).alias("gram"))
    blocks = _blocks(radius)

    def keys(fingerprint: str) -> Column:
        return F.array(*(F.struct(F.lit(i).alias("block"), _block(F.col(fingerprint), *b).alias("value")) for i, b in enumerate(blocks)))

    def matches(part: DataFrame) -> DataFrame:
        anchors = F.broadcast(part.select("width", F.explode("shingles").alias("gram")).distinct())
        start = F.greatest(F.lit(0), F.least("at", F.size("words") - F.col("width")))
        windows = staged(
            grams.join(anchors, "gram").select("id", "width", start.alias("start"), F.slice("words", start + 1, F.col("width")).alias("window")),
            "benchmark-windows")
        windows = staged(windows.select("id", "width", "start", _shingles(F.col("window")).alias("shingles"))
                         .select("*", _simhash(F.col("shingles")).alias("print")), "benchmark-prints")
        known = staged(part.select("item", "width", _simhash(F.col("shingles")).alias("item_print"), _numbered(F.col("shingles")).alias("item_shingles")),
                       "benchmark-items")
        known = F.broadcast(known.select("*", F.explode(keys("item_print")).alias("key")).select("*", "key.*").drop("key"))
        differing = F.col("print").bitwiseXOR(F.col("item_print"))
        first_equal = F.coalesce(*(F.when(_block(differing, *b) == 0, F.lit(i)) for i, b in enumerate(blocks)))
        near = (
            windows.select("*", F.explode(keys("print")).alias("key")).select("*", "key.*").drop("key")
            .join(known, ["width", "block", "value"])
            .where((F.bit_count(differing) <= radius) & (F.col("block") == first_equal))
        )
        both = F.size(F.array_intersect("numbered", "item_shingles"))
        return near.select("id", "item", "width", "start", "item_shingles", _numbered(F.col("shingles")).alias("numbered")).select(
            "id", "item", "width", "start", (both / (F.size("numbered") + F.size("item_shingles") - both)).alias("similarity")
        ).where(F.col("similarity") >= similarity)

    parts = [items.where(F.pmod(F.xxhash64("item"), F.lit(n_parts)) == p) for p in range(n_parts)] or [items]
    found = reduce(DataFrame.union, map(matches, parts))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "width"))
    return found.groupBy("id", "item").agg(best.alias("best")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "best.similarity", (-F.col("best.back")).alias("first_word"), F.col("best.width").alias("n_words"))
