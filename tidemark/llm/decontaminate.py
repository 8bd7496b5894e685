"""Finding passages of benchmark items in documents, by winnowing.

A span of ``SPAN`` consecutive words of an item that also stands in a document
is a hit.  Both sides are reduced to fingerprints: of the hashes of all runs
of ``GRAM`` words within a span, the least one.  Equal spans have the same
least hash at the same place, so a join of fingerprints misses no span; each
match is then extended word by word to see how far the texts agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 10
GRAM = 5
#: Item fingerprints joined at a time.  A row holds at most 2 * SPAN words, so
#: a block is small enough to send to every task; more items take more blocks.
BLOCK_ROWS = 50_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII,
    with A-Z in lower case.  None for a null text."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.coalesce(F.filter(F.split(lower, _BETWEEN_WORDS), lambda w: w != ""), F.array().cast("array<string>"))


def _fingerprints(own: Column, span: int) -> Column:
    """(position, hash) of the runs of words that stand for their spans.

    A run is kept if its hash is the least of some span, ties included.
    """
    gram = min(GRAM, span)
    runs_per_span = span - gram + 1

    def least(hashes: Column, at: Column) -> Column:
        near = [F.get(hashes, at + i) for i in range(runs_per_span)]
        return F.least(*near) if len(near) > 1 else near[0]

    def kept(hashes: Column) -> Column:
        # least(...) skips nulls beyond the end, so only whole spans are looked at.
        spans = F.transform(F.sequence(F.lit(0), F.size(hashes) - runs_per_span), lambda i: least(hashes, i))

        def is_least(leasts: Column) -> Column:
            def one(h: Column, i: Column) -> Column:
                around = [F.get(leasts, i - j) for j in range(runs_per_span)]
                best = F.greatest(*around) if len(around) > 1 else around[0]
                return F.when(h == best, F.struct(i.alias("at"), h.alias("hash")))
            return F.filter(F.transform(hashes, one), lambda x: x.isNotNull())
        return let(spans, is_least)

    hashes = F.transform(F.sequence(F.lit(0), F.size(own) - gram),
                         lambda i: F.xxhash64(*[F.get(own, i + j) for j in range(gram)]))
    none = F.array().cast("array<struct<at:int,hash:bigint>>")
    return F.when(F.size(own) >= span, let(hashes, kept)).otherwise(none)


def _around(own: Column, at: Column, span: Column) -> tuple[Column, Column]:
    """The words before a position, nearest first, and those from it on."""
    first = F.greatest(at - (span - 1), F.lit(0))
    return F.reverse(F.slice(own, first + 1, at - first)), F.slice(own, at + 1, span)


def _agreeing(a: Column, b: Column) -> Column:
    """How many leading elements of two arrays are equal."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same).cast("bigint")).cast("int")


def _item_fingerprints(items: DataFrame, spans: list[int]) -> DataFrame:
    """(item_id, span, hash, before, after) of all items: ``before`` and
    ``after`` are the words around the fingerprint that a span can reach."""
    out = None
    for span in spans:
        found = (items.where(F.col("span") == span)
                 .select("item_id", "span", "own", F.explode(_fingerprints(F.col("own"), span)).alias("f")))
        before, after = _around(F.col("own"), F.col("f.at"), F.col("span"))
        part = found.select("item_id", "span", F.col("f.hash").alias("hash"), before.alias("before"), after.alias("after"))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def find_hits(documents: DataFrame, items: DataFrame) -> DataFrame:
    """What each document (doc_id, text) has of the items (item_id, text).

    Returns doc_id, ``text_hash``, n_words, n_hit (words inside a span of an
    item), ``item_ids`` (items with such spans, sorted as strings) and
    contaminated.  Null texts have no words, and items without words are in no
    document.  There is one row per distinct doc_id and text, so exact repeats
    of a row count once; a null doc_id is an id like any other.
    """
    # An item of fewer words than SPAN is one span of its own length.
    known = (items.select("item_id", words(F.col("text")).alias("own")).where(F.size("own") > 0)
             .withColumn("span", F.least(F.size("own"), F.lit(SPAN))))
    spans = sorted(r["span"] for r in known.select("span").distinct().collect()) or [SPAN]
    prints = _item_fingerprints(known, spans)
    blocks = max(1, -(-prints.count() // BLOCK_ROWS))

    own = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("own"))
    # One mark per document, at position -1, keeps those without a fingerprint.
    mark = F.array(F.struct(F.lit(0).alias("span"), F.lit(-1).alias("at"), F.lit(None).cast("bigint").alias("hash")))

    def tagged(span: int) -> Column:
        return F.transform(_fingerprints(F.col("own"), span), lambda x: F.struct(
            F.lit(span).alias("span"), x["at"].alias("at"), x["hash"].alias("hash")))

    found = own.select("doc_id", "text_hash", "own", F.explode(F.concat(mark, *map(tagged, spans))).alias("f"))
    found = found.select("doc_id", "text_hash", "own", "f.*")

    matches = []
    for block in range(blocks):
        side = prints.where(F.pmod("hash", F.lit(blocks)) == block) if blocks > 1 else prints
        rows = found if block == 0 else found.where(F.col("at") >= 0)
        joined = rows.join(F.broadcast(side), ["span", "hash"], "left").where(
            F.col("item_id").isNotNull() | (F.col("at") < 0))
        before, after = _around(F.col("own"), F.col("at"), F.col("span"))
        left, right = _agreeing(before, F.col("before")), _agreeing(after, F.col("after"))
        matches.append(joined.select(
            "doc_id", "text_hash", "item_id", "at", "span", F.when(F.col("at") < 0, F.size("own")).alias("n_words"),
            F.when(F.col("at") >= 0, left).alias("left"), F.when(F.col("at") >= 0, right).alias("right")))
    every = matches[0]
    for more in matches[1:]:
        every = every.unionByName(more)

    is_hit = (F.col("at") >= 0) & (F.col("left") + F.col("right") >= F.col("span"))
    stretch = F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"))
    per_document = every.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.collect_set(F.when(is_hit, stretch)).alias("stretches"),
        F.collect_set(F.when(is_hit, F.col("item_id").cast("string"))).alias("item_ids"))
    # Stretches in order of their starts: each adds what lies beyond the last end.
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate(
        F.sort_array("stretches"), start,
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["end"]))).alias("n"),
            F.greatest(acc["end"], s["end"]).alias("end")),
        lambda acc: acc["n"].cast("bigint"))
    return per_document.select("doc_id", "text_hash", "n_words", covered.alias("n_hit"),
                               F.sort_array("item_ids").alias("item_ids"),
                               (F.size("stretches") > 0).alias("contaminated"))
