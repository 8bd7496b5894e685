"""Language identification by compression.

One raw-content zstandard dictionary per language holds snippets of text in
that language.  A text is compressed with each dictionary; the language whose
dictionary gives the fewest bytes is the prediction.  The margin between the
two smallest results says how far to trust it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import add_columns, kept_for_stage, texts_of

#: Snippets per language that a dictionary is made of, and their characters:
#: the only bound on what is learned from.
SNIPPETS = 360
SNIPPET_CHARS = 300
#: Characters compressed at a time.  In short segments the dictionary decides,
#: not what the text itself has said before.
SEGMENT_CHARS = 2000
LEVEL = 5
#: Predictions below this margin are not confident.
MIN_MARGIN = 0.01
UNDETERMINED = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> str:
    """Words in lower case with single spaces between them."""
    return _NOT_LETTERS.sub(" ", text.lower())


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A dictionary per language value, from a bounded sample of the texts.

    The sample goes by a hash of the text, so copies of one text count once.
    Rows with a null text or language are not used.  The result, a few
    hundred short snippets per language, is all that reaches the driver.
    """
    known = (labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
             .select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("h")))
    counts = known.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()
    if not counts:
        return {}
    # About three times as many texts as needed, so that a language has enough.
    share = F.coalesce(*[F.when(F.col("lang") == r["lang"], F.lit(min(1.0, 3 * SNIPPETS / max(1, r["n"]))))
                         for r in counts])
    start = F.pmod(F.col("h"), F.greatest(F.lit(1), F.length("text") - SNIPPET_CHARS)).cast("int") + 1
    drawn = (known.where(F.pmod("h", F.lit(1_000_003)) < share * 1_000_003)
             .groupBy("lang", "h").agg(F.first(F.substring(F.col("text"), start, F.lit(SNIPPET_CHARS))).alias("snippet")))
    order = Window.partitionBy("lang").orderBy("h")
    rows = (drawn.withColumn("r", F.row_number().over(order)).where(F.col("r") <= SNIPPETS)
            .select("lang", "snippet").orderBy("lang", "r").collect())
    found: dict[str, list[str]] = {}
    for row in rows:
        found.setdefault(row["lang"], []).append(_letters(row["snippet"]))
    return {k: " ".join(v).encode() for k, v in sorted(found.items())}


class _Classifier:
    def __init__(self, dictionaries: tuple[tuple[str, bytes], ...]):
        self._compressors = []
        for name, content in dictionaries:
            # zstandard takes no dictionary under eight bytes.
            data = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            self._compressors.append((name, zstandard.ZstdCompressor(
                level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)))

    def classify(self, text: str | None) -> tuple[str, float]:
        if not text or not self._compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        letters = _letters(text)
        segments = [letters[i:i + SEGMENT_CHARS].encode() for i in range(0, len(letters), SEGMENT_CHARS)]
        sizes = sorted((sum(len(c.compress(s)) for s in segments), name) for name, c in self._compressors)
        runner_up = sizes[1][0] if len(sizes) > 1 else sum(map(len, segments)) + sizes[0][0]
        return sizes[0][1], 1 - sizes[0][0] / runner_up


@kept_for_stage(maxsize=1)
def _classifier(dictionaries: tuple[tuple[str, bytes], ...]) -> _Classifier:
    return _Classifier(dictionaries)


def identify(df: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
             min_margin: float = MIN_MARGIN) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``confident``.

    ``score`` is the margin: the share of bytes that the best dictionary saves
    against the second best, from 0 to 1.  ``confident`` is false below
    ``min_margin``.  A text that is null or has no letter, and every text if
    nothing was learned, is ``und`` with score 0 and not confident.  On a tie
    the first language in alphabetical order is taken.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(sorted(dictionaries.items())))

    def compute(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        classifier = _classifier(shared.value)
        found = [classifier.classify(t) for t in texts_of(batch, text)]
        yield pa.array([f[0] for f in found], type=pa.string())
        yield pa.array([f[1] for f in found], type=pa.float64())
        yield pa.array([f[0] != UNDETERMINED and f[1] >= min_margin for f in found], type=pa.bool_())

    return add_columns(df, "lang_pred string, score double, confident boolean", compute)
