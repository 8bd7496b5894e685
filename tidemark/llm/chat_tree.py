"""Conversations formatted for training, with shared openings stored once.

Conversations that begin with the same turns share a path in a prefix tree.
The tree is written depth first, in segments: a segment holds the turns that
no earlier conversation has, as token ids.  With each segment go the position
of its first token in the conversation and the stretches of earlier segments
that its tokens may attend to, so that a model trained on the stream sees each
conversation as if it stood alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import add_columns, texts_of
from tidemark.llm.byte_bpe import codec_for, lists
from tidemark.session import run_folder

TURN_START, TURN_END = "<s>", "</s>"
#: Strings that mark turns, here or in other templates.  Inside a text each
#: gets a backslash after its first character, and those that look so already
#: get one more; reading removes one.
CONTROL = [TURN_START, TURN_END, "[INST]", "[/INST]"]
LEARNED_ROLE = "assistant"

_ENDINGS = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_ENDINGS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_ENDINGS})")


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def turn_head(role: str) -> str:
    """The role's line; line breaks and backslashes in a role are written as two characters."""
    return TURN_START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a formatted conversation."""
    turns = []
    for part in formatted.split(TURN_END)[:-1]:
        head, _, text = part.removeprefix(TURN_START).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))
        turns.append((role, unescape(text)))
    return turns


def _tokenize_turns(turns: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``ids`` of each formatted turn and the tokens of its text: those
    from ``text_start`` on, before ``text_end``.  Marks and text are encoded
    apart, so no token is part of both."""
    shared = turns.sparkSession.sparkContext.broadcast(ranks)

    def compute(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        codec = codec_for(shared.value)
        heads = codec.encode([turn_head(r) for r in texts_of(batch, "role")])
        bodies = codec.encode([escape(t) for t in texts_of(batch, "text")])
        end = codec.encode([TURN_END])[0]
        yield lists([np.concatenate([h, b, end]) for h, b in zip(heads, bodies)], pa.int32())
        yield pa.array([len(h) for h in heads], type=pa.int32())
        yield pa.array([len(h) + len(b) for h, b in zip(heads, bodies)], type=pa.int32())

    return add_columns(turns, "ids array<int>, text_start int, text_end int", compute)


def build(conversations: DataFrame, ranks: bytes) -> tuple[DataFrame, DataFrame]:
    """The segments of the prefix tree, and the segment that ends each conversation.

    ``conversations`` has conv_id, turn, role and text.  Turns follow each
    other by ``turn``, ties by role and text, null first; a null role or text
    is empty.  Rows repeated within a conversation are turns of their own.

    Segments: ``segment``; ``start``, its first token's place in the stream;
    ``first_position``, that token's position in the conversation; ``ids``;
    ``learned``, the (start, end) of assistant texts among ``ids``;
    ``attends``, the parts of other segments before it in the conversation, as
    (segment, start, end) by place in the stream.  Memberships: conv_id and
    segment.  Both are stored in the checkpoint folder first, since the
    numbering must not change between uses.
    """
    spark = conversations.sparkSession
    folder = run_folder(spark, "chat-tree")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text")).withColumn("i", F.row_number().over(in_order))
    # A node is a run of first turns: two hashes over them, in which each turn counts with its number.
    same = lambda salt: F.bit_xor(F.xxhash64(F.lit(salt), "i", "role", "text")).over(so_far)
    turns = named.select("conv_id", "i", "role", "text", F.struct(same(1).alias("a"), same(2).alias("b")).alias("node"))

    whole = turns.groupBy("conv_id").agg(F.max_by("node", "i").alias("leaf"),
                                         F.transform(F.sort_array(F.collect_list(F.struct("i", "node"))),
                                                     lambda x: x["node"]).alias("path"))
    # Sorted by path, conversations are the tree's leaves from first to last.
    leaves = (whole.groupBy("leaf").agg(F.min("conv_id").alias("conv_id"), F.any_value("path").alias("path"))
              .orderBy("path").select("leaf", "conv_id", F.monotonically_increasing_id().alias("segment")))
    leaves.write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    members = whole.select("conv_id", "leaf").join(leaves.select("leaf", "segment"), "leaf").select("conv_id", "segment")

    own = turns.join(leaves.select("segment", F.col("conv_id").alias("_conv")),
                     turns["conv_id"].eqNullSafe(F.col("_conv"))).drop("_conv", "conv_id")
    _tokenize_turns(own, ranks).withColumn("n", F.size("ids")).write.parquet(f"{folder}/turns")
    own = spark.read.parquet(f"{folder}/turns")

    # The first leaf below a node holds its turn.
    holders = own.groupBy("node").agg(F.min("segment").alias("holder"))
    before = Window.partitionBy("segment").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    placed = (own.withColumn("at", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .select("segment", "i", "node", "at", "n").join(holders, "node"))
    shared = placed.where(F.col("holder") != F.col("segment"))
    first = placed.where(F.col("holder") == F.col("segment")).groupBy("segment").agg(
        F.min("at").alias("first_position"), F.min("i").alias("first_turn"), F.sum("n").alias("size"))
    starts = _running_starts(first)
    attends = (shared.groupBy("segment", "holder").agg(F.min("at").alias("from"), F.max(F.col("at") + F.col("n")).alias("to"))
               .join(starts.select(F.col("segment").alias("holder"), F.col("start").alias("_start"),
                                   F.col("first_position").alias("_first")), "holder")
               .groupBy("segment").agg(F.sort_array(F.collect_list(F.struct(
                   F.col("from"), F.col("holder").alias("segment"),
                   (F.col("_start") + F.col("from") - F.col("_first")).alias("start"),
                   (F.col("_start") + F.col("to") - F.col("_first")).alias("end")))).alias("attends")))
    content = (own.join(starts, "segment").where(F.col("i") >= F.col("first_turn"))
               .groupBy("segment").agg(F.sort_array(F.collect_list(F.struct("i", "role", "ids", "text_start", "text_end"))).alias("turns")))
    offsets = F.aggregate("turns", F.struct(F.lit(0).alias("n"), F.array().cast("array<struct<start:int,end:int>>").alias("learned")),
                          lambda acc, t: F.struct(
                              (acc["n"] + F.size(t["ids"])).alias("n"),
                              F.when(t["role"] == LEARNED_ROLE, F.concat(acc["learned"], F.array(F.struct(
                                  (acc["n"] + t["text_start"]).alias("start"), (acc["n"] + t["text_end"]).alias("end")))))
                              .otherwise(acc["learned"]).alias("learned")),
                          lambda acc: acc["learned"])
    segments = (content.join(starts, "segment").join(attends, "segment", "left")
                .select("segment", "start", "first_position", F.flatten(F.transform("turns", lambda t: t["ids"])).alias("ids"),
                        offsets.alias("learned"),
                        F.transform(F.coalesce("attends", F.array()), lambda a: F.struct(a["segment"], a["start"], a["end"])).alias("attends")))
    segments.write.parquet(f"{folder}/segments")
    members.write.parquet(f"{folder}/members")
    return spark.read.parquet(f"{folder}/segments"), spark.read.parquet(f"{folder}/members")


def _running_starts(sizes: DataFrame) -> DataFrame:
    """Add ``start``: the sum of the sizes of all earlier segments.

    Segment numbers begin with the number of the task that sorted them, so
    sums run within tasks, and only one total per task is summed up at once.
    """
    task = F.shiftright("segment", 33)
    totals = sizes.groupBy(task.alias("task")).agg(F.sum("size").alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("task").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("task", task).join(base, "task")
            .withColumn("start", F.col("base") + F.coalesce(F.sum("size").over(within), F.lit(0))).drop("task", "base"))


def conversations_from(segments: DataFrame, members: DataFrame, ranks: bytes) -> DataFrame:
    """Read every conversation back: conv_id, ``formatted`` (its text with
    marks), ``turns`` (role and text) and ``learned`` (the texts under the
    loss mask, joined)."""
    place = F.struct("segment", F.col("start").alias("own_start"), "ids", "learned")
    held = segments.select(F.col("segment").alias("holder"), place.alias("held"))
    itself = F.array(F.struct(F.col("segment"), F.col("start"), (F.col("start") + F.size("ids")).alias("end")))
    needed = segments.select("segment", F.posexplode(F.concat("attends", itself)).alias("k", "part"))
    parts = needed.join(held, F.col("part.segment") == F.col("holder")).select(
        "segment", "k", F.slice("held.ids", F.lit(1), (F.col("part.end") - F.col("held.own_start")).cast("int")).alias("ids"),
        F.col("held.learned").alias("learned"))
    streams = parts.groupBy("segment").agg(F.sort_array(F.collect_list(F.struct("k", "ids", "learned"))).alias("parts"))
    shared = segments.sparkSession.sparkContext.broadcast(ranks)

    def compute(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        codec = codec_for(shared.value)
        formatted, learned = [], []
        for parts in batch.column("parts").to_pylist():
            formatted.append(b"".join(codec.decode(p["ids"]) for p in parts).decode())
            learned.append("".join(
                unescape(codec.decode(p["ids"][s["start"]:s["end"]]).decode())
                for p in parts for s in p["learned"] if s["end"] <= len(p["ids"])))
        yield pa.array(formatted, type=pa.string())
        yield pa.array([[{"role": r, "text": t} for r, t in read_turns(f)] for f in formatted],
                       type=pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
        yield pa.array(learned, type=pa.string())

    read = add_columns(streams, "formatted string, turns array<struct<role string, text string>>, learned string", compute)
    return members.join(read.drop("parts"), "segment").drop("segment")
