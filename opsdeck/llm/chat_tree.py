"""Format conversations as a prefix tree, so that turns shared from the start are written once.

Conversations that begin with the same turns share these turns' nodes.  Each node belongs to the smallest
conv_id that runs through it, and a conversation writes the nodes that are its own in one stretch.  The
stretches follow each other depth first: every subtree is contiguous.  A stretch carries its place in the
packed text of its tree, the position at which it continues its conversation, and the intervals of the
packed text that its tokens may attend to besides their own past: the ancestors' parts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .staging import staged

START, END = "<|im_start|>", "<|im_end|>\n"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash into every "<|", so that no text holds a control string; `unescape` takes it out."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: Column, text: Column) -> Column:
    """One turn in the template.  A role stays on one line: its backslashes and line ends are escaped too."""
    line = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit(START), escape(line), F.lit("\n"), escape(text), F.lit(END))


def read_turn(turn: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = turn[len(START):-len(END)].split("\n", 1)
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)


@dataclass
class ChatTree:
    """Packed conversations.

    nodes: node, owner (conversation that writes it), depth, turn (formatted), chars.
    stretches: conv_id, tree, start and chars in the packed text, position, attends (from, to).
    paths: conv_id, depth, node: the way of each conversation through the tree.
    """

    nodes: DataFrame
    stretches: DataFrame
    paths: DataFrame


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the node of every turn by a digest of all turns up to it.  Rows come sorted by conversation and turn."""
    conv, node, depth, position = object(), b"", 0, 0
    for batch in batches:
        nodes, depths, positions = [], [], []
        for c, turn in zip(batch.column("conv_id").to_pylist(), batch.column("formatted").to_pylist(), strict=True):
            if c != conv:
                conv, node, depth, position = c, b"", 0, 0
            node = hashlib.sha256(node + turn.encode()).digest()[:16]
            nodes.append(node)
            depths.append(depth)
            positions.append(position)
            depth += 1
            position += len(turn)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(depths, pa.int32()), pa.array(nodes, pa.binary()),
                                          pa.array(positions, pa.int64()), batch.column("formatted")],
                                         ["conv_id", "depth", "node", "position", "turn"])


def _running_start(units: DataFrame) -> DataFrame:
    """Where each stretch begins when all stretches stand in order: sums within sorted parts, then over the parts."""
    parts = staged(units.repartitionByRange("tree", "branches").withColumn("part", F.spark_partition_id()), "chat-order")
    within = W.partitionBy("part").orderBy("tree", "branches")
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    sums = parts.groupBy("part").agg(F.sum("chars").alias("sum")).select(  # one row for each part
        F.col("part").alias("of_part"), F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("part_start"))
    return (parts.withColumn("start", F.sum("chars").over(within.rowsBetween(W.unboundedPreceding, 0)) - F.col("chars"))
            .join(sums, F.col("part") == F.col("of_part")).withColumn("start", F.col("start") + F.col("part_start"))
            .drop("part", "of_part", "part_start"))


def pack_conversations(conversations: DataFrame) -> ChatTree:
    """Merge conversations into prefix trees and lay each tree out depth first.

    `conversations` needs conv_id, turn, role and text; other columns are ignored.  Turns are ordered by turn
    (null first), then role and text; repeated rows are turns of their own.  Null roles and texts are empty;
    rows without a conv_id are left out.  An empty table gives empty tables.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = (conversations.where(F.col("conv_id").isNotNull())
             .select(F.col("conv_id").cast("long"), "turn", format_turn(role, text).alias("formatted"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted"))
    walked = staged(turns.select("conv_id", "formatted").mapInArrow(
        _walk, "conv_id long, depth int, node binary, position long, turn string"), "chat-turns")
    owners = walked.groupBy("node").agg(F.min("conv_id").alias("owner"))
    steps = staged(walked.select("conv_id", "depth", "node", "position", F.length("turn").alias("chars")).join(owners, "node"), "chat-steps")
    nodes = walked.join(steps.where("owner = conv_id").select("conv_id", "depth", "owner", "chars"), ["conv_id", "depth"]).select(
        "node", "owner", "depth", "turn", "chars")

    # the parts of each conversation: a run of depths with one owner
    runs = steps.groupBy("conv_id", "owner").agg(F.min("depth").alias("depth"), F.min("position").alias("position"), F.sum("chars").alias("chars"))
    units = runs.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("depth", "owner", "position", "chars"))).alias("parts")).select(
        "conv_id", F.col("parts")[0]["owner"].alias("tree"), "parts",
        F.transform("parts", lambda p: F.struct((-p["depth"]).alias("up"), p["owner"].alias("owner"))).alias("branches"),
        F.when(F.element_at("parts", -1)["owner"] == F.col("conv_id"), F.element_at("parts", -1)["chars"]).otherwise(0).alias("chars"),
        F.element_at("parts", -1)["position"].alias("position"))
    placed = staged(_running_start(units), "chat-stretches")
    trees = placed.groupBy("tree").agg(F.min("start").alias("tree_start"))
    placed = placed.join(trees, "tree").withColumn("start", F.col("start") - F.col("tree_start")).drop("tree_start")

    # an ancestor's part lies in its owner's stretch, as far in as its position is past the stretch's own
    wanted = placed.select("conv_id", F.explode("parts").alias("p")).select("conv_id", "p.*").where("owner != conv_id")
    at = placed.select(F.col("conv_id").alias("owner"), F.col("start").alias("owner_start"), F.col("position").alias("owner_position"))
    attends = wanted.join(at, "owner").withColumn("from", F.col("owner_start") + F.col("position") - F.col("owner_position")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("from", (F.col("from") + F.col("chars")).alias("to")))).alias("attends"))
    stretches = placed.join(attends, "conv_id", "left").select("conv_id", "tree", "start", "chars", "position", "attends")
    return ChatTree(nodes, stretches, steps.select("conv_id", "depth", "node"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of whole conversations from their turns, sorted by conversation and depth."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conv, turns = None, None

    def row() -> tuple:
        return conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = [*zip(*rows, strict=True)] if rows else [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if "sha" in k else pa.int64()) for k, c in zip(names, columns, strict=True)], names)

    for batch in batches:
        done = []
        for c, turn in zip(batch.column("conv_id").to_pylist(), batch.column("turn").to_pylist(), strict=True):
            if turns is None or c != conv:
                if turns is not None:
                    done.append(row())
                conv, n, turns, loss_chars, loss, chars = c, 0, hashlib.sha256(), 0, hashlib.sha256(), 0
            role, text = read_turn(turn)
            turns.update(f"{role}\n{text}\n".encode())
            if role == LOSS_ROLE:
                loss.update(text.encode())
                loss_chars += len(text)
            n += 1
            chars += len(turn)
        yield table(done)
    if turns is not None:
        yield table([row()])


def read_back(tree: ChatTree) -> DataFrame:
    """Follow every conversation through the packed tree and digest what it says.

    Gives conv_id, n_turns, turns_sha256 (role, line end, text, line end for each turn), loss_chars and
    loss_sha256 (the assistant's texts in order) and formatted_chars.
    """
    turns = tree.paths.join(tree.nodes.select("node", "turn"), "node").select("conv_id", "depth", "turn")
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "depth").select("conv_id", "turn")
            .mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
