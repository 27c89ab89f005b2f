"""Groups of near-duplicate documents by a multi-index join of minwise signatures.

A signature has CHUNKS * WIDTH values of BITS bits, each from the least of all shingle hashes under one of as many
random orders; two documents agree in a value with the probability of their shingle sets' similarity.
By the pigeonhole principle, signatures that differ in less than 2 * CHUNKS values have a chunk with one error
at most. Each chunk is therefore indexed WIDTH times, with one value left out each time, and every pair under that
distance meets under some key. What meets is only a candidate: links are confirmed on the full sets.

Thousands of near copies may share all their keys, so pairs are never listed. The document that shares most
keys becomes the centre of its surroundings. It is compared with the whole surroundings first. Documents that it isn't
linked with may still be linked with others there. Such pairs must share some of their rarest shingles, and those that the centre
lacks count as rarest. So pages that have only a template in common, which the centre has, too, are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.llm import suffixes, words
from hourwise.plans.warehouse import materialize

CHUNKS, WIDTH, BITS = 8, 5, 16
_ORDERS = np.random.default_rng(11).integers(1, 2**63, CHUNKS * WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Shingle hashes are cut to this length; the text's place among those cut at once has the rest of 64 bits.
_HASH_BITS = 52
_AT_ONCE = 1000

#: Signatures of linked documents differ in fewer values than this: at a similarity of 0.8, all but 4 in 10**8 pairs do.
UNLIKE = 3 * CHUNKS

#: Rows of one or two numbers that are sent to all tasks at most (32 MB).
SENT = 2_000_000

#: Documents that one block of a centre's surroundings holds on average.
BLOCK = 500

#: Documents from elsewhere that are compared with one block at once, on average.
ASKING = 2000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts in a row, sorted within a text, and each text's first one.

    A shingle is `size` words in a row, A-Z in lower case; a text with fewer words has all of them as one.
    """
    if len(texts) >> (64 - _HASH_BITS):
        parts = [shingle_sets(texts.slice(at, _AT_ONCE), size) for at in range(0, len(texts), _AT_ONCE)]
        counts = np.concatenate([np.diff(first) for _, first in parts])
        return np.concatenate([keys for keys, _ in parts]), np.concatenate([[0], np.cumsum(counts)])
    cut = words.split_words(*words.text_bytes(texts), fold_case=True)
    count = np.diff(cut.first)
    shingles = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    starts = suffixes.ranges(cut.first[:-1], shingles)
    text = np.repeat(np.arange(len(count)), shingles)
    hashes = words.rolling(cut.hashes, starts, np.minimum(starts + size, cut.first[text + 1]))
    keys = np.sort((text.astype(np.uint64) << _HASH_BITS) | (hashes >> np.uint64(64 - _HASH_BITS)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]]
    first = np.searchsorted(keys, np.arange(len(count) + 1, dtype=np.uint64) << _HASH_BITS)
    return keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), first


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, row, node, signature): node is a hash of the whole set, null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch):
                shingles, first = shingle_sets(rows.column("text"), size)
                count = np.diff(first)
                some, at = count > 0, first[:-1][count > 0]
                node, signature = np.zeros(len(rows), np.int64), np.zeros((len(rows), CHUNKS * WIDTH), np.int16)
                if len(at):
                    node[some] = np.add.reduceat(words.mixed(shingles), at).view(np.int64)
                    for i, order in enumerate(_ORDERS):
                        least = np.minimum.reduceat(shingles * order, at)
                        signature[some, i] = (words.mixed(least) >> np.uint64(64 - BITS)).astype(np.uint16).view(np.int16)
                signature = pa.array([x.tobytes() if y else None for x, y in zip(signature, some, strict=True)], pa.binary())
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "n_shingles": count.astype(np.int64), "row": rows.column("row"), "node": pa.array(node, mask=~some), "signature": signature})

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, row long, node long, signature binary")


def _keys(nodes: DataFrame) -> DataFrame:
    """(key, node): each chunk of each signature with each one of its values left out."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = [[i for i in range(WIDTH) if i != out] for out in range(WIDTH)]
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, CHUNKS, WIDTH)
            packed = np.ascontiguousarray(values[:, :, left]).view(np.uint64)[..., 0]  # four values of 16 bits
            keys = words.mixed(words.mixed(packed) + np.arange(CHUNKS * WIDTH, dtype=np.uint64).reshape(CHUNKS, WIDTH))
            yield pa.RecordBatch.from_pydict({"key": keys.reshape(-1).view(np.int64), "node": np.repeat(batch.column("node").to_numpy(), CHUNKS * WIDTH)})

    return nodes.mapInArrow(index, "key long, node long")


def _surroundings(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, centre) for all nodes that share a key, and (node, centre) of other surroundings they may reach into.

    A node's centre is, of those that share a key with it and differ in less than UNLIKE values, the one that
    shares most keys with others; centres that have a centre themselves pass theirs on. A node reaches into
    other surroundings if it meets a member there and, as distances add up at most, isn't too far from their centre.
    """
    keys = _keys(nodes)
    shared = materialize(keys.join(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"))
    nodes = materialize(nodes.join(_small(shared.select("node").distinct()), "node", "left_semi"))
    weight = shared.groupBy("node").agg(F.struct(F.sum("n").alias("n"), "node").alias("weight"))
    best = shared.join(weight, "node").groupBy("key").agg(F.max("weight").alias("best"))
    met = shared.select("key", "node").join(best, "key").select("node", F.col("best.n").alias("n"), F.col("best.node").alias("centre")).distinct()
    near = _apart(met, nodes).where(F.col("apart") < UNLIKE)
    chosen = near.groupBy("node").agg(F.max(F.struct("n", "centre")).alias("best")).select("node", "best.centre")
    centres = materialize(shared.select("node").distinct().join(chosen, "node", "left").select("node", F.coalesce("centre", "node").alias("centre")))
    for _ in range(3):
        onward = centres.select(F.col("node").alias("centre"), F.col("centre").alias("next"))
        centres = centres.join(onward, "centre", "left").select("node", F.coalesce("next", "centre").alias("centre"))
    centres = materialize(centres)

    placed = shared.select("key", "node").join(centres, "node")
    others = placed.select("key", F.col("centre").alias("other")).distinct()
    several = others.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    reach = _apart(centres, nodes).groupBy("centre").agg(F.max("apart").alias("reach"))
    reach = reach.join(nodes.select(F.col("node").alias("centre"), F.col("signature").alias("theirs")), "centre").withColumnRenamed("centre", "other")
    asking = placed.join(several, "key").join(nodes.select("node", "signature"), "node").alias("asking")
    asked = others.join(several, "key").join(reach, "other").alias("asked")
    near = (F.col("other") < F.col("centre")) & (_distance("signature", "theirs") < UNLIKE + F.col("reach"))
    met = asking.join(asked, (F.col("asking.key") == F.col("asked.key")) & near)
    return centres, met.select("node", F.col("other").alias("centre")).distinct()


def _small(rows: DataFrame) -> DataFrame:
    """`rows` of one or two numbers, marked to be sent to all tasks if there are few, so that what they meet stays where it is."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= SENT else rows


def _apart(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """`pairs` (node, centre, ...) with apart: in how many values the two signatures differ."""
    theirs = nodes.select(F.col("node").alias("centre"), F.col("signature").alias("theirs"))
    joined = pairs.join(nodes.select("node", "signature"), "node").join(theirs, "centre")
    return joined.withColumn("apart", _distance("signature", "theirs")).drop("signature", "theirs")


def _distance(a: str, b: str) -> F.Column:
    """In how many values two signatures differ."""
    value = lambda column, i: F.substring(F.col(column), 2 * i + 1, 2)
    return sum(((value(a, i) != value(b, i)).cast("int") for i in range(CHUNKS * WIDTH)), F.lit(0))


def _links(members: DataFrame, asked: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, other): links between the nodes asked for and the members of the blocks they ask about.

    members has (centre, block, node, linked, text), asked has (centre, block, node, text). Of the members that
    are linked with their centre already, one link in a block is enough.
    """

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros((0, 2), np.int64)]
        if len(left) and len(right):
            theirs, first = shingle_sets(left.column("text"), size)
            owner = np.repeat(np.arange(len(left)), np.diff(first))
            order = np.argsort(theirs, kind="stable")
            theirs, owner, count = theirs[order], owner[order], np.diff(first)
            nodes, linked = left.column("node").to_numpy(), left.column("linked").to_numpy().astype(bool)
            for at in range(0, len(right), 1000):
                own, own_first = shingle_sets(right.column("asked_text").slice(at, 1000), size)
                low, high = np.searchsorted(theirs, own, "left"), np.searchsorted(theirs, own, "right")
                for i, node in enumerate(right.column("asked_node").slice(at, 1000).to_pylist()):
                    part = slice(own_first[i], own_first[i + 1])
                    common = np.bincount(owner[suffixes.ranges(low[part], high[part] - low[part])], minlength=len(left))
                    alike = 100 * common >= percent * (count + own_first[i + 1] - own_first[i] - common)
                    alike &= nodes != node
                    others = np.concatenate([nodes[alike & linked][:1], nodes[alike & ~linked]])
                    found.append(np.stack([np.full(len(others), node), others], 1))
        found = np.concatenate(found)
        return pa.table({"node": found[:, 0], "other": found[:, 1]})

    asked = asked.select(*(F.col(x).alias(f"asked_{x}") for x in ("centre", "block", "node", "text")))
    return members.groupBy("centre", "block").cogroup(asked.groupBy("asked_centre", "asked_block")).applyInArrow(compare, "node long, other long")


def _worth_asking(rows: DataFrame, centres: DataFrame, size: int, percent: int) -> DataFrame:
    """(centre, block, node): the blocks in which a node that asks may have links.

    rows has (centre, block, node, member, asks, text), centres has (centre, block, text). Linked sets share `percent` % of
    each at least. So if both are put in one order and that share is cut off their ends, what is left of them has
    a shingle in common. The order starts with shingles that the centre lacks.
    """

    def rarest(left: pa.Table, right: pa.Table) -> pa.Table:
        shingles, first = shingle_sets(left.column("text"), size)
        common, _ = shingle_sets(right.column("centre_text").slice(0, 1), size)
        owner = np.repeat(np.arange(len(left)), np.diff(first))
        known = np.isin(shingles, common)
        order = np.lexsort((shingles, known, owner))
        count = np.diff(first)
        kept = order[np.arange(len(order)) - first[owner] < (count + (-percent * count) // 100 + 1)[owner]]
        taken = left.select(["centre", "block", "node", "member", "asks"]).take(pa.array(owner[kept]))
        return taken.append_column("shingle", pa.array(shingles[kept].astype(np.int64)))

    centres = centres.select(*(F.col(x).alias(f"centre_{x}") for x in ("centre", "block", "text")))
    schema = "centre long, block long, node long, member boolean, asks boolean, shingle long"
    rare = materialize(rows.groupBy("centre", "block").cogroup(centres.groupBy("centre_centre", "centre_block")).applyInArrow(rarest, schema))
    theirs = rare.where("member").groupBy("centre", "shingle", "block").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    own = rare.where("asks").select("centre", "shingle", "node")
    return own.join(theirs, ["centre", "shingle"]).where("least != node OR most != node").select("centre", "block", "node").distinct()


def _in_turns(members: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both with blocks split by who asks: each has its members again for every ASKING nodes that ask about it."""
    turns = asked.groupBy("centre", "block").agg(F.ceil(F.count("*") / ASKING).alias("turns"))
    turn = lambda number: (F.col("block") * 2**32 + number).alias("block")
    again = members.join(turns, ["centre", "block"]).withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)))
    once = asked.join(turns, ["centre", "block"]).select("centre", turn(F.expr("pmod(xxhash64(node), turns)")), "node")
    return again.select("centre", turn(F.col("turn")), "node", "text"), once


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of links (node, other); a component is named by its least node.

    Each round gives every node the least name among its neighbours, then that name's own name, so long
    chains shorten fast. Rounds go on until no name changes.
    """
    both = materialize(links.union(links.select("other", "node")).distinct())
    names = materialize(both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("component")))
    while True:
        around = both.join(names.select(F.col("node").alias("other"), "component"), "other").groupBy("node").agg(F.min("component").alias("least"))
        step = names.join(around, "node").select("node", F.col("component").alias("before"), F.least("component", "least").alias("component"))
        onward = names.select(F.col("node").alias("component"), F.col("component").alias("next"))
        step = materialize(step.join(onward, "component", "left").select("node", "before", F.least("component", "next").alias("component")))
        names = step.select("node", "component")
        if step.where("component != before").isEmpty():
            return names


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """`near_duplicates` with row, the hash of doc_id and text, and first_row, the least one of each group."""
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    signed = materialize(_signed(docs, size))
    nodes = materialize(signed.where("node is not null").groupBy("node").agg(F.min("row").alias("row"), F.max("signature").alias("signature")))
    centres, met = _surroundings(nodes.select("node", "signature"))
    met = materialize(met)
    joined = centres.where("node != centre")
    active = materialize(joined.select("centre").union(met.select("centre")).distinct())
    wanted = centres.join(active, "centre", "left_semi").select("node").union(met.select("node")).union(active).distinct()
    chosen = nodes.join(wanted, "node", "left_semi").select("node", "row")
    texts = materialize(docs.join(_small(chosen), "row").select("node", "text"))

    blocks = materialize(centres.join(active, "centre", "left_semi").groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    dealt = lambda rows, blocks: rows.join(blocks, "centre").select("centre", "node", F.expr("pmod(hash(node), blocks)").alias("block"))
    placed = dealt(centres, blocks)
    middle = blocks.select("centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")).join(texts, F.col("centre") == F.col("node"))
    members = placed.join(texts, "node")
    first = materialize(_links(members.withColumn("linked", F.lit(False)), middle, size, percent))

    linked = materialize(first.select(F.col("node").alias("centre"), F.col("other").alias("node"), F.lit(True).alias("linked")).distinct())
    alone = placed.join(linked, ["centre", "node"], "left_anti").where("node != centre")
    asks = alone.select("centre", "node", "block", F.lit(True).alias("asks"))
    inside = placed.join(asks.union(met.select("centre", "node", F.lit(0), F.lit(True))).select("centre").distinct(), "centre", "left_semi")
    inside = inside.join(asks.drop("block"), ["centre", "node"], "left").select("centre", "block", "node", F.lit(True).alias("member"), F.coalesce("asks", F.lit(False)).alias("asks"))
    # any number of nodes may reach into small surroundings, so they have blocks of their own, with negative numbers
    outside = dealt(met, met.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    outside = outside.select("centre", -1 - F.col("block"), "node", F.lit(False), F.lit(True))
    rows = materialize(inside.union(outside))
    middle = rows.select("centre", "block").distinct().join(texts, F.col("centre") == F.col("node"))
    asked = materialize(_worth_asking(rows.join(texts, "node"), middle, size, percent))
    members, asked = _in_turns(members, asked)
    members = members.join(linked, ["centre", "node"], "left")
    second = _links(members.withColumn("linked", F.coalesce("linked", F.lit(False))), asked.join(texts, "node"), size, percent)
    names = connected(first.union(second))

    signed = signed.join(names, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = signed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min("row").alias("first_row"))
    found = signed.join(least, "component", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"), "row", "first_row")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles, component_id and kept.

    Documents whose sets of `size`-word shingles have an intersection of `percent` % of their union or more
    are linked. component_id is the smallest doc_id that links lead to; kept marks the document of that
    number. Equal sets are linked always; documents without words with nothing. A null doc_id
    is never smallest unless it stands alone, and then it is kept. Of `docs`, only doc_id and text are read.
    """
    return _grouped(docs, size, percent).drop("row", "first_row")


def keep_first(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` that `near_duplicates` keeps: of each group, those of the smallest doc_id.

    All columns stay as they are, whatever their names. Null and empty texts are like no others and stay. A group without any doc_id keeps one text. Rows that repeat a kept doc_id and text stay only once.
    """
    gone = _grouped(docs, size, percent).where("not kept or component_id is null and row != first_row").select("row").distinct()
    copy = F.row_number().over(Window.partitionBy("doc.doc_id", F.xxhash64("doc.text")).orderBy("doc.doc_id"))
    left = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row")).join(gone, "row", "left_anti")
    return left.select("doc", copy.alias("copy")).where("copy = 1").select("doc.*")
