"""Near-duplicate documents: chosen-path similarity join over word shingles."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import stored, with_text_columns
from orderflow.llm.graph import components
from orderflow.llm.text import mix, shingle_sets, text_slices

#: Minwise values in a sketch, of 8 bits each: unequal ones agree by chance once in 256 times.
VALUES = 128
#: Independent trees. A pair at the threshold meets in one tree with probability above 0.8.
TREES = 10
#: Documents of one node that are compared with each other.
NODE = 2048
#: Levels below a root after which a node's documents count as alike and are compared in blocks.
LEVELS = 8
#: Estimated similarity below the threshold at which a pair is still confirmed on its full sets.
MARGIN = 0.15
#: Similarity up to which unlinked documents of a large node are told apart by branching once more, and the
#: chance that linked ones meet again in this. Each tree gives them another chance.
ALIKE = 0.7
MEET = 0.9

_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, VALUES, dtype=np.uint64) | np.uint64(1)


def _sketches(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the minwise values that choose a tree's root node, and a sketch of 8-bit values."""
    sizes = np.array([max(1, len(one)) for one in sets])
    items = np.concatenate([one if len(one) else np.zeros(1, np.uint64) for one in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    least = np.empty((len(sets), VALUES), np.uint64)
    for k, multiplier in enumerate(_MULTIPLIERS):
        least[:, k] = np.minimum.reduceat(items * multiplier, starts)
    least = mix(least)
    return least[:, :TREES].view(np.int64), (least & np.uint64(0xFF)).astype(np.uint8)


def sketched(docs: DataFrame, width: int = 5) -> DataFrame:
    """``id``, number of shingles, a digest of the shingle set, and sketches. ``docs``: ``id``, ``text``."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        sizes, prints, tokens, sketches = [], [], [], []
        for _, data, offsets in text_slices(texts):
            sets = shingle_sets(data, offsets, width)
            roots, values = _sketches(sets)
            sizes += map(len, sets)
            prints += [hashlib.blake2b(one.tobytes(), digest_size=16).digest() for one in sets]
            tokens += roots.tolist()
            sketches += [row.tobytes() for row in values]
        types = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
        return [pa.array(c, t) for c, t in zip((sizes, prints, tokens, sketches), types, strict=True)]

    schema = "n_shingles long, print binary, tokens array<long>, sketch binary"
    return with_text_columns(docs, "text", schema, compute, keep_text=False)


def _nodes(texts: DataFrame) -> DataFrame:
    """Documents (``id``) by node: branch on selected minwise values until nodes are small.

    A child with over half of its parent's documents is a group of like texts, which more values
    would only copy; it stays whole and is compared in blocks.
    """
    members = texts.select("id", F.posexplode("tokens").alias("tree", "token"))
    members = members.select("id", F.xxhash64("tree", "token").alias("node"), F.lit(None).cast("long").alias("parent"))
    leaves = None
    for level in range(LEVELS + 1):
        sizes = members.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
        members = stored(members.join(sizes, "node"))
        final = (F.col("size") <= NODE) | F.coalesce(2 * F.col("size") > F.col("parent"), F.lit(False)) | F.lit(level == LEVELS)
        done = members.filter(final).drop("parent")
        leaves = done if leaves is None else leaves.union(done)
        large = members.filter(~final)
        if level == LEVELS or large.isEmpty():
            break
        # Two values, chosen by the node, keep a similar pair together in one child at least.
        chosen = F.explode(F.array(*(F.pmod(F.xxhash64("node", F.lit(k)), F.lit(VALUES)) for k in range(2))))
        members = (
            large.join(texts.select("id", "sketch"), "id")
            .select("id", "node", "size", "sketch", chosen.alias("place"))
            .select(
                "id",
                F.xxhash64("node", "place", F.expr("substring(sketch, int(place + 1), 1)")).alias("node"),
                F.col("size").alias("parent"),
            )
            .distinct()
        )
    return stored(leaves)


_PAIRS = "a long, b long"


def _pairs(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate([np.zeros(0, np.int64), *(pair[k] for pair in found)]) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def _matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(-1, VALUES)


def _spanning(least: float):
    """Per node, the links of a maximum spanning forest over estimated similarities."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.column(0):
                ids = row.values.field("id").to_numpy()
                sketches = _matrix(row.values.field("sketch"))
                best, parent = np.full(len(ids), -1.0), np.zeros(len(ids), np.int64)
                rest, newest = np.arange(1, len(ids)), 0
                while len(rest):
                    near = (sketches[rest] == sketches[newest]).mean(1)
                    closer = near > best[rest]
                    best[rest[closer]], parent[rest[closer]] = near[closer], newest
                    at = int(np.argmax(best[rest]))
                    newest = rest[at]
                    rest = np.delete(rest, at)
                linked = np.flatnonzero(best >= least)
                found.append((ids[linked], ids[parent[linked]]))
            yield _pairs(found)

    return run


_MEMBERS = "tile long, id long, component long, left boolean"


def _crossing(least: float):
    """Per tile, the documents that may have a link to a document of another component."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, row in zip(batch.column(0), batch.column(1), strict=True):
                members = row.values
                parts, left = (members.field(k).to_numpy(zero_copy_only=False) for k in ("component", "left"))
                sketches = _matrix(members.field("sketch"))
                right, likely = np.flatnonzero(~left), np.zeros(len(parts), bool)
                for k in np.flatnonzero(left):
                    others = right[parts[right] != parts[k]]
                    linked = others[(sketches[others] == sketches[k]).mean(1) >= least]
                    likely[linked] = True
                    likely[k] = len(linked) > 0
                found = np.flatnonzero(likely)
                columns = [members.field(k).take(pa.array(found)) for k in ("id", "component", "left")]
                tiles = pa.array(np.full(len(found), tile.as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([tiles, *columns], names=["tile", "id", "component", "left"])

    return run


def _linking(percent: int):
    """Per tile, pairs of components that a confirmed link joins; as many as are needed to join them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0):
                members = row.values
                parts, left = (members.field(k).to_numpy(zero_copy_only=False).copy() for k in ("component", "left"))
                sets = members.field("shingles")
                sizes = sets.value_lengths().to_numpy()
                _, items = np.unique(sets.flatten().to_numpy(), return_inverse=True)
                starts = np.concatenate(([0], np.cumsum(sizes)))
                found = []
                for k in np.flatnonzero(left):
                    here = np.zeros(len(items), np.int64)
                    here[items[starts[k] : starts[k + 1]]] = 1
                    common = np.add.reduceat(here[items], starts[:-1])
                    near = (100 * common >= percent * (sizes + sizes[k] - common)) & (parts != parts[k])
                    others = np.unique(parts[near])
                    found.append((np.full(len(others), parts[k]), others))
                    parts[np.isin(parts, others)] = parts[k]
                yield _pairs(found)

    return run


def _shingles(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``id`` and full shingle set of the documents whose ids are in ``wanted``."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        sets = [one.view(np.int64) for _, data, offsets in text_slices(texts) for one in shingle_sets(data, offsets, width)]
        return [pa.array(sets, pa.list_(pa.int64()))]

    chosen = docs.join(wanted.select("id").distinct(), "id")
    return with_text_columns(chosen, "text", "shingles array<long>", compute, keep_text=False)


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    sets = stored(_shingles(docs, pairs.select(F.col("a").alias("id")).union(pairs.select("b")), width))
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    both = both.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.filter(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def _unresolved(members: DataFrame) -> DataFrame:
    """Members (``node``, ``id``, ``component``) of nodes with several components, and each node's counts.

    ``main`` is the largest component; the node fills ``blocks`` blocks, and what is outside of ``main`` fills ``others``.
    """
    parts = members.groupBy("node", "component").agg(F.count("*").alias("n"))
    parts = parts.groupBy("node").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("all"))
    parts = parts.filter("main.n < all").select(
        "node",
        F.col("main.component").alias("main"),
        F.ceil(F.col("all") / NODE).alias("blocks"),
        F.ceil((F.col("all") - F.col("main.n")) / NODE).alias("others"),
    )
    return members.join(parts, "node")


def _tiles(nodes: DataFrame, known: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Where documents of different components meet: ``node``, ``row``, ``column``, ``id``, ``component``, ``left``.

    A large node of documents that are alike but not linked would take a row for each document and block. Such a
    node branches once more, on so many minwise values at once that documents alike by ``ALIKE`` or less fall into
    small nodes. It does so as often as linked documents need to meet again, which takes fewer rows
    the larger the node is: they grow with a power of its size well below the square.
    """
    members = nodes.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    levels = F.greatest(F.lit(1), F.ceil(F.log("blocks") / -math.log(ALIKE)))
    repeats = F.ceil(-math.log(1 - MEET) / F.pow(F.lit(percent / 100), levels))
    many = F.col("others") > repeats

    large = _unresolved(members.filter("blocks > 1").select("node", "id", "component")).filter(many)
    large = large.select("node", "id", "component", levels.cast("int").alias("levels"), F.explode(F.sequence(F.lit(1).cast("long"), repeats)).alias("repeat"))
    value = "substring(sketch, int(pmod(xxhash64(node, repeat, level), {}) + 1), 1)".format(VALUES)
    values = F.expr(f"transform(sequence(1, levels), level -> {value})")
    branched = large.join(sketches, "id").select(F.xxhash64("node", "repeat", values).alias("node"), "id", "component")

    placed = _unresolved(members.select("node", "id", "component")).filter(~many).unionByName(_unresolved(stored(branched)))
    place = F.xxhash64("id", "node")

    def side(left: bool) -> DataFrame:
        row, column = F.pmod(place, "others"), F.pmod(place, "blocks")
        if left:
            column = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
            chosen = placed.filter("component <> main").withColumn("row", row).withColumn("column", column)
        else:
            row = F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1))
            chosen = placed.withColumn("column", column).withColumn("row", row)
        return chosen.select("node", "row", "column", "id", "component", F.lit(left).alias("left"))

    return side(True).union(side(False))


def near_duplicates(
    docs: DataFrame, percent: int = 85, width: int = 5, key: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent``/100; ``component_id`` is the smallest key reachable over links, and the
    document that has it is kept. Texts without words, empty or null ones too, are linked with
    nothing.

    Equal sets are one text from the start. Texts meet in the nodes of independent random trees.
    A node first proposes the links of a spanning forest. Once those are confirmed on full sets,
    only texts that may be linked to another component are compared again, by their full sets.
    Large nodes of texts that are alike but not linked branch further, so pairs are never written out.
    """
    least = percent / 100 - MARGIN
    plain = docs.select(F.col(key).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    every = stored(sketched(plain, width))
    texts = every.filter("n_shingles > 0 and id is not null").groupBy("print")
    texts = stored(texts.agg(F.min("id").alias("id"), F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch")))
    nodes = _nodes(texts).withColumn("blocks", F.ceil(F.col("size") / NODE))
    sketches = texts.select("id", "sketch")

    # Blocks of a node share its first document, which connects them.
    own = nodes.select("node", "id", F.pmod(F.xxhash64("id", "node"), "blocks").alias("block"))
    first = nodes.filter("blocks > 1").groupBy("node").agg(F.min("id").alias("id"), F.first("blocks").alias("blocks"))
    first = first.select("node", "id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    gathered = own.union(first).distinct().join(sketches, "id").groupBy("node", "block")
    gathered = gathered.agg(F.sort_array(F.collect_list(F.struct("id", "sketch"))).alias("members"))
    forest = stored(gathered.select("members").distinct().mapInArrow(_spanning(least), _PAIRS).distinct())
    links = stored(_confirmed(forest, plain, percent, width))
    known = stored(components(links))

    # What is left: in nodes of several components, all but the largest one against the whole node.
    tiles = _tiles(nodes, known, sketches, percent).join(sketches, "id").groupBy("node", "row", "column")
    tiles = tiles.agg(F.sort_array(F.collect_list(F.struct("id", "component", "left", "sketch"))).alias("members"))
    tiles = tiles.select("members").distinct()
    tiles = tiles.select(F.xxhash64("members.id", "members.left").alias("tile"), "members")
    likely = stored(tiles.mapInArrow(_crossing(least), _MEMBERS))
    rest = likely.join(_shingles(plain, likely, width), "id").groupBy("tile")
    rest = rest.agg(F.collect_list(F.struct("component", "left", "shingles")).alias("members"))
    joined = components(rest.select("members").mapInArrow(_linking(percent), _PAIRS))
    joined = joined.select(F.col("id").alias("part"), F.col("component").alias("whole"))

    labels = texts.select("print", "id").join(known, "id", "left").withColumn("part", F.coalesce("component", "id"))
    labels = labels.join(joined, "part", "left").select("print", F.coalesce("whole", "part").alias("component_id"))
    alone = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("print"))
    found = every.select("id", "n_shingles", alone.alias("print")).join(labels, "print", "left")
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
