"""Group similar documents by a chosen-path set similarity join.

Every document has a signature of minwise tokens.  Trees branch documents by
tokens of the signature: each node chooses which ones, and documents that
share a chosen token go on together.  Several independent trees bring the
wanted recall.  In each node, the likeliest links are confirmed on the full
shingle sets first.  Documents that these leave in different groups are then
compared on the full sets, every one with every other of its node, whatever
the node's size.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.arrow_batches import map_texts, read_table, ship_package, slices, stored, texts_of
from stakelens.llm.components import components
from stakelens.llm.word_hashes import UNSPACED, distinct_per_text, find_words, mixed, range_hashes

#: Words in a shingle, and the similarity in percent from which documents are linked.
SHINGLE, SIMILARITY = 5, 80
#: Minwise tokens in a signature.
TOKENS = 128
#: Trees, their least depth, and the chance of a second branch at each node. A pair at the similarity threshold survives
#: one tree with a chance of about 0.64. As all trees share one signature, 14 of them lose about 5 in a million.
TREES, DEPTH, SECOND = 14, 3, 0.25
#: Documents in a block.  Larger nodes branch on, by up to so many levels, and are compared block by block if they are
#: still larger then.  At the last level a pair at the threshold is still together in a tree with a chance of about 0.45,
#: and 14 trees lose about 1 in 4000.
NODE, FURTHER = 400, 4
#: Shingles in a block of full sets, and how many a document counts for at least.
BLOCK_SHINGLES, LEAST_SHINGLES = 1 << 18, 600
#: Estimates from which a pair is taken as sure, and below which it is out (3.4 and 5.7 standard errors from the threshold).
SURE, POSSIBLE = 0.92, 0.6
#: Spanning forests of unsure pairs that a node hands on, in each of two orders.
FORESTS = 3
#: Keys over which the copies of one set are spread.
SPREAD = 32

_rng = np.random.default_rng(23)
_FACTORS = _rng.integers(0, 1 << 63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, TOKENS, np.uint64)


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and the number of the text; a shorter text is one shingle."""
    words = find_words(texts, UNSPACED, lower=True)
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), shingles)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles - words.first[:-1], shingles)
    end = np.minimum(start + size, words.first[owner + 1])
    return distinct_per_text(range_hashes(words.hashes(), start, end), owner)


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """16 bits of the minwise token under each of ``TOKENS`` orders, for the sets that begin at ``first``."""
    out = np.empty((len(first), TOKENS), np.uint16)
    for i in range(TOKENS):
        ranks = ((hashes * _FACTORS[i] + _SHIFTS[i]) >> np.uint64(32)).astype(np.uint32)
        out[:, i] = np.minimum.reduceat(ranks, first) & 0xFFFF
    return out


def branch(tokens: np.ndarray, rows: np.ndarray, paths: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow documents (rows of ``tokens``) down from their nodes; a node is the hash of its path."""
    for level in range(levels):
        draw = mixed(paths + np.uint64(level + 1))
        more = (draw >> np.uint64(32)) < np.uint64(int(SECOND * (1 << 32)))
        rows, paths = np.concatenate([rows, rows[more]]), np.concatenate([paths, mixed(paths[more])])
        choice = mixed(np.concatenate([draw, draw[more] + np.uint64(1)])) % np.uint64(TOKENS)
        paths = mixed(paths ^ mixed(choice * np.uint64(65536) + tokens[rows, choice.astype(np.int64)]))
    return rows, paths


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, TOKENS)


def node_links(tokens: np.ndarray) -> list[tuple[int, int]]:
    """Pairs within one node that are worth confirming, as (earlier, later) rows.

    Sure pairs form stars around the earliest document.  Between the groups so
    found, spanning forests follow: of the likeliest pairs, and of pairs with the
    documents most like all others, since edited copies are nearest to their
    original.  The number of pairs is linear in that of documents.
    """
    count = len(tokens)
    group, central = np.arange(count), np.zeros(count)
    links, open_pairs = [], []
    for later in range(1, count):
        alike = np.count_nonzero(tokens[:later] == tokens[later], axis=1) / TOKENS
        central[:later] += alike
        central[later] += alike.sum()
        sure = np.flatnonzero(alike >= SURE)
        if len(sure):
            links.append((int(sure[0]), later))
            for other in np.unique(group[sure]).tolist():
                if other != group[sure[0]]:
                    links.append((int(sure[group[sure] == other][0]), later))
            merged = np.unique(group[sure])
            group[later] = merged[0]
            group[:later][np.isin(group[:later], merged)] = merged[0]
        for earlier in np.flatnonzero((alike >= POSSIBLE) & (alike < SURE)).tolist():
            open_pairs.append((-alike[earlier], earlier, later))
    open_pairs = [pair for pair in open_pairs if group[pair[1]] != group[pair[2]]]
    for order in (None, lambda pair: -central[pair[1]] - central[pair[2]]):
        waiting = sorted(open_pairs, key=order)
        for _ in range(FORESTS):
            of, rest = group.copy(), []
            for pair in waiting:
                one, other = of[pair[1]], of[pair[2]]
                if one == other:
                    rest.append(pair)
                else:
                    of[of == other] = one
                    links.append(pair[1:])
            waiting = rest
    return links


def _children(ids: pa.Array, tokens: np.ndarray, rows: np.ndarray, paths: np.ndarray, levels: int) -> pa.RecordBatch:
    """``node`` and ``id`` of documents after some more levels."""
    rows, paths = branch(tokens, rows, paths, levels)
    order = np.lexsort((rows, paths))
    rows, paths = rows[order], paths[order]
    new = np.ones(len(rows), bool)  # two branches may choose the same token
    new[1:] = (rows[1:] != rows[:-1]) | (paths[1:] != paths[:-1])
    return pa.RecordBatch.from_pydict({"node": pa.array(paths[new].view(np.int64)), "id": ids.take(pa.array(rows[new]))})


def plant_trees(sketches: DataFrame) -> DataFrame:
    """Nodes of two documents at least: ``node``, ``id`` and ``size``, from ``id`` and ``tokens`` of documents that all differ.

    Nodes above ``NODE`` branch on, so that unlike documents part and the pairs
    in nodes grow with the corpus, not with its square.  Nodes of documents that
    are all alike hardly get smaller and stay large.
    """
    ship_package(sketches.sparkSession)

    def plant(batches):
        roots = mixed(np.arange(TREES, dtype=np.uint64) + np.uint64(97))
        for batch in batches:
            for piece in slices(batch, "tokens"):
                count = piece.num_rows
                yield _children(piece.column(0), _tokens(piece.column(1)), np.tile(np.arange(count), TREES), np.repeat(roots, count), DEPTH)

    def branch_on(batches):
        for batch in batches:
            for piece in slices(batch, "tokens"):
                paths = piece.column(2).to_numpy().view(np.uint64)
                yield _children(piece.column(0), _tokens(piece.column(1)), np.arange(piece.num_rows), paths, 1)

    known, grown = sketches.select("id", "tokens"), None
    nodes = known.mapInArrow(plant, "node long, id long")
    for level in range(FURTHER + 1):
        nodes = stored(nodes)
        nodes = nodes.join(nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"), "node")
        crowded = nodes.where(F.col("size") > NODE)
        last = level == FURTHER or crowded.isEmpty()
        ready = nodes if last else nodes.where(F.col("size") <= NODE)
        grown = grown.union(ready) if grown else ready
        if last:
            return grown
        nodes = crowded.join(known, "id").select("id", "tokens", "node").mapInArrow(branch_on, "node long, id long")


def likely_links(nodes: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` to confirm first, and their ``node``; large nodes are dealt into random blocks."""
    def compare(batches):
        for batch in _whole_nodes(batches):
            links = []
            for (node, _), rows in batch:
                tokens = np.frombuffer(b"".join(row[3] for row in rows), np.uint16).reshape(-1, TOKENS)
                links += [(rows[one][2], rows[other][2], node) for one, other in node_links(tokens)]
            yield pa.RecordBatch.from_pydict({name: pa.array([link[i] for link in links], pa.int64()) for i, name in enumerate(("a", "b", "node"))})

    dealt = nodes.withColumn("block", F.pmod(F.xxhash64("id", "node"), F.ceil(F.col("size") / NODE)))
    together = dealt.join(sketches, "id").select("node", "block", "id", "tokens").repartition("node", "block")
    return together.sortWithinPartitions("node", "block", "id").mapInArrow(compare, "a long, b long, node long")


def block_links(sets: list[np.ndarray], groups: list[int], right: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Links by which similar sets of different groups become one group, as pairs of rows.

    Sets on the left are compared with those on the right, or with each other if there are none.
    """
    lefts, rights = np.flatnonzero(~right), np.flatnonzero(right)
    rights = rights if len(rights) else lefts
    sizes = np.array([len(one) for one in sets])
    begin = np.concatenate([[0], np.cumsum(sizes)])
    known, members = np.unique(np.concatenate(sets), return_inverse=True)
    others = np.concatenate([members[begin[i]:begin[i + 1]] for i in rights.tolist()])
    first = np.cumsum(sizes[rights]) - sizes[rights]
    group, links = np.unique(np.array(groups), return_inverse=True)[1], []
    mine = np.zeros(len(known), np.int32)
    for i in lefts.tolist():
        if (group[rights] == group[i]).all():
            continue
        mine[members[begin[i]:begin[i + 1]]] = 1
        common = np.add.reduceat(mine[others], first)
        mine[members[begin[i]:begin[i + 1]]] = 0
        alike = rights[100 * common >= similarity * (sizes[i] + sizes[rights] - common)]
        for j in alike.tolist():
            if group[i] != group[j]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def remaining_links(nodes: DataFrame, members: DataFrame, groups: DataFrame, similarity: int) -> DataFrame:
    """Links between documents of one node that ``groups`` leaves apart, confirmed on the full sets.

    Each node has a main group, whose documents are compared with all others but
    not with each other.  Both sides are dealt into blocks, and every pair of
    blocks is compared by itself, so that no task grows with a node.
    """
    load = F.greatest(F.length("members") / 8, F.lit(LEAST_SHINGLES)).alias("load")
    known = (members.select("id", load).join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("id", "load", F.coalesce("component", "id").alias("component")))
    placed = stored(nodes.select("node", "id").join(known, "id"))
    shares = placed.groupBy("node", "component").agg(F.sum("load").alias("load"))
    mixed_nodes = stored(shares.groupBy("node").agg(F.max(F.struct("load", "component")).alias("main"), F.sum("load").alias("all"), F.count("*").alias("n"))
                         .where("n > 1").select("node", F.col("main.component").alias("main"), F.col("main.load").alias("main_load"), "all"))
    blocks = lambda weight: F.ceil(weight / BLOCK_SHINGLES).cast("long")
    whole = F.col("all") <= BLOCK_SHINGLES
    sides = placed.join(mixed_nodes, "node").select(
        "node", "id", "component", (~whole & (F.col("component") == F.col("main"))).alias("in_main"),
        F.when(whole, 0).otherwise(blocks(F.col("main_load"))).alias("mains"),
        F.when(whole, 1).otherwise(blocks(F.col("all") - F.col("main_load"))).alias("others"))
    # Blocks of the others come first, those of the main group follow.
    deal = F.xxhash64("id", "node")
    own = F.when(F.col("in_main"), F.col("others") + F.pmod(deal, "mains")).otherwise(F.pmod(deal, "others")).alias("own")
    last = F.when(F.col("in_main"), F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    met = sides.select("node", "id", "component", own, F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("met"))
    tiles = met.select("node", F.struct(F.least("own", "met").alias("one"), F.greatest("own", "met").alias("other")).alias("tile"),
                       "id", "component", (F.col("own") > F.col("met")).alias("right"))

    def compare(batches):
        for batch in _whole_nodes(batches, "members"):
            links = []
            for _, rows in batch:
                sets = [np.frombuffer(row[5], np.uint64) for row in rows]
                found = block_links(sets, [row[3] for row in rows], np.array([row[4] for row in rows]), similarity)
                links += [(rows[one][2], rows[other][2]) for one, other in found]
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    together = tiles.join(members, "id").select("node", F.xxhash64("tile").alias("tile"), "id", "component", "right", "members")
    return together.repartition("node", "tile").sortWithinPartitions("node", "tile", "id").mapInArrow(compare, "a long, b long")


def _whole_nodes(batches, content: str = "tokens"):
    """Lists of (node and block, rows), none of them cut; a list holds about one Arrow batch."""
    rest = []
    for batch in batches:
        for piece in slices(batch, content):
            rest += zip(*(column.to_pylist() for column in piece.columns))
            groups = [(name, list(rows)) for name, rows in groupby(rest, lambda row: row[:2])]
            rest = groups.pop()[1]
            if groups:
                yield groups
    if rest:
        yield [(rest[0][:2], rest)]


def full_sets(wanted: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The shingle sets of the texts whose ``id`` is wanted, as 64-bit hashes in ``members``."""
    def sets(batch):
        hashes, owner = shingle_sets(texts_of(batch), size)
        cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1)).tolist()
        return {"id": batch.column(0), "members": pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())}

    # Both sides grow with the corpus, so they are shuffled at any size.
    return map_texts(texts.join(wanted.hint("merge"), "id", "left_semi"), sets, "id long, members binary").where("length(members) > 0")


def confirmed(links: DataFrame, members: DataFrame, similarity: int) -> DataFrame:
    """Links whose full shingle sets are similar enough."""
    pairs = (links.join(members.withColumnsRenamed({"id": "b", "members": "of_b"}), "b")
             .join(members.withColumnsRenamed({"id": "a", "members": "of_a"}), "a").select("a", "b", "of_a", "of_b"))

    def similar(batch):
        keep = []
        for one, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            common = len(np.intersect1d(one, other, assume_unique=True))
            keep.append(100 * common >= similarity * (len(one) + len(other) - common))
        mask = pa.array(keep, pa.bool_())
        return {"a": batch.column(0).filter(mask), "b": batch.column(1).filter(mask)}

    return map_texts(pairs, similar, "a long, b long", text="of_a")


def group_similar(rows: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of documents linked by similarity, directly or through others.

    Returns one row per input row: the key, ``n_shingles``, ``component_id`` (the
    smallest key of the group) and ``kept`` (whether that is this row's key).
    Words end at ASCII white space, A-Z count as a-z.  Null and empty texts have
    no shingles and are linked with nothing.  Equal sets are always linked.
    Repeated rows stay; a null key has no group and is kept.
    """
    kind = rows.schema[key].dataType.simpleString()
    texts = rows.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def sketch(batch):
        hashes, owner = shingle_sets(texts_of(batch), shingle)
        cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        counts = np.diff(cuts)
        filled = counts > 0
        one, other, tokens = np.zeros(len(counts), np.uint64), np.zeros(len(counts), np.uint64), np.full(len(counts), None, object)
        if filled.any():
            first = cuts[:-1][filled]
            one[filled] = np.add.reduceat(mixed(hashes), first)
            other[filled] = np.add.reduceat(mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)), first)
            tokens[filled] = [row.tobytes() for row in signatures(hashes, first)]
        return {"id": batch.column(0), "n_shingles": pa.array(counts, pa.int64()), "one": pa.array(one.view(np.int64)),
                "other": pa.array(other.view(np.int64)), "tokens": pa.array(tokens, pa.binary())}

    sketches = stored(map_texts(texts, sketch, "id long, n_shingles long, one long, other long, tokens binary"))
    equal = sketches.where("n_shingles > 0").groupBy("one", "other").agg(F.min("id").alias("twin"), F.count("*").alias("copies"))
    distinct = sketches.join(equal.select(F.col("twin").alias("id")), "id", "left_semi").where("tokens is not null").dropDuplicates(["id"])
    distinct = stored(distinct.select("id", "tokens"))
    nodes = stored(plant_trees(distinct))
    likely = stored(likely_links(nodes, distinct))
    large = nodes.where(F.col("size") > NODE)
    members = stored(full_sets(likely.select(F.explode(F.array("a", "b")).alias("id")).union(large.select("id")).distinct(), texts, shingle))
    groups = components(confirmed(likely.select("a", "b").distinct(), members, similarity))
    # In a node of one block, two documents are linked if they may be similar, so others need no second look.
    # Stored, so that Spark can split the join where one node has very many documents.
    second = stored(likely.select("node").union(large.select("node")).distinct())
    unsettled = nodes.join(second, "node", "left_semi").where("size > 2")
    more = remaining_links(unsettled, members, groups, similarity)
    groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    # Any number of copies may share one set, so they are spread over several keys.
    spread = equal.where("copies > 1").select("one", "other", "twin", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    out = (sketches.select("id", "n_shingles", "one", "other", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int").alias("part"))
           .join(spread, ["one", "other", "part"], "left").withColumn("twin", F.coalesce("twin", "id"))
           .join(groups.withColumnRenamed("node", "twin"), "twin", "left"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "twin", "id")).otherwise(F.col("id"))
    return out.select(F.col("id").cast(kind).alias(key), "n_shingles", component.cast(kind).alias("component_id"),
                      F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of landed documents that share 80 percent of their two-word shingles."""
    return group_similar(read_table(spark, tables_dir, "documents", "doc_id", "text"), shingle=2)
