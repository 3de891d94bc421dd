"""Joins documents whose sets of word n-grams are similar.

Documents that agree on a few MinHash values in a row become candidates. Their
signatures are compared a few values at a time, and a pair is dropped as soon as
it is improbable that its Jaccard similarity reaches the threshold. Documents
tied together by the pairs that are left form clusters, in which the n-grams
themselves are compared. All pairs of a group are compared inside tasks, slice
against slice; what leaves a task grows with its documents, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import components
from tillsight.llm.documents import NO_ID, keyed_texts
from tillsight.llm.text_arrays import BLANK_SEPARATED, RollingHash, TextBlock, binary_column, mix, text_blocks
from tillsight.session import ensure_checkpoint_dir

HASHES, BAND, STEP = 80, 4, 16
#: What a task compares at once: sets and bytes of n-grams in a slice, n-grams in a matrix.
SLICE_SETS, SLICE_BYTES, COLUMNS = 2_000, 1 << 23, 4_096
_FACTORS = np.random.default_rng(77).integers(0, 2**63, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of each row, as 64-bit hashes in order, and where
    each row's begin. A text of fewer words, but not none, is one n-gram."""
    found = block.words(BLANK_SEPARATED)
    codes = RollingHash(found.hashes())
    counts = np.diff(found.first)
    starts = np.arange(len(found.starts))
    room = np.repeat(found.first[1:], counts) - starts
    size = np.minimum(words, np.repeat(counts, counts))
    at = np.flatnonzero(room >= size)
    grams, row = codes.of(at, at + size[at]), np.repeat(np.arange(block.rows), counts)[at]
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    return grams[new], np.searchsorted(row[new], np.arange(block.rows + 1))


def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """For 0, 1, ... compared values, the number of matches below which the
    similarity reaches ``threshold`` with a probability under ``tolerance``
    (before any comparison, all similarities are equally likely)."""
    similarity = (np.arange(20_000) + 0.5) / 20_000
    above = similarity >= threshold
    least = np.zeros(HASHES + 1, np.int64)
    for compared in range(1, HASHES + 1):
        for matches in range(compared + 1):
            weight = matches * np.log(similarity) + (compared - matches) * np.log1p(-similarity)
            weight = np.exp(weight - weight.max())
            if weight[above].sum() >= tolerance * weight.sum():
                least[compared] = matches
                break
    return least


def _signatures(texts: DataFrame, words: int) -> DataFrame:
    """``doc_key``, the 128-bit ``set_one``, ``set_two`` of its n-grams and the MinHash ``signature``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                grams, first = shingle_sets(block, words)
                filled = np.flatnonzero(np.diff(first))
                if len(filled) == 0:
                    continue
                begins = first[filled]
                values = np.stack([
                    np.minimum.reduceat((grams * factor) >> np.uint64(32), begins) for factor in _FACTORS
                ], axis=1).astype(np.uint32)
                sums = [np.add.reduceat(codes, begins).view(np.int64) for codes in (mix(grams), mix(grams ^ _FACTORS[0]))]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_key").take(pa.array(filled + block.first_row)), pa.array(sums[0]), pa.array(sums[1]),
                    binary_column(values, np.full(len(filled), HASHES * 4)),
                ], ["doc_key", "set_one", "set_two", "signature"])

    return texts.select("doc_key", "text").mapInArrow(sign, "doc_key long, set_one long, set_two long, signature binary")


def _in_slices(rows: DataFrame, group: str, sizes: DataFrame) -> DataFrame:
    """Cut each ``group`` of ``rows`` into as many slices as ``sizes`` says, by
    ``node``. Slices ``one`` and ``two`` meet under these numbers, every two of a
    group once; ``own`` is the slice of a row."""
    own = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    met = rows.join(sizes, group).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return met.withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")}).drop("other", "slices")


def _sides(block: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """The rows of the two slices that meet in ``block``, and whether they are the same slice."""
    own, one, two = block.column("own").to_numpy(), block.column("one")[0].as_py(), block.column("two")[0].as_py()
    return np.flatnonzero(own == one), np.flatnonzero(own == two), one == two


def _probable(pairs: DataFrame, nodes: DataFrame, least: np.ndarray) -> DataFrame:
    """The pairs ``a``, ``b`` whose signatures leave the threshold in reach."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, HASHES) for c in ("one", "two"))
            alive, matches = np.arange(len(one)), np.zeros(len(one), np.int64)
            for begin in range(0, HASHES, STEP):
                part = slice(begin, begin + STEP)
                matches = matches + (one[alive, part] == two[alive, part]).sum(axis=1)
                kept = matches >= least[begin + STEP]
                alive, matches = alive[kept], matches[kept]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    signed = lambda node, name: nodes.select(F.col("node").alias(node), F.col("signature").alias(name))
    return (
        pairs.join(signed("a", "one"), "a").join(signed("b", "two"), "b").select("a", "b", "one", "two")
        .mapInArrow(prune, "a long, b long")
    )


def _ties(members: DataFrame, nodes: DataFrame, least: np.ndarray) -> DataFrame:
    """Pairs ``a``, ``b`` that tie the components in a ``bucket`` together wherever
    signatures of two of its members leave the threshold in reach."""

    def tie(block: pa.Table) -> pa.Table:
        signatures = np.frombuffer(b"".join(block.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES)
        labels = np.unique(block.column("component").to_numpy(), return_inverse=True)[1]
        left, right, _ = _sides(block)
        a, b = [], []
        for row in left:
            near = right[labels[right] != labels[row]]
            matches = np.zeros(len(near), np.int64)
            for begin in range(0, HASHES, STEP):
                if len(near) == 0:
                    break
                part = slice(begin, begin + STEP)
                matches = matches + (signatures[near, part] == signatures[row, part]).sum(axis=1)
                kept = matches >= least[begin + STEP]
                near, matches = near[kept], matches[kept]
            if len(near):
                tied, first = np.unique(labels[near], return_index=True)
                a += [row] * len(tied)
                b += near[first].tolist()
                labels[np.isin(labels, tied)] = labels[row]
        node = block.column("node")
        return pa.table({"a": node.take(pa.array(a, pa.int64())), "b": node.take(pa.array(b, pa.int64()))})

    sizes = members.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count(F.lit(1)) / SLICE_SETS).cast("int").alias("slices"))
    apart = _in_slices(members, "bucket", sizes.where("low <> high").select("bucket", "slices"))
    return apart.join(nodes, "node").select("bucket", "one", "two", "own", "node", "component", "signature").groupBy(
        "bucket", "one", "two").applyInArrow(tie, "a long, b long")


def _gram_sets(texts: DataFrame, words: int) -> DataFrame:
    """``node`` and its different n-grams ``grams``, as 32-bit hashes, which change
    a similarity by less than one part in 10,000."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                grams, first = shingle_sets(block, words)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_key").slice(block.first_row, block.rows),
                    binary_column((grams >> np.uint64(32)).astype(np.uint32), np.diff(first) * 4),
                ], ["node", "grams"])

    return texts.select("doc_key", "text").mapInArrow(sets, "node long, grams binary").dropDuplicates(["node"])


def _similar(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the sets at ``left`` are similar to which of those at ``right``."""
    sizes = np.array([len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # n-grams of a single set add nothing to what two sets share
    common = held[column] > 1
    owner, column = np.repeat(np.arange(len(sets)), sizes)[common], (np.cumsum(held > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, (begin, begin + COLUMNS)))
        holds = np.zeros((len(sets), int(column[part.stop - 1]) + 1 - begin), np.float32)
        holds[owner[part], column[part] - begin] = 1
        shared += holds[left] @ holds[right].T
    return shared >= threshold * (sizes[left][:, None] + sizes[right][None, :] - shared.astype(np.float64))


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is linked to over any number of links."""
    roots = np.full(len(linked), -1)
    for start in range(len(linked)):
        reached = np.array([start]) if roots[start] < 0 else ()
        while len(reached):
            roots[reached] = start
            reached = np.flatnonzero(linked[reached].any(axis=0) & (roots < 0))
    return roots


def _links_within(members: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """``node``, ``n``, the documents whose sets differ from the node's but are
    similar, and ``root``, a node it is linked to (itself if to none); one row for
    each slice that a node meets.

    ``members`` has the ``node``, ``cluster`` and number of ``documents`` of each
    different set. All sets of a cluster are compared."""
    sets = _gram_sets(texts.join(members.select(F.col("node").alias("doc_key")), "doc_key", "left_semi"), words)
    sets = sets.join(members, "node").checkpoint()
    sizes = sets.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / SLICE_SETS), F.ceil(F.sum(F.length("grams")) / SLICE_BYTES)).cast("int").alias("slices"))

    def compare(block: pa.Table) -> pa.Table:
        grams = [np.frombuffer(g, np.uint32) for g in block.column("grams").to_pylist()]
        documents = block.column("documents").to_numpy().astype(np.float64)
        left, right, same = _sides(block)
        similar = _similar(grams, left, right, threshold)
        if same:
            np.fill_diagonal(similar, False)
        found, linked = np.zeros(len(grams)), np.zeros((len(grams), len(grams)), bool)
        found[right] = documents[left] @ similar
        found[left] = similar @ documents[right]
        linked[np.ix_(left, right)] = similar
        linked[np.ix_(right, left)] = similar.T
        node = block.column("node")
        return pa.table({"node": node, "n": pa.array(found.astype(np.int64)), "root": node.take(pa.array(_roots(linked)))})

    return _in_slices(sets, "cluster", sizes).select("cluster", "one", "two", "own", "node", "documents", "grams").groupBy(
        "cluster", "one", "two").applyInArrow(compare, "node long, n long, root long")


def similar_documents(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, tolerance: float = 1e-4
) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``threshold``
    between their sets of ``words``-grams (white-space separated, as they are).

    Returns one row per input row: ``doc_id``, ``class_id``, the smallest id that
    a document is linked to directly or through others (its own if to none), and
    ``n_links``, the number of other documents that are similar to it, equal ones
    included. All different sets of a cluster of candidates are compared with each other.

    Texts without words are linked to nothing. Rows without an id have no class.
    Rows that share an id count as one document, with the first text in order.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = keyed_texts(docs).where(F.col("doc_key") != NO_ID)
    least = least_matches(threshold, tolerance)
    signed = _signatures(texts, words).checkpoint()
    nodes = signed.groupBy("set_one", "set_two").agg(F.min("doc_key").alias("node"), F.any_value("signature").alias("signature"))
    copies = signed.select("doc_key", "set_one", "set_two").join(nodes.select("set_one", "set_two", "node"), ["set_one", "set_two"])
    copies = copies.where("doc_key <> node").select(F.col("node").alias("a"), F.col("doc_key").alias("b")).distinct()
    nodes = nodes.dropDuplicates(["node"]).select("node", "signature").checkpoint()

    bands = F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)),
        lambda band: F.struct(F.xxhash64(band, F.substring("signature", band * BAND * 4 + 1, F.lit(BAND * 4))).alias("bucket"),
                              F.xxhash64(band).alias("turn"))))
    members = nodes.select("node", bands.alias("band")).select("node", "band.bucket", "band.turn")
    # the turned ids give each band another first member, to which the others are compared first
    turned = F.col("node").bitwiseXOR(F.col("turn"))
    leaders = members.groupBy("bucket").agg(F.min(turned).alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = members.join(leaders.select("bucket", "leader"), "bucket").select(
        "bucket", "node", F.col("leader").bitwiseXOR(F.col("turn")).alias("leader")).checkpoint()
    pairs = members.where("node <> leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    likely = _probable(pairs, nodes, least).checkpoint()

    # members of one bucket that are still apart have to be compared with each other
    labelled = members.select("bucket", "node").join(components(likely), "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")).checkpoint()
    clusters = components(likely.union(_ties(labelled, nodes, least)).checkpoint()).withColumnRenamed("component", "cluster")

    equal = copies.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("copies"))
    documents = nodes.select("node").join(equal, "node", "left").select("node", (F.coalesce("copies", F.lit(0)) + 1).alias("documents"))
    within = _links_within(clusters.join(documents, "node").checkpoint(), texts, words, threshold).checkpoint()
    links = within.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b"))
    classes = components(links.union(copies))
    similar = within.groupBy("node").agg(F.sum("n").alias("n"))
    counts = documents.join(similar, "node", "left").select(
        "node", (F.coalesce("n", F.lit(0)) + F.col("documents") - 1).alias("n_links")).checkpoint()
    # equal documents have the count of the one that stands for them
    counts = counts.union(copies.join(counts, copies["a"] == counts["node"]).select("b", "n_links"))
    classes = classes.join(counts.dropDuplicates(["node"]), "node")
    return keyed_texts(docs).select("doc_id").join(classes, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))
