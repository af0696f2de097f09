"""Near-duplicate documents by bottom-k sketches.

Each text becomes its set of word shingles; the ``sketch_size`` smallest
hashes of the set are its sketch (one hash function, bottom-k). The steps:

1. Texts with the same set are one class, found by a digest of the whole set,
   so copies never form pairs.
2. Inverted lists over the retained values bring classes together. A class is
   listed only under its rarest values: two sets as similar as asked for differ
   in few retained values, so their first common value in rarity order lies in
   that short prefix. Very common passages therefore build no lists.
3. In every list each class is first compared with the list's ``CENTRES`` most
   central members. That is linear in the list and joins most of a family of
   copies.
4. Only classes outside a list's largest component are then paired with the
   members of its other components, each pair once. Long lists are split over
   tasks by the number of pairs they need.
5. Candidate pairs pass an estimate on the sketch of their union and are then
   confirmed on the full sets.

Links are followed transitively. For sets no larger than a sketch the
candidate search is exact; for larger ones a pair right at the threshold is
missed with a chance of at most ``MISS_CHANCE``, more similar ones far less.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriframe.llm.scratch import Scratch
from nutriframe.llm.words import WordHashes, lower_words, shingle_set, texts
from nutriframe.operators.components import connected_components

# Chance that the candidate search misses one pair exactly at the threshold.
MISS_CHANCE = 1e-6

# List members that every other member is compared with first.
CENTRES = 16

# Pairs of one list that a task compares before the list is split further.
PAIRS_PER_SPLIT = 500_000

SKETCHES = "doc_id long, n_shingles long, digest binary, sketch array<long>"


def differing_values(sketch_size: int, percent: int) -> int:
    """How many retained values two sets of ``percent`` similarity may differ in.

    A retained value is missing from the other set with a chance of at most
    1 - percent / 100, so the count is binomial; this is its upper bound at
    MISS_CHANCE.
    """
    p = 1 - percent / 100
    tail, count = 1.0, 0
    while tail > MISS_CHANCE and count < sketch_size:
        tail -= comb(sketch_size, count) * p**count * (1 - p) ** (sketch_size - count)
        count += 1
    return count - 1 if count else 0


def _sketches(shingle_words: int, sketch_size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, digests, sketches = [], [], []
            for text in texts(batch):
                values = shingle_set(hashes.of(lower_words(text)), shingle_words)
                counts.append(len(values))
                digests.append(xxhash.xxh3_128_digest(values.tobytes()))
                sketches.append(values[:sketch_size])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(sketches, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "sketch"],
            )

    return run


def _full_sets(shingle_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            nodes, sets = [], []
            rows = zip(batch.column("node").to_pylist(), batch.column("digest").to_pylist(), texts(batch))
            for node, digest, text in rows:
                values = shingle_set(hashes.of(lower_words(text)), shingle_words)
                if xxhash.xxh3_128_digest(values.tobytes()) == digest:
                    nodes.append(node)
                    sets.append(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"]
            )

    return run


def _prefix_lists(classes: DataFrame, percent: int, sketch_size: int) -> DataFrame:
    """Inverted lists: ``value, node, alone, before``.

    ``alone`` counts the retained values that no other class has, ``before``
    holds the shared ones that are rarer than ``value``. Values that only one
    class retains take up its prefix but build no list.
    """
    n = F.col("n_shingles")
    exact = F.floor(n * (100 - percent) / 100) + F.greatest(F.lit(0), F.floor(n * 100 / percent) - sketch_size)
    allowed = F.when(n <= sketch_size, exact).otherwise(differing_values(sketch_size, percent))
    index = classes.select(
        "node", F.size("sketch").alias("retained"), allowed.cast("int").alias("allowed"), F.explode("sketch").alias("value")
    )
    shared = index.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    ordered = (
        index.join(shared, "value")
        .groupBy("node", "retained", "allowed")
        .agg(F.sort_array(F.collect_list(F.struct("members", "value"))).alias("common"))
        .withColumn("alone", F.col("retained") - F.size("common"))
    )
    return (
        ordered.select("node", "alone", "allowed", F.col("common.value").alias("values"), F.posexplode("common.value"))
        .withColumn("position", F.col("pos") + F.col("alone"))
        .where("position <= allowed")
        .select(F.col("col").alias("value"), "node", "alone", F.slice("values", 1, F.col("pos")).alias("before"))
    )


def _similar(one: str, other: str, percent: int) -> Column:
    """Whether two full sets reach the similarity."""
    both = F.size(F.array_intersect(one, other)).cast("long")
    return (100 + percent) * both >= percent * (F.size(one) + F.size(other))


def _may_be_similar(one: Column | str, other: Column | str, percent: int, sketch_size: int) -> Column:
    """Whether the sketch of two sets' union leaves their similarity possible.

    The plain overlap of the sketches bounds the count from above and is much
    cheaper, so it decides first.
    """
    allowed = differing_values(sketch_size, percent)
    both = F.array_intersect(one, other)
    union = F.slice(F.sort_array(F.array_union(one, other)), 1, sketch_size)
    smaller = F.least(F.size(one), F.size(other))
    return (F.size(both) >= smaller - allowed) & (F.size(F.array_except(union, both)) <= allowed)


def _likely(pairs: DataFrame, classes: DataFrame, percent: int, sketch_size: int) -> DataFrame:
    one = classes.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a"))
    other = classes.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b"))
    return (
        pairs.join(one, "a").join(other, "b")
        .where(_may_be_similar("sketch_a", "sketch_b", percent, sketch_size))
        .select("a", "b")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets reach the similarity."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return (
        pairs.join(one, "a").join(other, "b")
        .where(_similar("set_a", "set_b", percent))
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )


def _central_pairs(lists: DataFrame) -> DataFrame:
    """Every list member with the members that have the fewest values of their own.

    That order belongs to the classes, not to a list, so all lists of a family
    of copies agree on its centres and give the same pairs.
    """
    order = Window.partitionBy("value").orderBy("alone", "node")
    central = (
        lists.select("value", "alone", "node").withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= CENTRES)
        .select("value", F.col("node").alias("centre"))
    )
    return (
        lists.select("value", "node").join(central, "value")
        .where("node != centre")
        .select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b"))
        .distinct()
    )


def _remaining_links(
    lists: DataFrame, components: DataFrame, sets: DataFrame, percent: int, sketch_size: int
) -> DataFrame:
    """Links between list members in different components, found at their first common value.

    The members of a list's largest component are paired with outsiders only,
    never with each other. A list that needs many pairs is dealt over several
    keys: its outsiders are divided among them, its members repeated for each.
    The join compares the sets itself and returns links only, not the pairs.
    """
    placed = lists.join(components, "node")
    sizes = placed.groupBy("value", "component").agg(F.count("*").alias("members"))
    outsiders = F.col("members") - F.col("most.members")
    open_lists = (
        sizes.groupBy("value")
        .agg(F.sum("members").alias("members"), F.max(F.struct("members", "component")).alias("most"))
        .where(outsiders > 0)
        .where(F.col("members") > CENTRES + 1)
        .select(
            "value",
            F.col("most.component").alias("largest"),
            F.ceil(outsiders * F.col("members") / PAIRS_PER_SPLIT).cast("int").alias("splits"),
        )
    )
    # These rows are few but each costs many comparisons, so they keep all partitions instead of being merged by size.
    partitions = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = placed.join(open_lists, "value").join(sets, "node").withColumn("previous", F.coalesce(F.try_element_at("before", F.lit(-1)), "node"))
    x = members.where("component != largest").withColumn("split", F.pmod(F.hash("node"), "splits"))
    y = members.withColumn("split", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)))
    x = x.repartition(partitions, "value", "split").alias("x")
    y = y.repartition(partitions, "value", "split").alias("y")
    return x.join(
        y,
        (F.col("x.value") == F.col("y.value"))
        & (F.col("x.split") == F.col("y.split"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.node") < F.col("y.node")))
        # Most later common values are told by their direct predecessor, without comparing whole arrays.
        & (F.col("x.previous") != F.col("y.previous"))
        & ~F.arrays_overlap("x.before", "y.before")
        & _may_be_similar(
            F.slice("x.shingles", 1, sketch_size), F.slice("y.shingles", 1, sketch_size), percent, sketch_size
        )
        & _similar("x.shingles", "y.shingles", percent),
    ).select(F.col("x.node").alias("src"), F.col("y.node").alias("dst"))


def near_duplicates(
    docs: DataFrame, percent: int = 85, shingle_words: int = 5, sketch_size: int = 32
) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` similar (Jaccard).

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id reachable over links) and ``kept``
    (whether it is that document). Words are separated by ASCII white space,
    A-Z in lower case. A text of fewer words than a shingle is one shingle; a
    null or empty text has none and is linked with nothing. Repeated rows are
    copies of each other. A row without an id keeps its place in the output
    with the smallest id of its group, which is null if no member has one.
    """
    spark = docs.sparkSession
    with Scratch(spark, "near-duplicates") as scratch:
        sketches = scratch.save(
            docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
                _sketches(shingle_words, sketch_size), SKETCHES
            ),
            "sketches",
        )
        classes = scratch.save(
            sketches.where("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
            .withColumn("node", F.monotonically_increasing_id()),
            "classes",
        )
        lists = scratch.save(_prefix_lists(classes, percent, sketch_size), "lists")
        listed = lists.select("node").distinct().join(classes.select("node", "doc_id", "digest"), "node")
        sets = scratch.save(
            docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(listed, "doc_id")
            .select("node", "digest", "text")
            .mapInArrow(_full_sets(shingle_words), "node long, shingles array<long>"),
            "sets",
        )

        nodes = lists.select("node").distinct()
        likely = _likely(_central_pairs(lists), classes, percent, sketch_size)
        central = scratch.save(_confirmed(likely, sets, percent), "central-links")
        components = scratch.save(connected_components(nodes, central), "components")
        remaining = scratch.save(_remaining_links(lists, components, sets, percent, sketch_size), "remaining-links")
        components = connected_components(nodes, central.unionByName(remaining))

        grouped = classes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        by_digest = grouped.select("digest", "component").join(smallest, "component").select("digest", "component_id")
        return scratch.keep(
            sketches.select("doc_id", "n_shingles", "digest")
            .join(by_digest, "digest", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
        )
