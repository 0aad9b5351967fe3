"""Groups of texts whose word shingles overlap, by an exact set-similarity join.

1. Texts with the same set of shingles are one from the start.
2. Shingles are ordered rarest first, by a fixed-size table of counts over all texts.
   Two similar sets must share one of the first few in that order (prefix filter).
3. Every shingle that several prefixes share has a hub: the set with the most copies
   among them. The others are its members. Short sketches show which members differ too
   much from the hub and from all other members; these are left out. Each of the others is
   compared to the hub exactly.
4. Sets that are not similar to their hub may still be similar to each other. They are
   then described by what they lack and add against the hub. Two of them can only be
   similar if these differences overlap by a known amount. A few members are compared
   directly, with a length and a suffix filter; of more, a second prefix filter with
   positional and suffix filters finds the pairs. Each pair is verified once.

A large group of near copies thus costs one comparison for each member and few pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.shingles import mix, shingle_sets, small_batches
from hirelens.operators.membership import may_pass, passing_values
from hirelens.session import checkpoint_dir, scratch_path

WORDS = 5
PERCENT = 75
#: Cells of the table of counts. It only decides the order of shingles; any order gives the same groups.
COUNT_CELLS, BLOCK_CELLS = 1 << 24, 1 << 14
#: Differences are counted in so many hash ranges to bound how far they overlap (suffix filter).
RANGES = 16
#: Up to so many members of one hub are compared in one task; more are joined on what they changed.
FEW = 64
#: Up to so many members of one hub are told apart by their sketches in one task.
SKETCHED = 4096


def cells(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(40)).astype(np.int64)


def count_shingles(docs: DataFrame) -> np.ndarray:
    """For each cell, how often its shingles occur in all texts, as a byte on a logarithmic scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_CELLS, np.uint8)  # one task counts to 255, which is frequent enough
        for batch in batches:
            for own in shingle_sets(batch.column(0), WORDS):
                at = cells(own)
                total[at] = np.maximum(total[at], total[at] + np.uint8(1))  # two shingles of one text in one cell count once
        blocks = total.reshape(-1, BLOCK_CELLS)
        used = np.flatnonzero(blocks.any(1))
        yield pa.record_batch({"block": pa.array(used, pa.int32()), "counts": pa.array([zlib.compress(blocks[k].tobytes(), 1) for k in used], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(zlib.decompress(counts.as_py()), np.uint8)
                total[block] = total.get(block, 0) + part.astype(np.float64)
        levels = [np.minimum(255, 6 * np.log2(1 + x)).astype(np.uint8).tobytes() for x in total.values()]
        yield pa.record_batch({"block": pa.array(total, pa.int32()), "counts": pa.array(levels, pa.binary())})

    schema = "block int, counts binary"
    out = np.zeros((COUNT_CELLS // BLOCK_CELLS, BLOCK_CELLS), np.uint8)
    for row in docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        out[row.block] = np.frombuffer(row.counts, np.uint8)
    return out.ravel()


def lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *parts])))


def rarest(own: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The part of a shingle set that a similar set must meet, rarest shingles first."""
    order = np.argsort(levels[cells(own)], kind="stable")
    return own[order[: len(own) + 1 + -PERCENT * len(own) // 100] if len(own) else order].view(np.int64)


def sketch(own: np.ndarray) -> bytes:
    """For each of some hash ranges, whether the set has an odd number of shingles there, as a bit.

    Two sets differ by at least as many shingles as their sketches by bits. There are about
    as many bits as shingles, and always a power of two.
    """
    bits = 1 << max(6, (len(own) - 1).bit_length())
    return np.packbits(np.bincount((own & np.uint64(bits - 1)).view(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def describe(docs: DataFrame) -> DataFrame:
    """doc_id, size, digests and sketch of each text's shingle set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            sizes, prints, others, sketches = [], [], [], []
            for own in shingle_sets(batch.column(1), WORDS):
                sizes.append(len(own))
                prints.append(own.sum(dtype=np.uint64))
                others.append(mix(own ^ np.uint64(len(own))).sum(dtype=np.uint64))
                sketches.append(sketch(own))
            as_long = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), as_long(prints), as_long(others), pa.array(sketches, pa.binary())], ["doc_id", "size", "a", "b", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, size long, a long, b long, sketch binary")


def with_ids(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Small batches of the rows (doc_id, text) whose id passes the filter."""
    for batch in small_batches(batches, 1):
        batch = batch.filter(pa.array(may_pass(bits, batch.column(0).fill_null(0).to_numpy())))
        if len(batch):
            yield batch


def halves_of_prefixes(docs: DataFrame, counts: Broadcast[np.ndarray], ids: Broadcast[np.ndarray]) -> DataFrame:
    """The first half of each shingle that a text similar to one of the documents in `ids` must meet."""

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_ids(batches, ids.value):
            halves = [(rarest(own, counts.value) >> 32).astype(np.int32) for own in shingle_sets(batch.column(1), WORDS)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(halves))], ["half"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(halve, "half int")


def unfold_prefixes(docs: DataFrame, counts: Broadcast[np.ndarray], ids: Broadcast[np.ndarray], bits: Broadcast[np.ndarray]) -> DataFrame:
    """shingle, id, size and place of every prefix shingle whose first half passes the filter, for the documents in `ids`.

    Prefixes are cut and unfolded by one function: with a second one behind the first, each
    task would hold two Python processes, which stay in memory for the steps that follow.
    """

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_ids(batches, ids.value):
            sizes, places, shingles = [], [], []
            for own in shingle_sets(batch.column(1), WORDS):
                prefix = rarest(own, counts.value)
                place = np.flatnonzero(may_pass(bits.value, prefix >> 32))
                sizes.append(len(own)), places.append(place), shingles.append(prefix[place])
            row = np.repeat(np.arange(len(batch)), [len(x) for x in places])
            columns = [pa.array(np.concatenate(shingles)), batch.column(0).take(pa.array(row)), pa.array(np.array(sizes, np.int64)[row]), pa.array(np.concatenate(places))]
            yield pa.RecordBatch.from_arrays(columns, ["shingle", "id", "size", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(unfold, "shingle long, id long, size long, place long")


def shared_shingles(docs: DataFrame, counts: Broadcast[np.ndarray], texts: DataFrame) -> DataFrame:
    """shingle, id, copies, size and place of every prefix shingle that several of `texts` have, and of a few others."""
    context = docs.sparkSession.sparkContext
    ids = context.broadcast(passing_values(texts, "id"))  # copies of a text would make all of its shingles shared
    # half a hash is enough to tell most shingles apart, and takes less room
    repeated = halves_of_prefixes(docs, counts, ids).groupBy("half").count().where("count > 1")
    bits = context.broadcast(passing_values(repeated, "half"))
    return stored(unfold_prefixes(docs, counts, ids, bits).join(texts.select("id", "copies"), "id"))


def stored(rows: DataFrame) -> DataFrame:
    """The rows as a compressed table in the shared folder, to be read more than once."""
    path = scratch_path(rows.sparkSession, "similar-texts")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def hub_members(shared: DataFrame) -> DataFrame:
    """(hub, id) for every text that shares a prefix shingle with a hub.

    Where no third text has the shingle, pairs that fail the length or the positional
    filter are left out.
    """
    hubs = shared.groupBy("shingle").agg(F.max(F.struct("copies", (-F.col("id")).alias("minus_id"), "size", "place")).alias("h"), F.count("*").alias("texts"))
    hubs = hubs.where("texts > 1").select("shingle", (-F.col("h.minus_id")).alias("hub"), F.col("h.size").alias("hub_size"), F.col("h.place").alias("hub_place"), "texts")
    pairs = shared.join(stored(hubs), "shingle").where("id != hub")
    rest = F.least(F.col("size") - F.col("place"), F.col("hub_size") - F.col("hub_place"))
    enough = PERCENT * F.greatest("size", "hub_size") <= 100 * F.least("size", "hub_size")
    enough &= (100 + PERCENT) * (rest + F.least("place", "hub_place")) >= PERCENT * (F.col("size") + F.col("hub_size"))
    pairs = pairs.where((F.col("texts") > 2) | enough).select("hub", "id").distinct()
    return stored(pairs)  # takes less room than a checkpoint, which is not compressed


def counted(pairs: DataFrame) -> DataFrame:
    """(hub, id) with the hub's number of `members`."""
    return pairs.join(pairs.groupBy("hub").agg(F.count("*").alias("members")).checkpoint(), "hub")


def has_near(sizes: np.ndarray, sketches: list[bytes]) -> np.ndarray:
    """For each set, whether it may be similar to another one, as far as sizes and sketches tell."""
    found, widths = np.zeros(len(sizes), bool), np.array([len(x) for x in sketches])
    for width in np.unique(widths).tolist():
        # a similar set has no more than 4/3 of the shingles, so its sketch is at most twice as wide
        own, wider = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        near = np.concatenate([own, wider])
        read = lambda rows: np.frombuffer(b"".join(sketches[k] for k in rows), np.uint64)
        words = np.concatenate([read(own).reshape(-1, width // 8), np.bitwise_xor.reduce(read(wider).reshape(-1, 2, width // 8), 1)])
        for k, row in enumerate(own):
            differ = np.bitwise_count(words[k + 1 :] ^ words[k]).sum(1, dtype=np.int64)
            other = near[k + 1 :]
            fits = other[(100 + PERCENT) * differ <= (100 - PERCENT) * (sizes[row] + sizes[other])]
            found[fits] = True
            found[row] |= len(fits) > 0
    return found


def near_members(members: DataFrame, described: DataFrame) -> DataFrame:
    """The pairs (hub, id) of `members` without those that can be similar neither to their hub nor to another member of it.

    Hubs with more than SKETCHED members keep them all.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hubs, chosen = [], []
            for hub, sets in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids, sizes, sketches = (sets.values.field(k) for k in range(3))
                ids = ids.to_numpy()
                ids = ids[has_near(sizes.to_numpy(), sketches.to_pylist()) & (ids != hub)]
                hubs.append(np.full(len(ids), hub, np.int64)), chosen.append(ids)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (hubs, chosen)], ["hub", "id"])

    crowds, others = members.where(F.col("members") > SKETCHED), members.where(F.col("members") <= SKETCHED).select("hub", "id")
    sets = others.union(others.select("hub", F.col("hub").alias("id")).distinct())
    sets = sets.join(described.select(F.col("doc_id").alias("id"), "size", "sketch"), "id")
    sets = sets.groupBy("hub").agg(F.collect_list(F.struct("id", "size", "sketch")).alias("sets"))
    return stored(sets.mapInArrow(choose, "hub long, id long").distinct().union(crowds.select("hub", "id")))


def with_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """hub, id and the shingle sets of both for every member.

    The sets are made anew from the texts, which is cheaper than to keep those of all texts.
    """

    def sets(column: str) -> DataFrame:
        bits = docs.sparkSession.sparkContext.broadcast(passing_values(members, column))

        def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in with_ids(batches, bits.value):
                found = [x.view(np.int64) for x in shingle_sets(batch.column(1), WORDS)]
                yield pa.RecordBatch.from_arrays([batch.column(0), lists(found)], [column, "shingles"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collect_sets, f"{column} long, shingles array<long>")

    own = members.select("hub", "id").join(sets("id"), "id")
    return own.join(sets("hub").withColumnRenamed("shingles", "hub_shingles"), "hub").select("hub", "id", "shingles", "hub_shingles")


def compare(own: np.ndarray, hub: np.ndarray) -> tuple[int, int, np.ndarray]:
    """(cost, spare, change) of a set against its hub.

    `change` holds first what the set adds and then what it lacks, `cost` weighs both,
    and `spare` is how much may differ. The two are similar if the cost is no more.
    """
    added, lacking = np.setdiff1d(own, hub, True), np.setdiff1d(hub, own, True)
    return 100 * len(lacking) + PERCENT * len(added), (100 - PERCENT) * len(hub), np.concatenate([added, lacking])


def link_few(members: pa.Table) -> pa.Table:
    """(a, b) of all similar sets among a hub and its members, which are few."""
    ids, hub = members["id"].to_numpy(), members["hub"][0].as_py()
    pairs = zip(members["shingles"], members["hub_shingles"], strict=True)
    costs, spares, changes = zip(*(compare(a.values.to_numpy(), b.values.to_numpy()) for a, b in pairs), strict=True)
    costs, spare = np.array(costs), spares[0]
    linked = costs <= spare
    # two members are similar if (100 + PERCENT) * common changes >= both costs - spare
    needed = costs[:, None] + costs - spare
    ranges = np.array([np.bincount(x % RANGES, minlength=RANGES) for x in changes])
    most = np.minimum(ranges[:, None], ranges).sum(2)
    a, b = np.nonzero(np.triu(((100 + PERCENT) * most >= needed) & ~(linked[:, None] & linked), 1))
    common = np.array([len(np.intersect1d(changes[i], changes[j], True)) for i, j in zip(a, b, strict=True)], np.int64)
    similar = (100 + PERCENT) * common >= needed[a, b]
    return pa.table({"a": np.concatenate([ids[linked], ids[a[similar]]]), "b": np.concatenate([np.full(linked.sum(), hub), ids[b[similar]]])})


def link_many(pairs: DataFrame) -> DataFrame:
    """(a, b) like link_few, for hubs with any number of members."""

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, spares, found = [], [], []
            for own, hub in zip(batch.column(2), batch.column(3), strict=True):
                cost, spare, change = compare(own.values.to_numpy(), hub.values.to_numpy())
                costs.append(cost), spares.append(spare), found.append(change)
            ranges = lists([np.bincount(x % RANGES, minlength=RANGES) for x in found])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(costs, pa.int64()), pa.array(spares, pa.int64()), lists(found), ranges], ["hub", "id", "cost", "spare", "change", "ranges"])

    kinds = "hub long, id long, cost long, spare long, change array<long>, ranges array<long>"
    compared = stored(pairs.mapInArrow(changes, kinds).withColumn("linked", F.col("cost") <= F.col("spare")))
    return compared.where("linked").select(F.col("hub").alias("a"), F.col("id").alias("b")).union(links_of_many(compared))


def links_of_many(crowds: DataFrame) -> DataFrame:
    """Pairs of members that share enough of the first of their changes; those that members add come first."""
    least = F.when(F.col("linked"), F.col("cost") + 1).otherwise(F.col("cost") - F.col("spare") + 1)
    first = F.size("change") - F.ceil(least / (100 + PERCENT)).cast("int") + 1
    about = F.struct("id", "cost", "linked", F.size("change").alias("n"), "ranges")
    rows = crowds.select("hub", "spare", about.alias("a"), F.slice("change", F.lit(1), F.greatest(F.lit(0), first)).alias("first"))
    rows = rows.select("hub", "spare", "a", F.posexplode("first").alias("place", "shingle"))
    other = rows.select("hub", "shingle", F.col("a").alias("b"), F.col("place").alias("b_place"))
    needed = F.col("a.cost") + F.col("b.cost") - F.col("spare")
    rest = F.least(F.col("a.n") - F.col("place"), F.col("b.n") - F.col("b_place"))
    most = sum((F.least(F.col("a.ranges")[k], F.col("b.ranges")[k]) for k in range(RANGES)), F.lit(0))
    fits = ~(F.col("a.linked") & F.col("b.linked")) & ((100 + PERCENT) * F.least(rest, most) >= needed)
    pairs = rows.join(other, ["hub", "shingle"]).where((F.col("a.id") < F.col("b.id")) & fits)
    pairs = pairs.select("hub", F.col("a.id").alias("a"), F.col("b.id").alias("b"), needed.alias("needed")).distinct()
    side = lambda name: crowds.select("hub", F.col("id").alias(name), F.col("change").alias(f"change_{name}"))
    verified = pairs.join(side("a"), ["hub", "a"]).join(side("b"), ["hub", "b"])
    return verified.where((100 + PERCENT) * F.size(F.array_intersect("change_a", "change_b")) >= F.col("needed")).select("a", "b")


def connect(links: DataFrame) -> DataFrame:
    """(id, component) of every linked id: the least id that it can reach."""
    both = links.select(F.col("a").alias("id"), F.col("b").alias("to")).union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy("id").agg(F.min(F.least("id", "to")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("id").alias("to"), "component"), "to").groupBy("id").agg(F.min("component").alias("near"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("far"))
        moved = labels.join(near, "id").join(jump, "component").select("id", F.least("component", "near", "far").alias("component"), F.col("component").alias("before"))
        moved = moved.checkpoint()
        labels = moved.select("id", "component")
        if moved.where("component != before").isEmpty():
            return labels


def group_similar_texts(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `docs` (doc_id, text).

    Two texts are linked if their sets of WORDS-word shingles have at least PERCENT %
    of all their shingles in common; component_id is the least doc_id reachable by
    links. A text of fewer words is one shingle. Null texts and those without words have
    none and are linked with nothing. Rows with equal doc_id count as one document.
    """
    checkpoint_dir(docs.sparkSession)
    same = ["size", "a", "b"]
    described = stored(describe(docs))
    texts = described.where("size > 0 and doc_id is not null").groupBy(same).agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    # the prefixes themselves are made anew when they are needed, and take no room
    counts = docs.sparkSession.sparkContext.broadcast(count_shingles(docs))
    members = counted(near_members(counted(hub_members(shared_shingles(docs, counts, texts))), described))
    few, many = members.where(F.col("members") <= FEW), members.where(F.col("members") > FEW)
    links = with_sets(docs, few).groupBy("hub").applyInArrow(link_few, "a long, b long").union(link_many(with_sets(docs, many)))
    components = texts.join(connect(links), "id", "left").select(*same, F.coalesce("component", "id").alias("component")).checkpoint()
    return described.join(components, same, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """group_similar_texts of all documents of a folder of tables."""
    return group_similar_texts(spark.read.parquet(f"{tables}/documents.parquet"))
