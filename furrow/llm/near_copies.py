"""Join of documents by the Jaccard similarity of their word shingles.

Documents link when their sets of distinct five-word shingles overlap by at least
``percent`` of their union.  The join is exact and runs in these steps:

1. Reduce every text to its set.  Equal sets form one class, named by a hash of the
   set, and only classes are compared.
2. Order shingles from rare to frequent, by loads counted over all documents in a
   fixed number of hash buckets.  Two similar sets must share one of the first
   ``n - ceil(percent * n) + 1`` shingles of that order (the prefix), so a shared
   prefix shingle is a root under which a pair can meet.
3. Compare each member of a root with a few of them, its pivots, by bitmaps of their
   sets.  Large groups of near copies shrink to few components with a few comparisons
   for each member.
4. Roots whose members are still in several components are searched with a signature
   tree (:mod:`furrow.llm.signature_tree`).  Roots with the same members are searched
   once, and a root with very many members is cut into blocks, each pair of which is
   a task of its own.
   A pair that meets under several roots is returned by the first of them that both
   members list, so candidates don't multiply with the shingles that a pair shares.
5. Verify candidates, first on bitmaps as long as the sets need, then on the whole sets;
   contract links to components.

Defined results for odd rows: a text without words (or null) has size 0 and links with
nothing; fewer than five words are one shingle; repeated rows link with each other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm import flat, signature_tree
from furrow.llm.components import components
from furrow.llm.store import free_name, key_filter, may_hold, written

#: Hash buckets whose loads order the shingles from rare to frequent.
LOAD_BITS = 18
#: Members of a root that one search task takes; larger roots are cut into blocks.
BLOCK = 4096
#: Members of a large root that all its members are compared with before trees search the rest.
PIVOTS = 6
#: Roots that each member lists, the first ones in a hashed order, to tell where a pair met before.
LISTED = 16


def set_key(members: np.ndarray) -> int:
    """A signed 64-bit name of a set of shingles."""
    total = np.array([members.sum(dtype=np.uint64) + np.uint64(len(members))])
    return int((flat.mix(total) ^ np.bitwise_xor.reduce(members)).view(np.int64)[0])


def _sets(df: DataFrame, id_column: str, text: str) -> DataFrame:
    """Rows (id, n, key, mark) of each text's set, and rows (bucket, load) of shingle counts.

    ``mark`` is a hash of the text itself, by which later passes find a set's text unread.
    """
    id_type = df.schema[id_column].dataType.simpleString()
    names = ["id", "n", "key", "mark", "bucket", "load"]

    def run(batches):
        loads = np.zeros(1 << LOAD_BITS, np.int64)
        for batch in flat.slices(batches, "text"):
            sets = list(flat.shingle_sets(flat.words(batch.column("text"))))
            loads += np.bincount((np.concatenate(sets) & np.uint64(len(loads) - 1)).astype(np.int64), minlength=len(loads))
            n, none = len(sets), pa.nulls(len(sets), pa.int64())
            sizes = np.fromiter(map(len, sets), np.int64, n)
            keys = np.fromiter((set_key(s) if len(s) else 0 for s in sets), np.int64, n)
            yield pa.record_batch([batch.column("id"), pa.array(sizes), pa.array(keys), batch.column("mark"), none, none], names)
        used = np.flatnonzero(loads)
        if len(used):
            ids, none = pa.nulls(len(used), batch.column("id").type), pa.nulls(len(used), pa.int64())
            yield pa.record_batch([ids, none, none, none, pa.array(used), pa.array(loads[used])], names)

    rows = df.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("mark"))
    return rows.mapInArrow(run, f"id {id_type}, n long, key long, mark long, bucket long, load long")


def bucket_ranks(sets: DataFrame) -> np.ndarray:
    """Rank of every bucket by its load; a table of fixed size."""
    loads = sets.where("bucket is not null").groupBy("bucket").agg(F.sum("load").alias("load")).toArrow()
    total = np.zeros(1 << LOAD_BITS, np.int64)
    total[loads["bucket"].to_numpy()] = loads["load"].to_numpy()
    ranks = np.empty(len(total), np.uint64)
    ranks[np.argsort(total, kind="stable")] = np.arange(len(total), dtype=np.uint64)
    return ranks


def _by_rarity(members: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The members renamed, one to one, so that their order is from rare to frequent."""
    return np.sort(ranks[members & np.uint64(len(ranks) - 1)] << np.uint64(64 - LOAD_BITS) | members >> np.uint64(LOAD_BITS))


def prefix_length(n: int, percent: int) -> int:
    return n - (percent * n + 99) // 100 + 1


def _classes(batches, text: str, ranks: np.ndarray):
    """Per batch, the non-empty sets that this task hasn't met yet, with their keys."""
    met: set[int] = set()
    for batch in flat.slices(batches, text):
        new = []
        for members in flat.shingle_sets(flat.words(batch.column(text))):
            if len(members) and (key := set_key(members)) not in met:
                met.add(key)
                new.append((key, _by_rarity(members, ranks)))
        if new:
            yield new


def _prefixes(docs: DataFrame, text: str, percent: int, ranks, only=None) -> DataFrame:
    """Rows (token, key, n) of every class's prefix, or of the shingles ``only`` may hold."""

    def run(batches):
        for classes in _classes(batches, text, ranks.value):
            parts = [members[: prefix_length(len(members), percent)] for _, members in classes]
            lengths = [len(p) for p in parts]
            token = np.concatenate(parts)
            key, n = (np.repeat(np.array(x), lengths) for x in ([k for k, _ in classes], [len(m) for _, m in classes]))
            if only is not None:
                held = may_hold(only.value, token)
                token, key, n = token[held], key[held], n[held]
            yield pa.record_batch([pa.array(token.view(np.int64)), pa.array(key), pa.array(n)], ["token", "key", "n"])

    return docs.select(text).mapInArrow(run, "token long, key long, n long")


def _root_members(docs: DataFrame, text: str, percent: int, ranks) -> DataFrame:
    """Rows (token, key, n) of the prefix shingles that two classes or more have."""
    ends = _prefixes(docs, text, percent, ranks).groupBy("token").agg(F.min("key").alias("a"), F.max("key").alias("b"))
    roots = written(ends.where("a < b").select("token"), "roots")
    only = docs.sparkSession.sparkContext.broadcast(key_filter(roots, F.col("token")))
    return written(_prefixes(docs, text, percent, ranks, only).join(roots, "token").distinct(), "root-members")


def _signatures(docs: DataFrame, text: str, ranks, marks: DataFrame, keys: DataFrame, **forms: Callable[[np.ndarray], bytes]) -> DataFrame:
    """Rows (key, n) of the named classes and few others, with the set in each of the
    ``forms``, which are functions of its sorted members.  Of each class, one text is read."""
    only = docs.sparkSession.sparkContext.broadcast(key_filter(marks.join(keys, "key"), F.col("mark")))

    def run(batches):
        named = (batch.filter(pa.array(may_hold(only.value, batch.column("mark").to_numpy().view(np.uint64)))) for batch in batches)
        for classes in _classes(named, "text", ranks.value):
            numbers = [pa.array(c, pa.int64()) for c in zip(*((key, len(members)) for key, members in classes))]
            packed = [pa.array([pack(members) for _, members in classes], pa.binary()) for pack in forms.values()]
            yield pa.record_batch([*numbers, *packed], ["key", "n", *forms])

    texts = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("mark"))
    schema = ", ".join(["key long", "n long", *(f"{name} binary" for name in forms)])
    return written(texts.mapInArrow(run, schema).dropDuplicates(["key"]), "signatures")


def _outlined(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose outlines allow a link; long sets needn't travel for the others."""

    def run(batches):
        for batch in batches:
            x, y = ([np.frombuffer(b.as_buffer(), np.uint64) for b in batch.column(c)] for c in "xy")
            sizes = batch.column("n").to_pylist(), batch.column("m").to_pylist()
            keep = [signature_tree.outlines_may_link(*pair, percent) for pair in zip(x, sizes[0], y, sizes[1])]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    outlines = sets.select("key", "n", "outline")
    both = pairs.join(outlines.toDF("a", "n", "x"), "a").join(outlines.toDF("b", "m", "y"), "b")
    return both.select("a", "b", "n", "m", "x", "y").mapInArrow(run, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame, text: str, ranks, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes whose whole sets are similar enough.

    Both tests write their result: were they one stage with the steps that follow, each
    core would hold a Python worker for each test, and each reader would repeat them.
    """

    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        merged = np.sort(np.concatenate((x, y)))
        common = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return 100 * common >= percent * (len(x) + len(y) - common)

    pairs = written(pairs, "candidates")
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    sets = _signatures(docs, text, ranks, marks, keys, members=np.ndarray.tobytes, outline=signature_tree.outline)
    pairs, sets = written(_outlined(pairs, sets, percent), "outlined"), sets.select("key", "members")
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")

    def run(batches):
        for batch in batches:
            keep = [similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)) for x, y in zip(batch.column("x"), batch.column("y"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return written(both.mapInArrow(run, "a long, b long"), "similar")


def _size_fits(percent: int):
    return F.expr(f"100 * least(n, m) >= {percent} * greatest(n, m)")


def _pivot_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each member of a root next to the root's pivots, if their bitmaps allow a link.

    Pivots are the first members in several hashed orders, so roots with the same members
    have the same ones; a root with few members has a single pivot.
    """
    first = [F.min(F.struct(F.xxhash64(F.lit(i), "key"), "key", "n")) for i in range(PIVOTS)]
    pivots = members.groupBy("token").agg(F.count("*").alias("count"), F.array(*first).alias("pivots"))
    pivots = pivots.select("token", F.explode(F.when(F.col("count") > signature_tree.FEW, F.col("pivots")).otherwise(F.slice("pivots", 1, 1))).alias("pivot"))
    pairs = members.join(pivots, "token").select(F.col("key").alias("a"), "n", F.col("pivot.key").alias("b"), F.col("pivot.n").alias("m"))
    pairs = pairs.where("a <> b").where(_size_fits(percent)).groupBy("a", "b").agg(F.first("n").alias("n"), F.first("m").alias("m"))
    both = pairs.join(sets.select(F.col("key").alias("a"), F.col("bits").alias("x")), "a").join(sets.select(F.col("key").alias("b"), F.col("bits").alias("y")), "b")

    def run(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in "xy")
            keep = signature_tree.may_link(x, batch.column("n").to_numpy(), y, batch.column("m").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return both.mapInArrow(run, "a long, b long")


def _tree_links(members: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Candidates between the components that still meet under a root."""
    labelled = members.join(labels.toDF("key", "component"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    # Roots with equal members: equal in count, extremes and sum of their keys' halves.
    alike = F.struct(F.count("*").alias("count"), F.min("key"), F.max("key"), F.sum(F.col("key").bitwiseAND(0xFFFFFFFF)))
    roots = labelled.groupBy("token").agg(alike.alias("alike"), F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    roots = roots.groupBy("alike").agg(F.min("token").alias("token")).select("token", F.ceil(F.col("alike.count") / BLOCK).alias("blocks"))
    met = labelled.join(roots, "token").withColumn("root", F.xxhash64("token"))
    listed = met.groupBy("key").agg(F.slice(F.array_sort(F.collect_set("root")), 1, LISTED).alias("listed"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = met.withColumn("own", own).withColumn("other", other)
    placed = placed.select("token", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "key", "component", "own", "root")
    rows = placed.join(sets.select("key", "n", "bits").join(listed, "key"), "key")
    rows = rows.select("token", "i", "j", "key", "component", "own", "root", "n", "bits", "listed")
    rows = rows.repartition("token", "i", "j").sortWithinPartitions("token", "i", "j", "n", "component")

    def run(batches):
        for batch in flat.whole_groups(batches, 3):
            key, component, n, own, root = (batch.column(c).to_numpy() for c in ("key", "component", "n", "own", "root"))
            one_block = batch.column("i").to_numpy() == batch.column("j").to_numpy()
            bits = np.frombuffer(b"".join(batch.column("bits").to_pylist()), np.uint64).reshape(len(key), -1)
            i, j = signature_tree.similar_pairs_in_groups(bits, n, np.append(flat.group_starts(batch, 3), len(key)), percent)
            new = (component[i] != component[j]) & (one_block[i] | (own[i] != own[j]))
            i, j = i[new], j[new]
            new = ~_met_before(_listed_roots(batch.column("listed")), root, i, j)
            yield pa.record_batch([pa.array(key[i[new]]), pa.array(key[j[new]])], ["a", "b"])

    return rows.mapInArrow(run, "a long, b long").distinct()


def _listed_roots(column: pa.Array) -> np.ndarray:
    """The lists as rows of a matrix, filled up with a value that precedes no root."""
    out = np.full((len(column), LISTED), np.iinfo(np.int64).max)
    lengths = column.value_lengths().to_numpy()
    out[np.arange(LISTED) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _met_before(listed: np.ndarray, root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether rows i and j both list a root that precedes the one they meet under."""
    before = np.zeros(len(i), bool)
    for a in range(0, len(i), signature_tree.STEP):
        x, y = listed[i[a : a + signature_tree.STEP]], listed[j[a : a + signature_tree.STEP]]
        earlier = x < root[i[a : a + signature_tree.STEP], None]
        for k in range(LISTED):
            before[a : a + len(x)] |= ((x == y[:, k, None]) & earlier).any(1)
    return before


def _class_components(docs: DataFrame, sets: DataFrame, text: str, percent: int) -> DataFrame:
    """Rows (node, component) of set keys, for classes linked with another class."""
    context = docs.sparkSession.sparkContext
    ranks = context.broadcast(bucket_ranks(sets))
    marks = written(sets.where("n > 0").groupBy("key").agg(F.min("mark").alias("mark")), "marks")
    members = _root_members(docs, text, percent, ranks)
    sets = _signatures(docs, text, ranks, marks, members.select("key").distinct(), bits=signature_tree.bitmap)
    labels = components(_verified(_pivot_links(members, sets, percent), docs, text, ranks, marks, percent))
    more = _verified(_tree_links(members, sets, labels, percent), docs, text, ranks, marks, percent)
    return components(labels.toDF("a", "b").unionByName(more))


def similarity_components(docs: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``set_key``.

    ``component_id`` is the smallest id that links lead to, the row's own included.
    """
    sets = written(_sets(docs, id_column, text), "shingle-sets")
    linked = _class_components(docs, sets, text, percent)
    rows = sets.where("bucket is null").select("id", "n", "key")
    with_words = rows.where("n > 0").join(linked.toDF("key", "component"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    least = with_words.groupBy("component").agg(F.min("id").alias("least"))
    found = with_words.join(least, "component").select("id", "n", F.col("least").alias("component_id"), "key")
    found = found.unionByName(rows.where("n = 0").select("id", "n", F.col("id").alias("component_id"), "key"))
    return found.toDF(id_column, "n_shingles", "component_id", "set_key")


def keep_one_per_component(docs: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component, the row with the smallest id.

    Texts without words all stay.  Of several rows with that id one stays, its set
    being the smallest by key.
    """
    found = similarity_components(docs, id_column, text, percent)
    best = found.where("n_shingles > 0").groupBy("component_id").agg(F.min(F.struct(id_column, "set_key")).alias("best")).select("best.*")
    key, order = free_name(docs, "set_key"), free_name(docs, "copy")
    keyed = _with_set_key(docs, text, key)
    same = keyed[id_column].eqNullSafe(F.col("best_id")) & (keyed[key] == F.col("best_key"))
    kept = keyed.where(F.col(key).isNotNull()).join(best.toDF("best_id", "best_key"), same, "left_semi")
    one = kept.withColumn(order, F.row_number().over(Window.partitionBy(id_column, key).orderBy(F.lit(1)))).where(F.col(order) == 1)
    names = [f"`{c}`" for c in docs.columns]
    return one.select(*names).unionByName(keyed.where(F.col(key).isNull()).select(*names))


def _with_set_key(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the key of each text's set; null for texts without words."""

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = [set_key(s) if len(s) else None for s in flat.shingle_sets(flat.words(batch.column(text)))]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], [*batch.schema.names, name])

    return flat.map_slices(docs, text, add, T.StructType([*docs.schema.fields, T.StructField(name, T.LongType())]))


def similar_documents(spark, data_dir: str) -> DataFrame:
    """The similarity component of every row of ``documents``."""
    return similarity_components(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("set_key")
