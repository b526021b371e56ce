"""Exact Jaccard join of documents over word shingles, with a token-group matrix.

Two documents link when their sets of 5-word shingles reach the least
similarity. A set can only link to one that holds at least that share of its
shingles. Three steps use this bound, and none of them loses a link:

1. A shingle that only one set holds overlaps with nothing. Sets with too many
   of those have no links and are done. Shingles travel as packed arrays.
2. The rest is partitioned into groups: a set joins the leader it shares a
   smallest hash with, if the two do link. The matrix lists, per shingle, the
   groups whose union holds it.
3. A set asks the matrix how much of it the unions of other groups cover. Where
   that is enough, the groups under its rarest shingles are bounded one by one,
   and only those that can hold a link are opened and compared.

Sets are joined with groups and not with each other, so a text with thousands
of near copies costs about one comparison for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steadyload.llm.arrays import fold_case, mix, shingles, split_words, text_blocks
from steadyload.llm.components import components
from steadyload.llm.staging import compressed, restored, staged

SHINGLE_WORDS = 5
#: Sets link when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
#: Bytes of text that are split into shingles at a time; working memory is about 40 times as much.
TEXT_BLOCK = 1 << 18
#: Shingles gathered before they are sent out by bucket, and those of a bucket.
PAGE_SHINGLES, BUCKET_SHINGLES = 750_000, 8_000_000
#: Shingles sorted at a time when sets are spread over rows; a larger set goes alone.
SPREAD_SHINGLES = 1 << 20
#: Different smallest hashes of a set. They say how many others are like it, and by them it looks for a leader.
LEADER_HASHES = 24
#: Shingles of the sets that a page of a group holds.
GROUP_PAGE = 1 << 16
#: Stands for a missing id, which counts as the largest.
NO_ID = (1 << 63) - 1
#: Marks a shingle that several sets of the page hold.
SEVERAL = 0xFFFF


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for block in text_blocks(column, TEXT_BLOCK):
        hashes, first = shingles(split_words(block, fold_case()), SHINGLE_WORDS)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(hashes[a:b])


def set_id(tokens: np.ndarray) -> bytes:
    return hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()


class Page:
    """Documents of one task whose shingles go out together."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.members: list[int] = []
        self.sets: dict[bytes, int] = {}
        self.tokens: list[np.ndarray] = []
        self.count = 0

    def add(self, key: int | None, tokens: np.ndarray) -> None:
        name = set_id(tokens)
        if name not in self.sets:
            self.sets[name] = len(self.tokens)
            self.tokens.append(tokens)
            self.count += len(tokens)
        self.ids.append(NO_ID if key is None else key)
        self.members.append(self.sets[name])

    def full(self, most: int) -> bool:
        return self.count >= most or len(self.tokens) >= SEVERAL - 1

    def rows(self, task: int, place: int, buckets: int) -> Iterator[tuple[int, int, bytes]]:
        """Page number, bucket and packed content: one header, then the shingles of each bucket.

        ``place`` counts the task's pages, as several can hold the same sets.
        """
        names = b"".join(self.sets)
        origin = task.to_bytes(4, "big") + place.to_bytes(8, "big")
        page = int.from_bytes(hashlib.blake2b(names + origin, digest_size=8).digest(), "big", signed=True)
        sizes = np.array([len(tokens) for tokens in self.tokens], np.int64)
        tokens = np.concatenate(self.tokens)
        owner = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
        order = np.argsort(tokens)
        tokens, owner = tokens[order], owner[order]
        starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])[: len(tokens)])
        times = np.diff(np.append(starts, len(tokens)))
        shared = np.bincount(owner[np.repeat(times > 1, times)], minlength=len(sizes))
        header = [np.array([len(self.ids), len(sizes)]), np.array(self.ids), np.array(self.members), sizes, shared]
        yield page, buckets + page % buckets, np.concatenate(header).astype(np.int64).tobytes() + names
        tokens, owner = tokens[starts], np.where(times > 1, SEVERAL, owner[starts]).astype(np.uint16)
        bucket = (tokens % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        # The upper bits, so that a bucket's numbers ascend like its shingles.
        spare = max((((1 << 64) - 1) // buckets).bit_length() - 32, 0)
        rest = (tokens // np.uint64(buckets) >> np.uint64(spare)).astype(np.uint32)[order]
        owner, edges = owner[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
        for number in np.flatnonzero(np.diff(edges)).tolist():
            a, b = edges[number], edges[number + 1]
            yield page, number, packed_shingles(rest[a:b], owner[a:b])


def packed_shingles(rest: np.ndarray, owner: np.ndarray) -> bytes:
    """Ascending numbers and their owners in four to five bytes each.

    Steps between neighbours are small. With bytes of equal weight side by
    side, the upper ones compress to little.
    """
    steps = np.diff(rest, prepend=np.uint32(0))
    planes = [column.view(np.uint8).reshape(len(column), -1).T.tobytes() for column in (steps, owner)]
    return len(rest).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(b"".join(planes), asbytes=True)


def unpacked_shingles(body: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and owners of :func:`packed_shingles`."""
    count = int.from_bytes(body[:8], "little")
    planes = np.frombuffer(pa.Codec("zstd").decompress(body[8:], 6 * count, asbytes=True), np.uint8).reshape(6, count)
    steps, owner = (np.ascontiguousarray(part.T).view(kind).ravel() for part, kind in ((planes[:4], np.uint32), (planes[4:], np.uint16)))
    return np.cumsum(steps, dtype=np.uint32), owner


def batch_of(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


def seen_elsewhere(pages: list[int], bodies: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """For the shingles of one bucket: per page, how many of each set's are on other pages too."""
    found = [unpacked_shingles(body) for body in bodies]
    rest, owner = (np.concatenate(parts) for parts in zip(*found))
    page = np.repeat(np.arange(len(pages)), [len(part) for part, _ in found])
    order = np.argsort(rest, kind="stable")
    same = rest[order][1:] == rest[order][:-1]
    repeated = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
    repeated = repeated[owner[repeated] != SEVERAL]
    found, times = np.unique(page[repeated] << 16 | owner[repeated], return_counts=True)
    edges = np.searchsorted(found >> 16, np.arange(len(pages) + 1))
    for number in np.flatnonzero(np.diff(edges)).tolist():
        part = slice(edges[number], edges[number + 1])
        yield pages[number], np.concatenate([found[part] & 0xFFFF, times[part]]).astype(np.int64).tobytes()


def document_sets(documents: DataFrame, page_shingles: int = PAGE_SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and ``open``: whether other texts hold enough of its shingles.

    ``documents`` has ``doc_id`` (a missing one is :data:`NO_ID`) and ``text``.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About one shingle in seven bytes.
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // 7 // BUCKET_SHINGLES, 1)
    packed = ["page", "bucket", "body"], [pa.int64(), pa.int64(), pa.binary()]

    def pack(batches):
        from pyspark import TaskContext

        task, place, page = TaskContext.get().partitionId(), 0, Page()
        for batch in batches:
            for key, tokens in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1))):
                page.add(key, tokens)
                if page.full(page_shingles):
                    yield batch_of(list(page.rows(task, place, buckets)), *packed)
                    place, page = place + 1, Page()
        if page.ids:
            yield batch_of(list(page.rows(task, place, buckets)), *packed)

    def look_up(table: pa.Table) -> pa.Table:
        pages, bodies = table["page"].to_pylist(), table["body"].to_pylist()
        header = table["bucket"][0].as_py() >= buckets
        rows = [(page, True, body) for page, body in zip(pages, bodies)] if header else [(p, False, b) for p, b in seen_elsewhere(pages, bodies)]
        return pa.Table.from_batches([batch_of(rows, ["page", "header", "body"], [pa.int64(), pa.bool_(), pa.binary()])])

    def finish(table: pa.Table) -> pa.Table:
        rows = list(zip(table["header"].to_pylist(), table["body"].to_pylist()))
        body = next(body for header, body in rows if header)
        count, kinds = np.frombuffer(body, np.int64, 2)
        ids, members, sizes, shared = np.split(np.frombuffer(body, np.int64, 2 * count + 2 * kinds, 16), [count, 2 * count, 2 * count + kinds])
        shared, names = shared.copy(), body[16 + 8 * (2 * count + 2 * kinds) :]
        for answer in (np.frombuffer(body, np.int64) for header, body in rows if not header):
            half = len(answer) // 2
            shared[answer[:half]] += answer[half:]
        enough = (sizes > 0) & (100 * shared >= SIMILARITY * sizes)
        columns = [ids, sizes[members], [names[16 * m : 16 * m + 16] for m in members], enough[members]]
        return pa.table([pa.array(c) for c in columns], ["doc_id", "n_shingles", "set_id", "open"])

    return staged(
        documents.select("doc_id", "text")
        .mapInArrow(pack, "page bigint, bucket bigint, body binary")
        .groupBy("bucket")
        .applyInArrow(look_up, "page bigint, header boolean, body binary")
        .groupBy("page")
        .applyInArrow(finish, "doc_id bigint, n_shingles bigint, set_id binary, open boolean"),
        "shingle-sets",
    )


def open_sets(documents: DataFrame, profile: DataFrame) -> DataFrame:
    """``set_id``, ``size`` and packed ``tokens`` of each set that may have links, once."""
    chosen = staged(profile.filter("open").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "open-ids")

    @F.arrow_udf("struct<name: binary, tokens: binary>")
    def tokens_of(texts):
        found = list(shingle_sets(pa.array(restored(texts), pa.binary()).cast(pa.large_binary()).cast(pa.large_string())))
        columns = [pa.array([set_id(tokens) for tokens in found], pa.binary()), pa.array([tokens.tobytes() for tokens in found], pa.binary())]
        return pa.StructArray.from_arrays(columns, ["name", "tokens"])

    return staged(
        documents.select("doc_id", compressed("text").alias("text"))
        .join(chosen, "doc_id")
        # Called non-deterministic, or the optimizer would apply it to all texts before the join.
        .select("set_id", tokens_of.asNondeterministic()("text").alias("set"))
        .filter("set.name = set_id")
        .groupBy("set_id")
        .agg(F.first("set.tokens").alias("tokens"))
        .withColumn("size", F.octet_length("tokens") / 8),
        "open-sets",
    )


@F.arrow_udf(T.BooleanType())
def linked(left, right):
    """Whether two packed sets reach the least similarity."""
    found = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
        place = np.minimum(np.searchsorted(b, a), len(b) - 1)
        common = int((b[place] == a).sum())
        found.append(100 * common >= SIMILARITY * (len(a) + len(b) - common))
    return pa.array(found, pa.bool_())


@F.arrow_udf(T.ArrayType(T.LongType()))
def smallest_hashes(sets):
    """The set's smallest shingle under each of several orders."""
    orders = [np.uint64(0x9E3779B97F4A7C15 * (r + 1) & 0xFFFFFFFFFFFFFFFF) for r in range(LEADER_HASHES)]
    found = [[mix(np.frombuffer(s.as_buffer(), np.uint64) ^ order).min().view(np.int64) for order in orders] for s in sets]
    return pa.array([[int(value) for value in row] for row in found], pa.list_(pa.int64()))


def blocks_of_sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` (owner, packed set) with about :data:`SPREAD_SHINGLES` in all."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64)) // (8 * SPREAD_SHINGLES)
    edges = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges[:-1], edges[1:]):
        yield batch.slice(a, b - a)


def token_rows(sets: DataFrame, column: str) -> DataFrame:
    """``token``, ``column`` and ``times``, the sets that hold it, for the shingles of packed sets, once per block.

    Sets of one group lie together after sorting, so most of a group's union
    is formed here and not by an exchange.
    """

    def spread(batches):
        for batch in (block for batch in batches for block in blocks_of_sets(batch)):
            names = batch.column(0).dictionary_encode()
            sizes = np.array([len(s) // 8 for s in batch.column(1).to_pylist()], np.int64)
            tokens = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64)
            name = np.repeat(names.indices.to_numpy(), sizes)
            order = np.lexsort((tokens, name))
            tokens, name = tokens[order], name[order]
            first = np.flatnonzero(np.concatenate([[True], (tokens[1:] != tokens[:-1]) | (name[1:] != name[:-1])])[: len(tokens)])
            times = np.diff(np.append(first, len(tokens)))
            tokens, name = tokens[first], name[first]
            for at in range(0, len(tokens), 50_000):
                part = slice(at, at + 50_000)
                columns = [pa.array(tokens[part]), names.dictionary.take(pa.array(name[part])), pa.array(times[part])]
                yield pa.RecordBatch.from_arrays(columns, ["token", column, "times"])

    return sets.select(column, "tokens").mapInArrow(spread, f"token bigint, `{column}` bigint, times bigint")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (``a``, ``b``) of set ids that do link."""
    left = sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("left"), F.col("size").alias("left_size"))
    right = sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("right"), F.col("size").alias("right_size"))
    near = F.least("left_size", "right_size") * 100 >= F.greatest("left_size", "right_size") * SIMILARITY
    return pairs.join(right, "b").join(left, "a").filter(near).filter(linked("left", "right")).select("a", "b")


def leader_links(sets: DataFrame) -> DataFrame:
    """Links from sets to leaders: of those with the same smallest hash under one order, the one that most others are like.

    Near copies made from one original can be too far from each other to link,
    but all of them share most hashes with the original. So it has the most
    company, becomes the leader, and joins them all.
    """
    keys = staged(sets.select("set_id", F.posexplode(smallest_hashes("tokens")).alias("order", "key")), "leader-keys")
    crowds = keys.groupBy("order", "key").agg(F.count(F.lit(1)).alias("company")).filter("company > 1")
    met = keys.join(crowds, ["order", "key"])
    rank = met.groupBy("set_id").agg(F.sum("company").alias("company"))
    ranked = staged(met.drop("company").join(rank, "set_id"), "leader-ranks")
    leaders = ranked.groupBy("order", "key").agg(F.max(F.struct("company", "set_id")).alias("leader"))
    pairs = ranked.join(leaders.select("order", "key", F.col("leader.set_id").alias("b")), ["order", "key"])
    pairs = pairs.select(F.col("set_id").alias("a"), "b").filter("a <> b").distinct()
    return staged(verified(staged(pairs, "leader-pairs"), sets), "leader-links")


def matrix_queries(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``token``, ``set_id``, ``size`` and ``place``: the shingles under which a set must look for links outside its group.

    The matrix keeps, per shingle, whether several groups' unions hold it and
    how many sets do. A set that other groups do not cover far enough is done.
    The others look only under their rarest shingles, which bounds the groups
    they open. ``place`` counts a set's shingles from the rarest; those that no
    other group holds come first.
    """
    members = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "size", "tokens", F.xxhash64("set_id").alias("number"), F.xxhash64(F.coalesce("root", "set_id")).alias("part")
    )
    members = staged(members.repartition("part", "set_id").sortWithinPartitions("part"), "group-members")
    matrix = token_rows(members, "part").groupBy("token").agg(F.min("part").alias("one"), F.max("part").alias("other"), F.sum("times").alias("holders"))
    common = staged(matrix.filter("one < other").select("token", "holders"), "common-tokens")
    return staged(
        token_rows(members, "number")
        .join(common, "token")
        .select("number", "token", "holders")
        .withColumn("place", F.row_number().over(Window.partitionBy("number").orderBy("holders", "token")))
        .withColumn("shared", F.count(F.lit(1)).over(Window.partitionBy("number")))
        .join(members.select("number", "set_id", "size"), "number")
        .withColumn("place", F.col("place") + F.col("size") - F.col("shared"))
        .filter((F.col("size") - F.col("place") + 1) * 100 >= F.col("size") * SIMILARITY)
        .select("token", "set_id", "size", "place"),
        "matrix-queries",
    )


@F.arrow_udf(T.BinaryType())
def linked_member(queries, pages):
    """One set of a group's page that links to the query, or null."""
    found, members = [], pages.flatten()
    names, tokens, edges = members.field("set_id"), members.field("tokens"), np.cumsum([0, *pc.list_value_length(pages).to_pylist()])
    for query, a, b in zip(queries, edges[:-1], edges[1:]):
        query, opened = np.frombuffer(query.as_buffer(), np.uint64), tokens.slice(a, b - a).to_pylist()
        sizes = np.array([len(part) // 8 for part in opened])
        union = np.frombuffer(b"".join(opened), np.uint64)
        held = query[np.minimum(np.searchsorted(query, union), len(query) - 1)] == union
        common = np.add.reduceat(held, np.cumsum(sizes) - sizes, dtype=np.int64)
        near = np.flatnonzero(100 * common >= SIMILARITY * (len(query) + sizes - common))
        found.append(names[int(a + near[0])].as_py() if len(near) else None)
    return pa.array(found, pa.binary())


def opened_groups(queries: DataFrame, parts: DataFrame) -> DataFrame:
    """``set_id`` and ``opened``: the groups each set has to be compared with.

    Seen from the rarest shingle that two sets share, all they have in common
    lies in what is left of both. A group is opened if one of its members may
    have enough left. Of two groups, the members of the smaller one open the
    larger, so a large group is never compared with itself or set by set.
    """
    placed = queries.join(parts, "set_id")
    held = placed.groupBy("token", F.col("part").alias("opened"), F.col("members").alias("other_members")).agg(
        F.max(F.col("size") - F.col("place")).alias("other_left"), F.min("size").alias("other_size")
    )
    left = F.least(F.col("size") - F.col("place"), "other_left") + 1
    return (
        placed.join(held, "token")
        .filter(F.struct("members", "part") < F.struct("other_members", "opened"))
        .filter(left * (100 + SIMILARITY) >= (F.col("size") + F.col("other_size")) * SIMILARITY)
        .select("set_id", "opened")
        .distinct()
    )


def links_between_groups(queries: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between sets of different groups, at least one for each set and page of a group that have any.

    Groups are stored in pages of about :data:`GROUP_PAGE` shingles, so a
    comparison reads a page's sets at once.
    """
    parts = sets.select("set_id", "size").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    parts = parts.withColumn("part", F.coalesce("root", "set_id")).drop("root")
    totals = parts.groupBy("part").agg(F.count(F.lit(1)).alias("members"), F.sum("size").alias("shingles"))
    parts = staged(parts.drop("size").join(totals, "part"), "group-parts")
    opened = staged(opened_groups(queries, parts.drop("shingles")), "opened-groups")
    page = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("shingles") / GROUP_PAGE).cast("bigint"))
    wanted = parts.join(opened.select(F.col("opened").alias("part")).distinct(), "part", "left_semi")
    pages = wanted.select("set_id", "part", page.alias("page")).join(sets.select("set_id", "tokens"), "set_id")
    pages = staged(pages.groupBy("part", "page").agg(F.collect_list(F.struct("set_id", "tokens")).alias("sets")), "group-pages")
    compared = opened.join(sets.select("set_id", "tokens"), "set_id").join(pages.withColumnRenamed("part", "opened"), "opened")
    return compared.select(F.col("set_id").alias("a"), linked_member("tokens", "sets").alias("b")).filter("b is not null")


def similar_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``, the least id reachable by links.

    ``key`` is an integer. A-Z are lower-cased, and words end at ASCII white
    space. A text of fewer than five words is one shingle; an empty or null
    one has none and links with nothing, itself included. Rows that repeat an
    id are reported each. A null id counts as the largest. An empty table
    gives an empty result.
    """
    rows = documents.select(F.coalesce(F.col(key).cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    profile = document_sets(rows)
    sets = open_sets(rows, profile)
    links = leader_links(sets)
    groups = components(links)
    queries = matrix_queries(sets, groups)
    links = links.union(staged(links_between_groups(queries, sets, groups), "links-between-groups"))
    groups = components(links)
    least = profile.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    named = least.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    named = staged(named, "set-components")
    reach = named.groupBy("root").agg(F.min("least").alias("component_id"))
    names = named.join(reach, "root").select("set_id", "component_id")
    given = lambda column: F.when(F.col(column) != NO_ID, F.col(column))
    return (
        profile.join(names, "set_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select(given("doc_id").alias(key), "n_shingles", given("component_id").alias("component_id"))
    )
