"""Near-duplicate documents by a join of parity sketches.

A document is the set of its word shingles.  For a pair of sets that is similar
enough, the symmetric difference has at most D shingles, where D follows from
their sizes.  Shingles are dealt by hash into D + 1 parts, and in each part the
shingles' hashes are combined by XOR.  A shingle that both sets have flips the same
bits in both sketches, so the sketches differ in at most as many parts as the sets
in shingles, and at least one of the D + 1 parts is equal: a join on equal parts
finds every similar pair.  Sizes fall into bands so that D suits the documents;
a set that can be similar to one in the next band is entered there too.  A set
whose own D is less than its band's enters that many parts and one more.

Sets that share a part meet first as sketches of the whole set, whose distance also
never exceeds the number of shingles that only one set has.  This parts unlike
sets that have a common passage before any text moves.  What stays together is
then compared exactly.  Nothing emits all pairs of a group: a task gets a bounded
block of sets, passes over pairs that are linked already, and returns one link
per set at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.components import connected_components
from accesslens.llm.hashing import BASE, LOWER, gram_hashes, mix, word_hashes
from accesslens.llm.url_filter import membership_test, without_ids
from accesslens.session import materialize, staged

BAND_GROWTH = 1.5
BLOCK_SHINGLES = 400_000
BLOCK_SKETCHES = 8_000
SKETCH_WORDS = 32
HOT_PARTS = 1_000
PASSES = 4


def shingle_set(text: str | None, k: int) -> np.ndarray:
    """The distinct hashes of all runs of ``k`` words, A-Z lower-cased; of the whole text if it has fewer words."""
    words = word_hashes((text or "").encode().translate(LOWER))
    return np.unique(gram_hashes(words, min(k, len(words)))) if len(words) else words


def most_apart(n: int, last: int, percent: int) -> int:
    """The largest symmetric difference between a set of ``n`` shingles and a similar one of at most ``last``."""
    return (n + min(last, n * 100 // percent)) * (100 - percent) // (100 + percent)


def size_bands(percent: int, most: int) -> list[tuple[int, int, int, int]]:
    """Size bands up to ``most``.

    Each has its first size, its last size, the largest symmetric difference of
    a similar pair, and the number of spare parts: rather more than the parts
    that a set of the band leaves empty by chance among those it enters.
    """
    bands, first = [], 1
    while first <= most:
        last = max(first, int(first * BAND_GROWTH))
        differ = most_apart(last, last, percent)
        least = -(-first * percent // 100)  # the smallest sets that enter the band leave most parts empty
        spare = 0
        for _ in range(8):  # more parts leave more of them empty
            empty = (most_apart(least, last, percent) + 1 + spare) * np.exp(-least / (differ + 1 + spare))
            spare = int(np.ceil(empty + 3 * np.sqrt(empty)))
        bands.append((first, last, differ, spare))
        first = last + 1
    return bands


def _parts(grams: np.ndarray, n_parts: int, salt: int) -> np.ndarray:
    """The parity sketch of each part: 64 parities, each over a random half of the part's shingles.

    Flipping a single bit for each shingle would leave small parts few values, and unlike sets would meet by chance.
    """
    h = mix(grams ^ np.uint64(salt))
    part = h % np.uint64(n_parts)
    order = np.argsort(part)
    part, bits = part[order], mix(h[order])
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    out = np.zeros(n_parts, dtype=np.uint64)
    out[part[starts]] = np.bitwise_xor.reduceat(bits, starts)
    return out


def bucket_keys(grams: np.ndarray, percent: int, bands: list[tuple[int, int, int, int]]) -> np.ndarray:
    """One key for each band and part that the set enters; similar sets that differ have a key in common.

    A set enters the first parts only: one more than may differ from any similar
    set, and the spare ones.  Of the parts that two similar sets both enter, one
    more than the spare ones at least are equal.  Parts without a bit set would
    bring unlike sets together and are not entered.  So some equal part has a bit
    set unless both sets leave more than the spare ones empty.  Such sets also
    enter their empty parts, under the parts of a second, independent deal.
    """
    n, keys = len(grams), []
    for i, (first, last, differ, spare) in enumerate(bands):
        # In its own band, and in the one above if a similar set there may be large enough.
        if n > last or n * 100 < first * percent or not (apart := most_apart(n, last, percent)):
            continue
        place = np.arange(apart + 1 + spare, dtype=np.uint64) + np.uint64((i + 1) << 32)
        sketch = _parts(grams, differ + 1 + spare, i)[: len(place)]
        own = mix(mix(place) + sketch * np.uint64(BASE))
        keys.append(own[sketch != 0])
        if (empty := own[sketch == 0]).size > spare:
            again = _parts(grams, differ + 1, i + 1_000_003)[: apart + 1]
            second = mix(mix(place[: apart + 1] ^ np.uint64(1 << 63)) + again * np.uint64(BASE))
            keys.append(mix(empty[:, None] * np.uint64(3) + second).ravel())
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def whole_sketch(grams: np.ndarray) -> np.ndarray:
    """The parity sketch of a whole set: a power of two of bits, at least one for each shingle."""
    width = 1 << max(6, (len(grams) - 1).bit_length())
    ones = np.bincount((grams & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(ones.astype(np.uint8), bitorder="little").view(np.uint64)


def fold(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch that the same set has in ``words`` 64-bit words."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def sketch_links(sizes: np.ndarray, sketches: list[np.ndarray], blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets whose sketches are near enough for similar sets; pairs are left out as in ``link_block``."""
    order = np.argsort(sizes, kind="stable")
    size, side, words = sizes[order], blocks[order], np.array([len(sketches[i]) for i in order])
    across = len(set(blocks.tolist())) > 1
    root, links = np.arange(len(order)), []
    for width in np.unique(words):  # larger sets have sketches as wide or wider
        rows = np.flatnonzero(words == width)
        end = np.searchsorted(size, size[rows[-1]] * 100 // percent, side="right")
        table = np.stack([fold(sketches[i], width) for i in order[rows[0] : end]], axis=1)
        for row in rows:
            later = slice(row + 1, np.searchsorted(size, size[row] * 100 // percent, side="right"))
            unlinked = (root[later] != root[row]) & ((side[later] != side[row]) | (not across))
            if not unlinked.any():
                continue
            at = row - rows[0]
            differ = table[:, at + 1 : at + 1 + len(unlinked)] ^ table[:, at : at + 1]
            apart = np.bitwise_count(differ).sum(axis=0, dtype=np.uint32)
            near = row + 1 + np.flatnonzero(unlinked & (apart <= (size[later] + size[row]) * (100 - percent) // (100 + percent)))
            if len(near):
                joined, first = np.unique(root[near], return_index=True)
                links += [(int(order[row]), int(order[other])) for other in near[first]]
                root[np.isin(root, joined)] = root[row]
    return links


def link_block(sets: list[np.ndarray], blocks: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of a block, or of two blocks if ``blocks`` has two numbers.

    With two blocks, pairs inside one of them are left to that block's own task.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    size = np.array([len(sets[i]) for i in order])
    across = len(set(blocks)) > 1
    side = np.array([blocks[i] for i in order])
    width = SKETCH_WORDS * 64
    sketch = np.zeros((len(sets), SKETCH_WORDS), dtype=np.uint64)
    for row, i in enumerate(order):
        ones = np.bincount((sets[i] % np.uint64(width)).astype(np.int64), minlength=width) & 1
        sketch[row] = np.packbits(ones.astype(np.uint8)).view(np.uint64)
    root = np.arange(len(sets))
    links = []
    for row in range(len(sets)):
        end = np.searchsorted(size, size[row] * 100 // percent, side="right")
        others = np.arange(row + 1, end)
        others = others[(root[others] != root[row]) & ((side[others] != side[row]) | (not across))]
        apart = np.bitwise_count(sketch[others] ^ sketch[row]).sum(axis=1)
        for other in others[apart * (100 + percent) <= (size[others] + size[row]) * (100 - percent)]:
            if root[other] != root[row]:
                a, b = sets[order[row]], sets[order[other]]
                both = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * both >= percent * (len(a) + len(b) - both):
                    links.append((order[row], order[other]))
                    root[root == root[other]] = root[row]
    return links


def _in_block_pairs(rows: DataFrame, group: str, weight, most: int) -> DataFrame:
    """``rows`` dealt into blocks of about ``most`` of ``weight``, once for each pair ``i``, ``j`` of blocks that theirs is in."""
    blocks = rows.groupBy(group).agg(F.ceil(F.sum(weight) / most).cast("int").alias("n_blocks"))
    return (
        rows.join(blocks, group)
        .withColumn("block", F.pmod(F.xxhash64("first_id"), "n_blocks").cast("int"))
        .withColumn("with_block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select(group, "first_id", "block", F.least("block", "with_block").alias("i"), F.greatest("block", "with_block").alias("j"))
    )


def _meet_under_hubs(parts: DataFrame) -> DataFrame:
    """``hub``, ``name`` for every ``name`` of a ``key`` but the least, which is the hub; pairs may repeat.

    Each key's names meet in one task.  The most frequent keys, found with a
    sketch, are summarised inside the tasks instead, and their rows stay in place.
    The other keys come in several passes, so that a shuffle holds a share of them.
    """
    top = F.call_function("approx_top_k", F.col("key"), F.lit(HOT_PARTS), F.lit(10 * HOT_PARTS))
    hot = parts.agg(top.alias("top")).select(F.inline("top")).select(F.col("item").alias("key"))
    hubs = F.broadcast(materialize(parts.join(F.broadcast(hot), "key").groupBy("key").agg(F.min("name").alias("hub"))))
    pairs = materialize(parts.join(hubs, "key").select("hub", "name").where("hub <> name").distinct())
    for i in range(PASSES):
        rest = parts.where(F.pmod("key", F.lit(PASSES)) == i).join(hubs, "key", "left_anti")
        met = rest.select(F.min("name").over(Window.partitionBy("key")).alias("hub"), "name")
        pairs = pairs.union(materialize(met.where("hub <> name").distinct()))
    return pairs


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two documents are linked if they share at least ``percent`` of the union of
    their shingles of ``shingle_words`` words.  Columns: ``id_col``, ``n_shingles``
    and ``component_id``, the smallest identifier reachable by links.  Documents
    without words are linked with nothing.  Identifiers are integers; a row
    without one gets its group's smallest, if any.  Repeated rows stay.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        bands = size_bands(percent, 1 << 12)
        for batch in (b.slice(i, 1_000) for b in batches for i in range(0, b.num_rows, 1_000)):
            sizes, names, keys, whole = [], [], [], []
            for text in batch.column(1):
                grams = shingle_set(text.as_py(), shingle_words)
                while len(grams) * 100 // percent + 1 > bands[-1][1]:
                    bands = size_bands(percent, 4 * bands[-1][1])
                name = int(np.bitwise_xor.reduce(mix(grams + np.uint64(len(grams))))) if len(grams) else None
                new = name is not None and name not in seen  # a task enters equal sets once
                if new and len(seen) < 1_000_000:
                    seen.add(name)
                sizes.append(len(grams))
                names.append(name if name is None else int(np.uint64(name).astype(np.int64)))
                keys.append(bucket_keys(grams, percent, bands).view(np.int64) if new else np.zeros(0, np.int64))
                whole.append(whole_sketch(grams).tobytes() if new else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(names, pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(whole, pa.binary()),
                ],
                names=["id", "n", "name", "keys", "sketch"],
            )

    schema = "id bigint, n bigint, name bigint, keys array<bigint>, sketch binary"
    with staged(rows.mapInArrow(sketches, schema)) as entered:  # the keys take more room than all the rest
        groups = materialize(
            entered.where("name IS NOT NULL")
            .groupBy("name")
            .agg(F.min("id").alias("first_id"), F.max("n").alias("n"), F.max("sketch").alias("sketch"))
        )
        # Sets that share a part meet under the least name among them, the part's hub.
        pairs = _meet_under_hubs(entered.select("name", F.explode("keys").alias("key")))
        entered = materialize(entered.select("id", "n", "name"))
    meet = pairs.union(pairs.select("hub", "hub").distinct())
    # A hub that itself meets a lesser one brings its sets along, so most sets travel to one place only.
    above = meet.groupBy(F.col("name").alias("hub")).agg(F.min("hub").alias("above"))
    meet = meet.join(above, "hub").select(F.col("above").alias("hub"), "name").distinct()
    meet = materialize(meet.join(groups.select("name", "first_id"), "name").where("first_id IS NOT NULL").select("hub", "first_id"))

    def compare_sketches(group: pa.Table) -> pa.Table:
        ids = group.column("first_id").to_pylist()
        whole = [np.frombuffer(s.as_py(), np.uint64) for s in group.column("sketch")]
        near = sketch_links(group.column("n").to_numpy(), whole, group.column("block").to_numpy(), percent)
        return pa.table({c: pa.array([ids[x[k]] for x in near], pa.int64()) for k, c in enumerate("ab")})

    near = docs.sparkSession.createDataFrame([], "a bigint, b bigint")
    for i in range(PASSES):  # a sketch travels to every hub of its set: one pass holds a share of the hubs
        links = (
            _in_block_pairs(meet.where(F.pmod("hub", F.lit(PASSES)) == i), "hub", F.lit(1), BLOCK_SKETCHES)
            .join(groups.select("first_id", "n", "sketch"), "first_id")
            .groupBy("hub", "i", "j")
            .applyInArrow(compare_sketches, "a bigint, b bigint")
        )
        near = near.union(materialize(links.distinct()))
    near = connected_components(near)
    # Each text goes to one place now: where all sets are that it may be linked with, directly or not.
    near = near.union(near.select("component", "component").distinct()).toDF("first_id", "near")
    near = materialize(near.join(groups.select("first_id", "n"), "first_id"))
    may_link = membership_test(near.select(F.col("first_id").alias("key")))
    texts = rows.where("id IS NOT NULL").where(may_link(F.col("id"))).dropDuplicates(["id"])

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_pylist()
        sets = [shingle_set(t.as_py(), shingle_words) for t in group.column("text")]
        links = link_block(sets, group.column("block").to_pylist(), percent)
        return pa.table({c: pa.array([ids[x[k]] for x in links], pa.int64()) for k, c in enumerate("ab")})

    dealt = _in_block_pairs(near, "near", F.col("n") + 150, BLOCK_SHINGLES)
    links = (
        dealt.join(texts, dealt["first_id"] == texts["id"])
        .select("near", "i", "j", "block", "id", "text")
        .groupBy("near", "i", "j")
        .applyInArrow(compare, "a bigint, b bigint")
    )
    components = connected_components(links)
    names = groups.join(components, groups["first_id"] == components["node"], "left").select(
        "name", F.coalesce("component", "first_id").alias("component_id")
    )
    return entered.join(names, "name", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def drop_similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one row, that with the smallest identifier, of each group of near duplicates.

    Identifiers may repeat or be null (a null one counts as the largest): rows
    are told apart by a number, ``__row``, that is written with them.
    """
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = similar_documents(rows, "__row", text_col, **settings).where("__row <> component_id").select("__row", "component_id")
    groups = materialize(groups)
    linked = groups.union(groups.select("component_id", "component_id").distinct())
    order = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.col("__row").alias("row"))
    best = linked.join(rows.select("__row", id_col), "__row").groupBy("component_id").agg(F.min(order).alias("best"))
    dropped = linked.join(best.select(F.col("best.row").alias("__row")), "__row", "left_anti")
    return without_ids(rows, dropped, "__row").select(docs.columns)
