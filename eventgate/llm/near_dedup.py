"""Near duplicates: an exact Jaccard join on word shingles with a token-group matrix.

Two documents are linked when their sets of five-word shingles have a similarity of 0.75
or more.  The result is the connected component of every document.

1. Documents with the same set of shingles are one node from here on.
2. Similar documents are gathered into groups: those that share one of a few minimum
   hashes are compared with the first of them, and real links join them to its group.
   Large families of copies become one group each, with one comparison per document.
3. The token-group matrix holds, for each group, the union of its documents' tokens.
   Shingles are ranked, rare ones first.  Linked documents share ``OVERLAP`` of their
   first ``n / 4 + OVERLAP`` tokens, so only those are stored, and two groups that
   share fewer can't have a link between them.  The first token that two linked documents
   share comes early in one of them, or too little would be left.  Every document also
   stores all its tokens below a fixed value, so those that only one group has are known
   not to be shared, wherever they stand, and count as gone too.  Only tokens with enough
   left make pairs of groups; pages that have no more than a template in common make none.
   Documents that may be in such a pair are first read again for all their rare tokens.
   Texts made from one source with many changes each then drop out one by one, as their
   pairs would grow with the square of their number.
4. Groups that pass this bound are opened, and their documents are compared exactly.

No link is lost: every step but the first comparison only leaves out pairs that can't be
linked.  How often a shingle occurs is estimated in a sketch of fixed size; errors in it
cost time, never results.  Null texts and texts without words have no shingles and no
links.  Rows that share an id, or have none, are told apart by their texts, and each has
links of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.llm.bloom import flag_possible, join_few
from eventgate.llm.components import connected
from eventgate.llm.storage import ROWS, batches_of, map_texts, read_table, stored
from eventgate.llm.word_hashes import mix, word_hashes

SHINGLE = 5
SIMILAR = 75  # per cent
OVERLAP = 3
KEYS = 4
CELLS = 1 << 21
FAN_IN = 32
SAMPLE = 6
#: Of two similar sets, one has at least this part of itself left at the first token they share.
EARLY = 2 * SIMILAR / (100 + SIMILAR)
BLOCK = 128
#: Pairs of blocks that go to Python at once, each with the shingles of ``2 * BLOCK`` documents.
BLOCK_PAIRS = 2
RARE = 1 << 56  # tokens below this have rank 0
#: Every document lists all its tokens below this, a quarter of the rare ones.
SEEN = RARE // 4
#: Unrelated factors, so that the order of the words in a shingle counts.
_STEPS, _SEEDS = np.split(mix(np.arange(1, SHINGLE + KEYS + 1, dtype="uint64")) | np.uint64(1), [SHINGLE])


def shingles(texts: pd.Series) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of each text, sorted; a text with fewer words is one shingle."""
    for words in word_hashes(texts.tolist(), lower=True):
        size = min(len(words), SHINGLE)
        if size:
            count = len(words) - size + 1
            sums = sum(words[i : i + count] * _STEPS[i] for i in range(size))
            yield np.unique(mix(sums + np.uint64(size)))
        else:
            yield words


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(CELLS)).astype("int64")


def _count_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many shingles of one task fall in each cell."""
    counts = np.zeros(CELLS, dtype="int64")
    for batch in batches:
        group, size = [], 0
        for found in shingles(batch["text"]):
            group.append(found)
            size += len(found)
            if size > CELLS // 4:
                counts += np.bincount(_cell(np.concatenate(group)), minlength=CELLS)
                group, size = [], 0
        if group:
            counts += np.bincount(_cell(np.concatenate(group)), minlength=CELLS)
    yield pd.DataFrame({"counts": [zlib.compress(counts.tobytes(), 1)]})


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(counts), "int64")


def _sum(batches: Iterator[pd.DataFrame]) -> np.ndarray:
    total = np.zeros(CELLS, dtype="int64")
    for batch in batches:
        for counts in batch["counts"]:
            total += np.frombuffer(zlib.decompress(counts), "int64")
    return total


def _add_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    yield pd.DataFrame({"counts": [zlib.compress(_sum(batches).tobytes(), 1)]})


def _rank_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = _sum(batches)
    usual = np.median(total)
    ranks = np.clip(np.log2(np.maximum((total - usual) / (4 * np.sqrt(usual) + 4), 0.5)) + 1, 0, 60)
    yield pd.DataFrame({"ranks": [ranks.astype("uint8").tobytes()]})


def shingle_ranks(docs: DataFrame) -> np.ndarray:
    """For each cell of the sketch, by how much its count stands out.

    Tasks' sketches are added in a tree, ``FAN_IN`` at a time, and only the ranks, a byte
    each, are collected.  Rare shingles make every cell's count about the same, up to a few
    times its root; such cells have rank 0.
    """
    sketch = map_texts(docs.select("text"), _count_cells, "counts binary")
    parts = sketch.rdd.getNumPartitions()
    while parts > FAN_IN:
        parts = -(-parts // FAN_IN)
        sketch = sketch.repartition(parts).mapInPandas(_add_counts, "counts binary")
    with batches_of(docs.sparkSession, ROWS):
        found = sketch.repartition(1).mapInPandas(_rank_cells, "ranks binary").first()
    return np.frombuffer(found["ranks"], "uint8") if found else np.zeros(CELLS, dtype="uint8")


def tokens(texts: pd.Series, ranks: np.ndarray) -> Iterator[np.ndarray]:
    """Shingles as 63-bit integers whose order puts rare ones first."""
    for found in shingles(texts):
        yield np.sort(ranks[_cell(found)].astype("uint64") << np.uint64(56) | found >> np.uint64(8)).astype("int64")


def _features(docs: DataFrame, ranks) -> DataFrame:
    """Per document its number of shingles, a digest of them, minimum hashes and first tokens."""
    import hashlib

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for found in tokens(batch["text"], ranks.value):
                n = len(found)
                seen = int(np.searchsorted(found, SEEN))
                first = max(seen, n - -(-SIMILAR * n // 100) + OVERLAP)
                keys = [int(mix(found.view("uint64") ^ seed).min().view("int64")) for seed in _SEEDS] if n else []
                rare = np.searchsorted(found, RARE) / max(n, 1)
                rows.append((n, rare, hashlib.blake2b(found.tobytes(), digest_size=16).digest(), keys, seen, found[:first]))
            yield pd.DataFrame(rows, columns=["n", "rare", "digest", "keys", "seen", "first"]).assign(id=batch["id"])

    return map_texts(docs, describe, T.StructType([T.StructField("n", T.LongType()), T.StructField("rare", T.DoubleType()), T.StructField("digest", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("seen", T.LongType()),
                                                    T.StructField("first", T.ArrayType(T.LongType())), T.StructField("id", docs.schema["id"].dataType)]))


def _may_be_similar(n: str, m: str):
    return (F.col(n) * 100 >= F.col(m) * SIMILAR) & (F.col(m) * 100 >= F.col(n) * SIMILAR)


def _enough_left(rest: str, other_rest: str):
    """Whether two sets can be similar that share at most these parts of themselves.

    A set shares neither what comes before its first token that any other group has, nor
    the tokens below ``SEEN`` that no other group has.
    """
    return 100 / (1 / F.col(rest) + 1 / F.col(other_rest) - 1) >= SIMILAR - 1e-6


def _sizes_allow(n: str, most: str, rest: str, m: str, other_most: str, other_rest: str):
    """Whether sets of ``n`` to ``most`` and ``m`` to ``other_most`` tokens can be similar that share at most these parts."""
    both = F.least(F.col(most) * F.col(rest), F.col(other_most) * F.col(other_rest))
    return both * (100 + SIMILAR) >= (F.col(n) + F.col(m)) * SIMILAR - 1e-3


def _token_sets(docs: DataFrame, wanted: DataFrame, ranks, below: int | None = None) -> DataFrame:
    """The wanted documents with their ``tokens``, or only those below a value."""
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = tokens(batch["text"], ranks.value)
            yield batch.drop(columns="text").assign(tokens=[x if below is None else x[: np.searchsorted(x, below)] for x in found])

    return map_texts(join_few(docs, wanted, "id", "inner"), listed, T.StructType([*wanted.schema, T.StructField("tokens", T.ArrayType(T.LongType()))]))


def similar_pairs(pairs: DataFrame, docs: DataFrame, ranks, name: str) -> DataFrame:
    """The pairs ``a, b`` of documents whose similarity is high enough, checked on all their shingles.

    Spark compares the sets within the join, so pairs with all their shingles never leave it.
    """
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-ids")
    # Both joins read one shuffle of these sets, so they aren't written to a table first.
    found = _token_sets(docs, wanted, ranks)
    left, right = (found.select(F.col("id").alias(x), F.col("tokens").alias(f"{x}_tokens")) for x in "ab")
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    similar = both.cast("long") * (100 + SIMILAR) >= (F.size("a_tokens") + F.size("b_tokens")).cast("long") * SIMILAR
    return stored(pairs.join(right, "b").join(left, "a").where(similar).select("a", "b"), name, rows=ROWS)


def _family_pairs(nodes: DataFrame) -> DataFrame:
    """Every document with the first one of each minimum hash that it has.

    For every other hash the first is the document with the fewest rare shingles: in a
    large family of copies that is the one with the fewest changes, near to most others.
    """
    keys = nodes.select("id", "n", "rare", F.posexplode("keys").alias("nth", "key"))
    order = F.when(F.col("nth") % 2 == 0, F.col("rare")).alias("order")
    first = keys.groupBy("nth", "key").agg(F.min(F.struct(order, "id", "n")).alias("first"), F.count("*").alias("size")).where("size > 1")
    joined = keys.join(first.select("nth", "key", F.col("first.id").alias("b"), F.col("first.n").alias("m")), ["nth", "key"])
    return joined.where((F.col("id") != F.col("b")) & _may_be_similar("n", "m")).select(F.col("id").alias("a"), "b").distinct()


def token_entries(placed: DataFrame) -> DataFrame:
    """``id, grp, n, token, rest`` for the first tokens that documents share with other groups.

    ``rest`` is the part of the document that another can still share if this token is the
    first they share: no earlier token, and none below ``SEEN`` that only one group has.
    """
    listed = placed.select("id", "grp", F.posexplode("first").alias("nth", "token"))
    holders = Window.partitionBy("token")
    several = listed.withColumn("low", F.min("grp").over(holders)).withColumn("high", F.max("grp").over(holders)).where("low < high").drop("low", "high")
    shared = stored(several, "shared-tokens").join(placed.select("id", "n", "seen"), "id")
    document, early = Window.partitionBy("id"), F.col("nth") < F.col("seen")
    alone = F.col("seen") - F.count_if(early).over(document)
    gone = F.when(early, alone + F.row_number().over(document.orderBy("nth")) - 1).otherwise(F.col("nth"))
    return shared.select("id", "grp", "n", "token", ((F.col("n") - gone) / F.col("n")).alias("rest"))


def shared_parts(entries: DataFrame, nodes: DataFrame, rows: DataFrame, ranks) -> DataFrame:
    """``id, part`` for the documents that may have a link to another group: the most of itself that each can share.

    Every rare token of theirs counts, wherever it stands: one that no other group among
    these documents has can't be shared.  A document with many changes of its own is known
    by that alone, without meeting the others that were made from the same text.
    """
    left = entries.where(F.col("rest") >= SIMILAR / 100 - 1e-6)
    meeting = left.groupBy("token").agg(F.min("grp").alias("low"), F.max("grp").alias("high"), F.max("rest").alias("best")).where((F.col("low") < F.col("high")) & (F.col("best") >= EARLY - 1e-6))
    possible = stored(left.join(meeting.select("token"), "token").select("id", "grp").distinct(), "possible-documents")
    listed = _token_sets(rows, possible, ranks, RARE).select("id", "grp", F.explode("tokens").alias("token"))
    holders = Window.partitionBy("token")
    alone = F.min("grp").over(holders) == F.max("grp").over(holders)
    # A share, since rows with equal keys list their tokens more than once.
    counted = listed.select("id", alone.alias("alone")).groupBy("id").agg((F.count_if("alone") / F.count("*")).alias("alone"))
    rare = join_few(nodes.select("id", "rare"), stored(counted, "own-tokens", rows=ROWS), "id", "inner")
    return stored(rare.select("id", (1 - F.col("rare") * F.col("alone")).alias("part")).distinct(), "shared-parts")


def early_pairs(cells: DataFrame) -> DataFrame:
    """Pairs ``grp, other`` of groups that share a token at which documents of both can still be similar.

    ``cells`` has, for each token and group, the largest ``rest`` and the sizes ``n`` to
    ``most`` of the documents with that token.
    """
    other = cells.select("token", *(F.col(c).alias(f"other_{c}") for c in ("grp", "rest", "n", "most")))
    sizes = (F.col("most") * 100 >= F.col("other_n") * SIMILAR) & (F.col("other_most") * 100 >= F.col("n") * SIMILAR)
    met = cells.where(F.col("rest") >= EARLY - 1e-6).join(other, "token").where((F.col("grp") != F.col("other_grp")) & sizes & _enough_left("rest", "other_rest") & _sizes_allow("n", "most", "rest", "other_n", "other_most", "other_rest"))
    return met.select(F.least("grp", "other_grp").alias("grp"), F.greatest("grp", "other_grp").alias("other")).distinct()


def _overlapping(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """The pairs of groups that share as many first tokens as linked documents do."""
    left = pairs.join(cells.select("grp", "token", "n"), "grp")
    right = cells.select(F.col("grp").alias("other"), "token", F.col("n").alias("other_n"))
    # Documents with very few shingles can't share more than they have.
    needed = F.least(F.lit(OVERLAP), F.ceil(F.min(F.least("n", "other_n")) * SIMILAR / 100))
    return left.join(right, ["other", "token"]).groupBy("grp", "other").agg(F.count("*").alias("overlap"), needed.alias("needed")).where("overlap >= needed").select("grp", "other")


def _open_groups(nodes: DataFrame, groups: DataFrame, rows: DataFrame, ranks) -> tuple[DataFrame, DataFrame]:
    """Pairs of groups that the token-group matrix lets through, and the documents in them."""
    placed = join_few(nodes.select("id", "n", "seen", "first"), groups.withColumnRenamed("component", "grp"), "id").withColumn("grp", F.coalesce("grp", "id"))
    entries = stored(token_entries(placed), "token-entries")
    entries = join_few(entries, shared_parts(entries, nodes, rows, ranks), "id").withColumn("rest", F.least("rest", "part"))
    cells = stored(entries.groupBy("token", "grp").agg(F.max("rest").alias("rest"), F.min("n").alias("n"), F.max("n").alias("most")), "token-groups")
    passed = stored(_overlapping(stored(early_pairs(cells), "early-pairs"), cells), "open-groups")
    opened = passed.select(F.explode(F.array("grp", "other")).alias("grp")).distinct()
    most = entries.groupBy("id", "grp").agg(F.max("rest").alias("rest"))
    members = stored(join_few(most, opened, "grp", "inner").join(placed.select("id", "n"), "id"), "open-members")
    return passed, members


def _pairs_between(passed: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of documents from both groups of each pair that aren't in one component already."""
    left = members.select("grp", F.col("id").alias("a"), "n", "rest", "component")
    right = members.select(F.col("grp").alias("other"), F.col("id").alias("b"), F.col("n").alias("m"), F.col("rest").alias("other_rest"), F.col("component").alias("other_component"))
    possible = _may_be_similar("n", "m") & _enough_left("rest", "other_rest") & _sizes_allow("n", "n", "rest", "m", "m", "other_rest") & (F.col("component") != F.col("other_component"))
    return passed.join(left, "grp").join(right, (right["other"] == passed["other"]) & possible).select("a", "b")


def _links_between(passed: DataFrame, members: DataFrame, family: DataFrame, rows: DataFrame, ranks) -> DataFrame:
    """Links between opened groups, enough to connect all that belong together.

    First a few documents of each group are compared.  That joins most groups with links
    between them; only pairs that are still apart are compared in full.
    """
    nth = F.row_number().over(Window.partitionBy("grp").orderBy(F.xxhash64("id"), "id"))
    few = members.withColumn("nth", nth).where(F.col("nth") <= SAMPLE).drop("nth").withColumn("component", F.col("grp"))
    first = similar_pairs(stored(_pairs_between(passed, few), "sampled-pairs"), rows, ranks, "sampled-links")
    now = join_few(members, connected(family.unionByName(first)), "id").withColumn("component", F.coalesce("component", "id"))
    now = stored(now, "open-members")
    large = stored(now.groupBy("grp").agg(F.count("*").alias("size"), F.min("component").alias("component")).where(F.col("size") > SAMPLE), "large-groups")
    sides = passed.join(large.select("grp", F.lit(True).alias("large")), "grp", "left").join(
        large.select(F.col("grp").alias("other"), F.lit(True).alias("other_large")), "other", "left")
    pairs = _pairs_between(sides.where("large IS NULL AND other_large IS NULL").select("grp", "other"), now)
    asked = sides.where("large OR other_large").select(
        F.when(F.col("large"), F.col("other")).otherwise(F.col("grp")).alias("grp"), F.when(F.col("large"), F.col("grp")).otherwise(F.col("other")).alias("to"))
    return first.unionByName(similar_pairs(stored(pairs, "open-pairs"), rows, ranks, "open-links")).unionByName(_links_to_large(asked, large, now, rows, ranks))


def _first_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every query of a block its first similar document in a block of the large group."""
    for batch in batches:
        found = []
        for queries, documents in zip(batch["queries"], batch["documents"]):
            sets = [np.asarray(d["tokens"]) for d in documents]
            sizes = np.array([len(x) for x in sets])
            everything, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            for query in queries:
                asked = np.asarray(query["tokens"])
                at = np.minimum(np.searchsorted(asked, everything), len(asked) - 1)
                both = np.bincount(owner[asked[at] == everything], minlength=len(sets))
                links = np.flatnonzero(100 * both >= SIMILAR * (len(asked) + sizes - both))
                if len(links):
                    found.append((query["id"], documents[links[0]]["id"]))
        yield pd.DataFrame(found, columns=["a", "b"])


def _links_to_large(asked: DataFrame, large: DataFrame, members: DataFrame, rows: DataFrame, ranks) -> DataFrame:
    """Links from documents of ``grp`` to the large group ``to``, if its token union holds enough of their shingles.

    Both sides meet in blocks.  The large group is connected already, so one link for each
    query and block is enough.
    """
    def blocks(sets: DataFrame, name: str) -> DataFrame:
        counted = sets.groupBy("to").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        placed = sets.join(counted, "to").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        return placed.groupBy("to", "block").agg(F.collect_list(F.struct("id", "tokens")).alias(name)).drop("block")

    homes = large.select(F.col("grp").alias("to"), F.col("component").alias("home"))
    queries = stored(asked.join(homes, "to").join(members, "grp").where("component <> home").select("id", "n", "to"), "group-queries")
    inside = stored(queries.select("to").distinct().join(members.withColumnRenamed("grp", "to"), "to").select("to", "id"), "group-members")
    needed = stored(queries.select("id").unionByName(inside.select("id")).distinct(), "group-documents")
    sets = stored(_token_sets(rows, needed, ranks), "group-sets", rows=ROWS)
    union = sets.join(inside, "id").select("to", F.explode("tokens").alias("token")).distinct()
    held = sets.join(queries, "id").select("id", "n", "to", F.explode("tokens").alias("token")).join(union, ["to", "token"])
    let_in = held.groupBy("id", "to", "n").agg(F.count("*").alias("overlap")).where(F.col("overlap") * 100 >= F.col("n") * SIMILAR)
    left = blocks(sets.join(stored(let_in.select("id", "to"), "group-hits"), "id"), "queries")
    kind = rows.schema["id"].dataType
    met = left.join(blocks(sets.join(inside, "id"), "documents"), "to")
    return stored(met.mapInPandas(_first_links, T.StructType([T.StructField("a", kind), T.StructField("b", kind)])), "group-links", rows=BLOCK_PAIRS)


def _components(rows: DataFrame) -> DataFrame:
    """``id, n, component`` of every row; the component is null without links."""
    ranks = rows.sparkSession.sparkContext.broadcast(shingle_ranks(rows))
    features = stored(_features(rows, ranks), "shingle-features", rows=ROWS)
    known = features.where("n > 0")
    same = stored(known.groupBy("digest").agg(F.min("id").alias("b"), F.count("*").alias("size")).where("size > 1"), "equal-sets")
    copies = stored(join_few(known.select("id", "digest"), same, "digest", "inner").where("id <> b").select(F.col("id").alias("a"), "b"), "equal-links")
    dropped = copies.select(F.col("a").alias("id"), F.lit(True).alias("copy")).distinct()
    nodes = join_few(known.drop("digest"), dropped, "id").where("copy IS NULL").drop("copy")
    family = similar_pairs(stored(_family_pairs(nodes), "family-pairs"), rows, ranks, "family-links")
    across = _links_between(*_open_groups(nodes, connected(family), rows, ranks), family, rows, ranks)
    groups = connected(copies.unionByName(family).unionByName(across))
    return features.select("id", "n").join(groups, "id", "left")


def _with_keys(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, bool]:
    """Adds ``_key``, which tells rows apart, and ``_shared``; also returns whether any row lacks an id of its own.

    The key is the id.  Rows that may share theirs or have none get a hash of id and text.
    """
    doc, kind = F.col(id_col), docs.schema[id_col].dataType
    sizes = docs.groupBy(doc.alias("id")).agg(F.count("*").alias("size"))
    shared = stored(sizes.where("id IS NULL OR size > 1").select("id"), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn("_key", doc).withColumn("_shared", F.lit(False)), False
    if isinstance(kind, T.IntegralType):
        plain, own = doc.cast("long"), F.xxhash64(doc, F.col(text_col))
    else:
        plain, own = doc.cast("string"), F.concat_ws(" ", doc.cast("string"), F.sha2(F.col(text_col).cast("binary"), 256))
    return flag_possible(docs, id_col, shared, "_shared").withColumn("_key", F.when(F.col("_shared"), own).otherwise(plain)), True


def _row_groups(keyed: DataFrame, shared: bool, id_col: str, text_col: str) -> DataFrame:
    """Per row its key ``id``, ``doc``, ``n``, the smallest id in reach ``home``, and ``keep``, the key of the row that has it."""
    groups = _components(keyed.select(F.col("_key").alias("id"), F.col(text_col).alias("text")))
    if not shared:
        home = F.coalesce("component", "id")
        return groups.select("id", F.col("id").alias("doc"), "n", home.alias("home"), home.alias("keep"))
    names = keyed.select(F.col("_key").alias("id"), F.col(id_col).alias("doc")).distinct()
    groups = stored(groups.join(names, "id"), "row-groups")
    order = F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "id")
    first = stored(groups.where("component IS NOT NULL").groupBy("component").agg(F.min(order).alias("first")), "first-rows")
    return join_few(groups, first, "component").select(
        "id", "doc", "n", F.when(F.col("first").isNull(), F.col("doc")).otherwise(F.col("first.doc")).alias("home"), F.coalesce("first.id", "id").alias("keep"))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``, the smallest id in reach."""
    groups = _row_groups(*_with_keys(docs, id_col, text_col), id_col, text_col)
    return groups.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("home").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of near duplicates, the one with the smallest id; all columns kept."""
    keyed, shared = _with_keys(docs, id_col, text_col)
    groups = _row_groups(keyed, shared, id_col, text_col)
    others = groups.where("id <> keep").select(F.col("id").alias("_key"), F.lit(True).alias("_copy")).distinct()
    left = join_few(keyed, stored(others, "near-copies"), "_key").where("_copy IS NULL")
    if shared:
        # Rows equal in id and text have one key.
        twins = F.col("_shared") & F.coalesce(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
        left = left.where(~twins).unionByName(left.where(twins).dropDuplicates(["_key"]))
    return left.select(*(F.col(f"`{c}`") for c in docs.columns))


def near_copies(spark, folder: str) -> DataFrame:
    """The group of near duplicates of every row of ``documents``."""
    return near_groups(read_table(spark, folder, "documents"))
