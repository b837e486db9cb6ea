"""SimHash near-duplicates by a self-join of binary tries.

A fingerprint holds the majority bits of a text's word-shingle hashes. Two
fingerprints within ``MAX_BITS`` of each other agree on at least one of four
16-bit blocks, so each fingerprint enters four tries, one rooted at each of
its blocks. The fingerprints of a large trie enter four smaller ones each, by
the same rule for their remaining bits. Pairs of trie nodes are then walked
downwards together; a pair is dropped as soon as its differing bits exceed the
budget.

Null and empty texts have fingerprint zero. Repeated rows share a fingerprint
and a component. Other columns are kept.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.llm.common import local_roots, text_udf, with_component
from hitlens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints that are joined as one trie; a larger trie is split.
PIECE = 512
#: Times that a large trie is split by further bits, before it is cut into pieces.
SPLITS = 2
#: Most pairs of fingerprints that are held in memory at once, if all are near.
HELD_PAIRS = 2_000_000


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Majority bits of the shingle hashes as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        octets = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def near_pairs(trie: np.ndarray, bits: np.ndarray, budget: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of one trie id within ``budget`` bits; input sorted by (trie, bits)."""
    starts = np.flatnonzero(np.r_[True, trie[1:] != trie[:-1]]) if len(trie) else np.zeros(0, int)
    ends = np.r_[starts[1:], len(trie)] if len(trie) else starts
    # A node is a range of the sorted fingerprints; a0:a1 and b0:b1 are a node pair.
    a0, a1, b0, b1, spent = starts, ends, starts, ends, np.zeros(len(starts), np.int64)
    for level in range(63, -1, -1):
        ones = np.r_[0, np.cumsum((bits >> np.uint64(level)) & np.uint64(1), dtype=np.int64)]
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        parts = [(a0, am, b0, bm, spent), (am, a1, bm, b1, spent), (a0, am, bm, b1, spent + 1)]
        parts.append(tuple(x[~same] for x in (am, a1, b0, bm, spent + 1)))
        a0, a1, b0, b1, spent = (np.concatenate(x) for x in zip(*parts))
        keep = (a1 > a0) & (b1 > b0) & (spent <= budget) & ~((a0 == b0) & (a1 - a0 == 1))
        a0, a1, b0, b1, spent = (x[keep] for x in (a0, a1, b0, b1, spent))
    return a0, b0


def _join_tries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk complete tries of a sorted partition; the last one waits for its remaining rows."""
    rest = None

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        trie, prints = rows["trie"].to_numpy(), rows["bits"].to_numpy()
        order = np.lexsort((prints.view(np.uint64), trie))
        trie, prints = trie[order], prints[order]
        starts = np.flatnonzero(np.r_[True, trie[1:] != trie[:-1]])
        sizes = np.diff(np.r_[starts, len(trie)])
        # Whole tries, as many together as the bound on held pairs allows.
        share = np.cumsum(sizes.astype(np.int64) ** 2) // HELD_PAIRS
        edges = [*starts[np.r_[True, share[1:] != share[:-1]]], len(trie)]
        nodes, roots = [], []
        for low, high in zip(edges, edges[1:]):
            part = prints[low:high]
            found = local_roots(len(part), *near_pairs(trie[low:high], part.view(np.uint64)))
            linked = found != np.arange(len(found))
            nodes.append(part[linked])
            roots.append(part[found[linked]])
        return pd.DataFrame({"node": np.concatenate(nodes), "root": np.concatenate(roots)})

    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch])
        last = rows["trie"].to_numpy() == rows["trie"].iloc[-1] if len(rows) else []
        rest = rows[last]
        if len(rest) < len(rows):
            yield walk(rows[~np.asarray(last, bool)])
    if rest is not None and len(rest):
        yield walk(rest)


def _blocks(n_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of MAX_BITS + 1 blocks: one of them is equal in any two near fingerprints."""
    edges = [n_bits * i // (MAX_BITS + 1) for i in range(MAX_BITS + 2)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _keyed(prints: DataFrame, n_bits: int) -> DataFrame:
    """Each fingerprint once per block of its ``left`` bits, keyed by all blocks used so far.

    ``left`` then holds the bits outside these blocks.
    """
    def take(low: int, width: int) -> Column:
        value = F.shiftrightunsigned("left", low).bitwiseAND((1 << width) - 1)
        below = F.col("left").bitwiseAND((1 << low) - 1)
        above = F.shiftleft(F.shiftrightunsigned("left", low + width), low) if low + width < 64 else F.lit(0).cast("long")
        return F.struct(F.xxhash64("trie", F.lit(low), value).alias("trie"), above.bitwiseOR(below).alias("left"))

    taken = F.explode(F.array(*[take(*block) for block in _blocks(n_bits)]))
    return prints.select("bits", taken.alias("k")).select("bits", "k.*")


def links(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints (column ``bits``, distinct) within the bit budget."""
    tries = _keyed(prints.select("bits", F.lit(0).cast("long").alias("trie"), F.col("bits").alias("left")), 64)
    whole, n_bits = [], 64
    for _ in range(SPLITS):
        n_bits -= n_bits // (MAX_BITS + 1)
        large = tries.groupBy("trie").count().where(F.col("count") > PIECE).select("trie").checkpoint()
        whole.append(tries.join(large, "trie", "left_anti").select("trie", "bits"))
        tries = _keyed(tries.join(large, "trie", "left_semi"), n_bits)
    # What is still large is cut into pieces, and every pair of pieces is joined.
    sizes = tries.groupBy("trie").agg(F.ceil(F.count("*") / PIECE).alias("pieces")).where("pieces > 1")
    dealt = tries.join(sizes, "trie", "left").fillna(1, ["pieces"]).withColumn(
        "mine", F.pmod(F.xxhash64("bits"), F.col("pieces"))
    ).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
    joined = dealt.select(F.xxhash64("trie", F.least("mine", "other"), F.greatest("mine", "other")).alias("trie"), "bits")
    for part in whole:
        joined = joined.unionByName(part)
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return joined.repartition(parts, "trie").sortWithinPartitions("trie").mapInPandas(
        _join_tries, "node long, root long"
    ).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (hex), component_id (smallest linked doc_id) and text_key of every row."""
    ensure_checkpoint_dir(docs.sparkSession)
    make = text_udf(lambda: lambda texts: [(fingerprint(t),) for t in texts], bits="long")
    prints = docs.select("doc_id", F.xxhash64("text").alias("text_key"), make("text")["bits"].alias("bits")).checkpoint()
    joined = with_component(prints, "bits", "doc_id", links(prints.select("bits").distinct()))
    return joined.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id", "text_key")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group: that with the smallest doc_id."""
    first = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = first.select(F.struct("doc_id", "text_key").alias("_row")).distinct()
    keyed = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    # Both steps have the same key, so the texts are shuffled once. Structs are equal where both hold a null.
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
