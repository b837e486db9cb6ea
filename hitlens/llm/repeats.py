"""Removal of repeated byte strings by bucket refinement of suffixes.

Every text position starts in the bucket of its first bytes. Buckets are
refined by pairing a position's bucket with the bucket at a later offset, and
each refinement reuses the last: 1, 2, 4 ... bytes up to the full match length.
Bucket identifiers are 64-bit content hashes, so tasks agree on them without a
global sort.

Shuffling one row per position would cost many times the input. Neighbouring
positions are therefore grouped into runs that share the smallest q-gram
bucket in reach. Equal strings meet in equal q-gram buckets, so only runs of a
shared bucket that differ elsewhere may have to be compared position by position.
The more text there is, the more q-grams recur by chance. An equal string also
holds the text on one side of the q-gram, so of those runs only the ones that share a
side with another document are compared. They are
shuffled as plain bytes, which are fewer than the hashes of all their positions. Copies
within a batch of texts are settled before the shuffle, which spreads popular
passages, and so are popular q-grams with ever different text around them.
Buckets are then judged by window functions, which may spill.

Null and empty texts have nothing to remove. Rows that repeat a doc_id are
separate documents with equal rank: neither removes from the other. A null
doc_id never loses bytes.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.session import fresh_folder, release_shuffles

MATCH_BYTES = 50
GRAM_BYTES = 20
REACH = MATCH_BYTES - GRAM_BYTES + 1
#: A match reaches at least this far beyond its q-gram, to the left or to the right.
SIDE = (MATCH_BYTES - GRAM_BYTES) // 2
#: Bytes handled at once; slices overlap so that no position is lost.
SLICE = 1 << 19
#: The low bits that hold a position of a slice beside a q-gram's hash.
PLACE = np.uint64((1 << 20) - 1)
#: Rows of runs or positions that are compared before they are shuffled.
BATCH_ROWS = 250_000
#: Runs of one bucket and batch beyond which the batch itself finds them mixed.
POPULAR = 8


def _refine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def buckets(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the q-gram and of the full match length at each position."""
    ids, size = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 1
    grams = None
    while size < MATCH_BYTES:
        if grams is None and size * 2 > GRAM_BYTES:
            offset = GRAM_BYTES - size
            grams = _refine(ids[:len(ids) - offset], ids[offset:])
        offset = min(size, MATCH_BYTES - size)
        ids, size = _refine(ids[:len(ids) - offset], ids[offset:]), size + offset
    return grams, ids


def runs(data: bytes) -> dict[str, np.ndarray]:
    """Runs of match positions that share their smallest q-gram bucket.

    The upper half of ``gram`` is that bucket; the lower half tells the text to the
    left and to the right of the q-gram. A run that holds its q-gram more than
    once has a row for each different text around it.
    """
    parts = [[np.zeros(0, np.int64)] * 4]
    for at in range(0, max(len(data) - MATCH_BYTES + 1, 0), SLICE):
        grams, whole = buckets(data[at:at + SLICE + MATCH_BYTES - 1])
        # With its place in the low bits, the first of equal q-grams is the smallest.
        low, size = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64), 1
        while size < REACH:
            offset = min(size, REACH - size)
            low, size = np.minimum(low[:len(low) - offset], low[offset:]), size + offset
        starts = np.r_[True, low[1:] != low[:-1]]
        first = np.flatnonzero(np.r_[True, (low[1:] ^ low[:-1]) > PLACE])
        length = np.diff(np.r_[first, len(low)])
        if length.max() > REACH:
            # Periodic text: a run longer than the reach is cut.
            cuts = -(-length // REACH)
            step = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            first = np.repeat(first, cuts) + step * REACH
            length = np.diff(np.r_[first, len(low)])
        form = _refine(_refine(whole[first], whole[first + length - 1]), length.astype(np.uint64))
        starts[first] = True
        seen = np.flatnonzero(starts)
        place = (low[seen] & PLACE).astype(np.int64)
        left, right = grams[np.maximum(place - SIDE, 0)], grams[np.minimum(place + SIDE, len(grams) - 1)]
        around = (left >> np.uint64(32) & np.uint64(0xFFFF0000)) | right >> np.uint64(48)
        run = np.arange(len(first))
        if len(seen) > len(first):
            run = np.searchsorted(first, seen, "right") - 1
            run, around = np.divmod(np.unique(run.astype(np.uint64) << np.uint64(32) | around), np.uint64(1 << 32))
            run = run.astype(np.int64)
        bucket = _refine(low[first] & ~PLACE, np.uint64(0))[run] & np.uint64(0xFFFFFFFF00000000)
        parts.append([(bucket | around).view(np.int64), form.view(np.int64)[run], first[run] + at, length[run]])
    return dict(zip(("gram", "form", "start", "positions"), map(np.concatenate, zip(*parts))))


def _own_buckets(rows: pd.DataFrame, alone: np.ndarray) -> np.ndarray:
    """The rows' buckets, with a new one for each row that needs no partner."""
    gram = rows["gram"].to_numpy().view(np.uint64)
    own = _refine(gram, np.arange(len(rows), dtype=np.uint64) + rows["doc_id"].to_numpy(np.int64).view(np.uint64))
    return np.where(alone, own, gram).view(np.int64)


def _settle(rows: pd.DataFrame, key: np.ndarray) -> pd.DataFrame:
    """Mark the rows that a smaller doc_id of the same batch already repeats.

    They need no further partner and get a bucket of their own, so a popular
    passage reaches its bucket's task once per batch, not once per document.
    """
    gone = (rows["doc_id"].groupby(key).transform("min") < rows["doc_id"]).to_numpy()
    return rows.assign(gram=_own_buckets(rows, gone), gone=gone)


def _open_popular(rows: pd.DataFrame) -> pd.DataFrame:
    """Mark the runs of popular buckets that this batch already shows to be mixed.

    They count as mixed whatever other batches hold.
    Two runs of different form stay in the bucket and tell those of it. The
    others move to buckets of their own and keep their q-gram as ``form``.
    """
    rows = rows.assign(popular=False, moved=False)
    left = rows.loc[~rows["gone"], ["gram", "form"]]
    left["gram"] = left["gram"].to_numpy() >> 32
    left = left[left.groupby("gram")["form"].transform("size") > POPULAR]
    if len(left):
        forms = left.groupby("gram")["form"]
        low, high = forms.transform("min"), forms.transform("max")
        rows.loc[left.index[low != high], "popular"] = True
        moved = np.zeros(len(rows), bool)
        moved[left.index[(low != high) & (left["form"] != low) & (left["form"] != high)]] = True
        rows["form"] = rows["form"].where(~moved, rows["gram"])
        rows["gram"], rows["moved"] = _own_buckets(rows, moved), moved
    return rows


def _gathered(parts):
    """Frames of about ``BATCH_ROWS`` rows from the columns of many texts."""
    held, n_rows = [], 0

    def frame():
        return pd.DataFrame({name: np.concatenate([part[name] for part in held]) for name in held[0]})

    for part in parts:
        held.append(part)
        n_rows += len(part["gram"])
        if n_rows >= BATCH_ROWS:
            yield frame()
            held, n_rows = [], 0
    if n_rows:
        yield frame()


def _of_text(doc: int, key: int, columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    n_rows = len(columns["gram"])
    return {"doc_id": np.full(n_rows, doc, np.int64), "text_key": np.full(n_rows, key, np.int64), **columns}


def _all_runs(batches):
    parts = (_of_text(doc, key, runs(text.encode())) for rows in batches for doc, key, text in rows.itertuples(index=False))
    for batch in _gathered(parts):
        batch["span"] = batch.pop("start") * (REACH + 1) + batch.pop("positions")
        forms = _refine((batch["gram"].to_numpy() >> 32).view(np.uint64), batch["form"].to_numpy().view(np.uint64))
        yield _open_popular(_settle(batch, forms))


def _positions(data: bytes, first: np.ndarray, length: np.ndarray):
    """Bucket and place of every match position of the given runs."""
    start = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
    edges = np.searchsorted(start, np.arange(0, len(data) + SLICE, SLICE))
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        if low < high:
            whole = buckets(data[i * SLICE:(i + 1) * SLICE + MATCH_BYTES - 1])[1]
            yield {"gram": whole[start[low:high] - i * SLICE].view(np.int64), "start": start[low:high]}


def _open_runs(batches):
    """Runs with their bytes under the q-gram's bucket; those of popular q-grams as single positions."""
    def popular(rows):
        for doc, key, text, spans, _, _ in rows.itertuples(index=False):
            if len(spans):
                for part in _positions(text.encode(), *np.divmod(np.sort(np.asarray(spans, np.int64)), REACH + 1)):
                    yield _of_text(doc, key, part)

    for rows in batches:
        for batch in _gathered(popular(rows)):
            yield _settle(batch, batch["gram"].to_numpy()).assign(positions=1, content=b"")
        found = []
        for doc, key, text, _, spans, grams in rows.itertuples(index=False):
            data = text.encode() if len(spans) else b""
            for span, gram in zip(spans.tolist(), grams.tolist()):
                start, positions = divmod(span, REACH + 1)
                found.append((doc, key, gram, start, False, positions, data[start:start + positions + MATCH_BYTES - 1]))
        yield pd.DataFrame(found, columns=["doc_id", "text_key", "gram", "start", "gone", "positions", "content"])


def _cut(texts: pd.Series, places: pd.Series, whole_characters: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found, whole in zip(texts, places, whole_characters):
        data = np.frombuffer((text or "").encode(), np.uint8)
        edge = np.zeros(len(data) + 1, np.int64)
        if found is not None:
            start, marks = np.divmod(np.asarray(found, np.int64), 1 << REACH)
            run, step = np.nonzero(marks[:, None] >> np.arange(REACH) & 1)
            np.add.at(edge, start[run] + step, 1)
            np.add.at(edge, start[run] + step + MATCH_BYTES, -1)
        gone = np.cumsum(edge[:-1]) > 0
        n_spans = int((gone & ~np.r_[False, gone[:-1]]).sum())
        kept = data[~gone].tobytes()
        if whole and n_spans:
            kept = kept.decode("utf-8", "ignore").encode()
        rows.append((len(data), int(gone.sum()), n_spans, kept))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read back."""
    folder = fresh_folder(rows.sparkSession, "repeats")
    rows.write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder)
    release_shuffles(rows.sparkSession)
    return stored


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Add struct ``repeats``: n_bytes, n_removed, n_spans and the kept bytes.

    A byte goes if a string of ``MATCH_BYTES`` bytes over it also starts in a
    document with a smaller doc_id. With ``whole_characters``, ``kept`` also
    loses what is left of a character that lost some of its bytes, so that it
    can be cast to a string.
    """
    ids = ["doc_id", "text_key"]
    # The text's hash tells rows of one doc_id apart. It would cost much disk where no doc_id repeats.
    repeated = docs.groupBy("doc_id").count().where("count > 1").take(1)
    text_key = F.xxhash64("text") if repeated else F.lit(0).cast("long")
    texts = docs.where("doc_id is not null").select("doc_id", text_key.alias("text_key"), "text").where(
        F.octet_length("text") >= MATCH_BYTES)
    found = texts.mapInPandas(
        _all_runs, "doc_id long, text_key long, gram long, form long, span long, gone boolean, popular boolean, moved boolean")
    gram = F.shiftright("gram", 32)
    first = F.first("doc_id").over(Window.partitionBy("bucket", "form").orderBy("doc_id"))
    bucket = Window.partitionBy("bucket")
    judged = _stored(found.repartition(gram).withColumn("bucket", gram).withColumn(
        "gone", F.col("gone") | (~F.col("moved") & (first < F.col("doc_id")))
    ).withColumn("mixed", F.min("form").over(bucket) != F.max("form").over(bucket)
    ).withColumn("popular", F.max("popular").over(bucket)).where("gone or mixed or popular").select(
        *ids, "span", "gone", "popular", F.when(~F.col("gone"), F.when(F.col("moved"), F.col("form")).otherwise(F.col("gram"))).alias("gram")))
    # A place is a start and one bit for each match position from there on.
    start = F.floor(F.col("span") / (REACH + 1))
    whole = judged.where("gone").select(
        *ids, (start * (1 << REACH) + F.expr(f"shiftleft(1L, int(span % {REACH + 1}))") - 1).alias("place"))
    # A q-gram with the text on its left, and one with the text on its right.
    sides = judged.where("not gone").withColumn("side", F.explode(F.array(
        F.expr("gram & ~65535L"), F.expr("gram & ~4294901760L"))))
    shared = sides.groupBy("side").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    # Stored by itself, so that the files of all runs are gone before the texts are shuffled.
    unsure = _stored(sides.join(shared.select("side"), "side", "left_semi").groupBy(*ids).agg(
        F.collect_set(F.when(F.col("popular"), F.col("span"))).alias("popular"),
        F.collect_set(F.when(~F.col("popular"), F.struct("span", F.shiftright("gram", 32).alias("gram")))).alias("runs")))
    opened = texts.join(unsure, ids).select(*ids, "text", "popular", "runs.span", "runs.gram").mapInPandas(
        _open_runs, "doc_id long, text_key long, gram long, start long, gone boolean, positions int, content binary")
    string = Window.partitionBy("gram", "string")
    single = _stored(opened.repartition("gram").select(
        *ids, "gram", "start", "gone", "content", F.explode(F.expr("sequence(0, positions - 1)")).alias("step")
    ).select(
        *ids, "gram", "start", "gone", "step", F.xxhash64(F.expr(f"substring(content, step + 1, {MATCH_BYTES})")).alias("string")
    ).withColumn("gone", F.col("gone") | (F.min("doc_id").over(string) < F.col("doc_id"))).where("gone").groupBy(
        "gram", *ids, "start"
    ).agg(F.expr("bit_or(shiftleft(1L, step))").alias("marks")).select(
        *ids, (F.col("start") * (1 << REACH) + F.col("marks")).alias("place")))
    places = whole.unionByName(single).groupBy(*ids).agg(F.collect_set("place").alias("_places"))
    places = places.select(F.struct(*ids).alias("_row"), "_places")
    # Declared nondeterministic, or a filter on the result would cut every text a second time.
    cut = F.pandas_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept binary").asNondeterministic()
    keyed = docs.withColumn("_row", F.struct("doc_id", text_key.alias("text_key")))
    return keyed.join(places, "_row", "left").withColumn(
        "repeats", cut("text", "_places", F.lit(whole_characters))
    ).drop("_row", "_places")


def digests(cleaned: DataFrame) -> DataFrame:
    """Counts and the digest of the kept bytes of each document."""
    kept = F.col("repeats")
    return cleaned.select(
        "doc_id", kept["n_bytes"].alias("n_bytes"), kept["n_removed"].alias("n_removed"),
        kept["n_spans"].alias("n_spans"), F.sha2(kept["kept"], 256).alias("kept_sha256"))
