"""Benchmark passages in documents, found by Wu-Manber search over words.

A window is ten consecutive words of a benchmark item, or the whole item if it
is shorter. The last two words under the search position index a shift table,
which skips positions where no window can end; where the shift is zero, the
windows ending in those words are compared directly.

Benchmark items are searched in blocks of bounded size, so any number of them
fits. Null and empty texts have no words; null item texts have no windows.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.llm.common import text_udf

WINDOW_WORDS = 10
#: Windows in one broadcast block.
BLOCK_WINDOWS = 200_000
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words(text: str | None) -> list[bytes]:
    """ASCII-lower-cased runs of letters, digits and non-ASCII characters."""
    return _WORD.findall((text or "").encode().lower())


class Search:
    """Shift and suffix tables for windows of one length."""

    def __init__(self, windows: dict[tuple, set[str]]):
        self.windows = windows
        self.length = len(next(iter(windows)))
        self.block = min(2, self.length)
        self.far = self.length - self.block + 1
        self.shift = {}
        for window in windows:
            for end in range(self.block, self.length + 1):
                key = window[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, self.far), self.length - end)

    def find(self, text: list[bytes]):
        """(first word, item ids) of every occurrence."""
        end = self.length
        while end <= len(text):
            skip = self.shift.get(tuple(text[end - self.block:end]), self.far)
            if not skip:
                items = self.windows.get(tuple(text[end - self.length:end]))
                if items:
                    yield end - self.length, items
                skip = 1
            end += skip


def _blocks(benchmark: DataFrame):
    """Windows by length, in blocks read one after another."""
    block, size = {}, 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        found = words(text)
        length = min(len(found), WINDOW_WORDS)
        for at in range(len(found) - length + 1 if found else 0):
            block.setdefault(length, {}).setdefault(tuple(found[at:at + length]), set()).add(item or "")
            size += 1
        if size >= BLOCK_WINDOWS:
            yield block
            block, size = {}, 0
    yield block


def _searcher(shared):
    def make():
        searches = [Search(windows) for windows in shared.value.values()]

        def search(text):
            found, hits, items = words(text), set(), set()
            for one in searches:
                for first, names in one.find(found):
                    hits.update(range(first, first + one.length))
                    items |= names
            return len(found), sorted(hits), sorted(items)

        return lambda texts: [search(t) for t in texts]

    return text_udf(make, n_words="long", hits="array<int>", items="array<string>")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add struct ``leaks``: n_words, positions of hit words, and ids of the items found."""
    context, result = docs.sparkSession.sparkContext, None
    for block in _blocks(benchmark):
        found = _searcher(context.broadcast(block))("text")
        if result is None:
            result = docs.withColumn("leaks", found)
            continue
        result = result.withColumn("_more", found).withColumn("leaks", F.struct(
            F.col("leaks.n_words").alias("n_words"),
            F.array_union("leaks.hits", "_more.hits").alias("hits"),
            F.array_sort(F.array_union("leaks.items", "_more.items")).alias("items"),
        )).drop("_more")
    return result
