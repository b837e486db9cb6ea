"""BPE encoding with reuse of content-defined chunks, and decoding.

A rolling hash cuts texts at places that depend on the text alone, so passages
shared by documents give equal chunks, which a worker encodes once. The words of
a new chunk are encoded once each; the texts around its cuts are encoded as text,
and must agree with it. A cut may
split a word or a run of white space: the text from the last word end before the
cut to the first after it is encoded again. No token reaches from a word into the
white space after it, so the joined ids equal those of the whole text. Should a
chunk's edge not agree with its re-encoding, the document is encoded whole.

Null counts as the empty text, which has no ids.
"""

import hashlib
import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hitlens.llm.common import text_udf

#: Characters under the rolling hash, and one cut per this many on average.
HASH_SPAN, MEAN_CHUNK = 16, 512
#: Characters of chunks, and number of words, that a worker remembers before it starts anew.
CACHE_CHARACTERS, CACHE_WORDS = 2_000_000, 800_000
#: New words that are encoded side by side.
LINE_WORDS = 100
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
#: A space that a word follows, and one that none follows.
_WORD_START, _LOOSE_SPACE = re.compile(r" (?=\S)"), re.compile(r" (?!\S)")
#: The first and the last word of a text that white space follows.
_FIRST_END, _LAST_END = re.compile(r"\S[ \n]"), re.compile(r".*\S(?=[ \n])", re.DOTALL)


def load(path: str) -> Tokenizer:
    """The tokenizer file without truncation and padding.

    A Spark task has one core, on which the tokenizer's own threads would only
    cost time and memory; they stay off unless the environment asks for them.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Encodes texts word by word, each distinct word once; ids are bytes of 32-bit integers.

    A text is cut before each space that a word follows. New words are encoded
    in lines, beside other words: should a token reach from one into the next,
    the vocabulary joins words, and texts are encoded whole from then on.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.apart = tokenizer, tokenizer.pre_tokenizer is not None
        #: 1 for tokens whose only space is their first character, as byte-level vocabularies write it; 2 for others with spaces.
        self.spaces = np.zeros(tokenizer.get_vocab_size() + 1, np.int8)
        for token, number in tokenizer.get_vocab().items():
            if SPACE in token:
                self.spaces[number] = 1 if token.rfind(SPACE) == 0 else 2
        self.marked = self.spaces[tokenizer.encode(" a", add_special_tokens=False).ids].any()
        self._forget()

    def _forget(self) -> None:
        #: Ids of words that start a text; for words after a space their number, and by it the place of their ids.
        self.first, self.numbers = {}, defaultdict(count().__next__)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        if len(self.first) + len(self.numbers) > CACHE_WORDS:
            self._forget()
        if not self.apart:
            return self._whole(texts)
        words = [_words(text) for text in texts]
        first = [parts.pop(0) for parts in words]
        new = list(set(first).difference(self.first))
        self.first.update(zip(new, self._whole(new)))
        lengths, before = np.array([len(parts) for parts in words], np.int64), len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, lengths.sum())
        self._learn(list(islice(reversed(self.numbers), len(self.numbers) - before))[::-1])
        if not self.apart:
            return self._whole(texts)
        starts = self.ends[found]
        sizes = self.ends[found + 1] - starts
        upto = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.arange(upto[-1]) + np.repeat(starts - upto[:-1], sizes)]
        cuts = upto[np.r_[0, np.cumsum(lengths)]].tolist()
        return [self.first[start] + ids[a:b].tobytes() for start, a, b in zip(first, cuts, cuts[1:])]

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [_packed(found.ids) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        ids, sizes = [self.ids], []
        for at in range(0, len(new), LINE_WORDS):
            words = new[at:at + LINE_WORDS]
            found = self._line(words)
            if found is None:
                self.apart = False
                return
            ids.append(found[0])
            sizes.append(found[1])
        if new:
            self.ids = np.concatenate(ids)
            self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))]

    def _line(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of the words in a row and their number for each word; None if a token reaches over a word's end."""
        line = " " + " ".join(words)
        if self.marked:
            ids = np.array(self.tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids, np.int32)
            spaces = self.spaces[ids]
            starts = np.flatnonzero(spaces)
            if len(starts) == len(words) == spaces.sum():
                return ids, np.diff(starts, append=len(ids))
        coded = self.tokenizer.encode(line, add_special_tokens=False)
        ends = np.cumsum([len(word) + 1 for word in words])
        starts, stops = np.array(coded.offsets, np.int64).reshape(-1, 2).T
        owner = np.searchsorted(ends, starts, "right")
        if (stops > ends[owner]).any() or (np.diff(owner) < 0).any():
            return None
        return np.array(coded.ids, np.int32), np.bincount(owner, minlength=len(words))


@lru_cache(maxsize=1)
def _encoder(kind: type, path: str, changed: int):
    return kind(load(path))


def kept_encoder(kind: type, path: str):
    """An encoder that a Python worker keeps, with the words it knows, for its next tasks."""
    return _encoder(kind, path, os.stat(path).st_mtime_ns)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


def _words(text: str) -> list[str]:
    """The text cut at each space that a word follows."""
    return _WORD_START.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")


def cut(text: str) -> list[str]:
    """Content-defined chunks; each but the last holds the end of a word."""
    rolled = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()
    span, factor = 1, 0x9E3779B1
    while span < HASH_SPAN:
        rolled[span:] = rolled[span:] + rolled[:-span] * np.uint32(factor)
        span, factor = span * 2, factor * factor & 0xFFFFFFFF
    chunks, start = [], 0
    for end in (np.flatnonzero((rolled >> 8) % MEAN_CHUNK == 0) + 1).tolist():
        if _FIRST_END.search(text, start, end):
            chunks.append(text[start:end])
            start = end
    return chunks + [text[start:]]


class ChunkEncoder:
    """Encodes texts chunk by chunk, remembering chunks and joins."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.words = tokenizer, WordEncoder(tokenizer)
        self.chunks, self.edges, self.held = {}, {}, 0

    def _learn(self, chunks: set[str], edges: set[str]) -> None:
        new = list(chunks.difference(self.chunks))
        self.chunks.update(zip(new, self.words.encode(new)))
        self.held += sum(map(len, new))
        new = list(edges.difference(self.edges))
        for edge, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.edges[edge] = _packed(found.ids)
            self.held += len(edge)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as bytes of 32-bit integers, equal to encoding it whole."""
        if self.held > CACHE_CHARACTERS:
            self.chunks, self.edges, self.held = {}, {}, 0
        plans, chunks, edges = [], set(), set()
        for text in texts:
            plan, join = [], ""
            for chunk in cut(text):
                first = _FIRST_END.search(chunk)
                if not first:
                    join += chunk
                    continue
                head, tail = chunk[:first.start() + 1], chunk[_LAST_END.match(chunk).end():]
                plan.append((join + head, chunk, head, tail))
                join = tail
            plans.append((plan, join))
            edges.add(join)
            for before, chunk, head, tail in plan:
                chunks.add(chunk)
                edges.update((before, head, tail))
        self._learn(chunks, edges)
        return [self._join(text, *plan) for text, plan in zip(texts, plans)]

    def _join(self, text: str, plan: list[tuple], end: str) -> bytes:
        ids = []
        for join, chunk, head, tail in plan:
            whole, before, after = self.chunks[chunk], self.edges[head], self.edges[tail]
            stop = len(whole) - len(after)
            if stop < len(before) or whole[:len(before)] != before or whole[stop:] != after:
                return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
            ids += self.edges[join], whole[len(before):stop]
        return b"".join(ids) + self.edges[end]


def encode_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add struct ``bpe``: the ids and the text they decode to."""
    return docs.withColumn("bpe", _coder(tokenizer_file, lambda ids, text: (ids, text), ids="array<int>", decoded="string")("text"))


def digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, token count and digests of ids and decoded text, without shipping either."""
    def digest(ids, text):
        listed = " ".join(map(str, ids.tolist())).encode()
        return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    coder = _coder(tokenizer_file, digest, n_tokens="long", ids_sha256="string", decoded_sha256="string")
    return docs.select("doc_id", coder("text").alias("bpe")).select("doc_id", "bpe.*")


def _coder(tokenizer_file: str, result, **fields: str):
    def make():
        encoder = kept_encoder(ChunkEncoder, tokenizer_file)

        def code(texts):
            rows = []
            for at in range(0, len(texts), 256):
                for packed in encoder.encode([t or "" for t in texts[at:at + 256]]):
                    ids = np.frombuffer(packed, np.int32)
                    rows.append(result(ids, encoder.tokenizer.decode(ids.tolist(), skip_special_tokens=False)))
            return rows

        return code

    return text_udf(make, rows_at_once=512, **fields)
