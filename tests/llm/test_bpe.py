"""Ids and decoded texts on small rows."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from hitlens.llm import bpe, queries


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_texts(spark, vocabulary):
    path = queries.tokenizer_file(vocabulary)
    texts = [None, "", "  ", "A  b\n\nc's d", "one two " * 500]
    # Made-up texts with long runs of white space, so that cuts fall into them.
    pick = random.Random(1)
    texts += ["".join(pick.choices(["word", "it's", "\u00e9", "42", "--", " ", " ", "\n", "\t", "   ", "\u00a0"], k=4000)) for _ in range(40)]
    found = bpe.encode_decode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    tokenizer = Tokenizer.from_file(path)
    for row in found.collect():
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["bpe"]["ids"] == ids
        assert row["bpe"]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_are_encoded_once_and_side_by_side(vocabulary):
    tokenizer = bpe.load(queries.tokenizer_file(vocabulary))
    # Made-up texts with odd white space and an end mark inside words.
    texts = ["", " ", " a", "a ", "a  b", "a\n b", "it 's it's", "a<|endoftext|> <|endoftext|>b", "\u00a0 \u0301e", "one two three " * 9]
    encoder = bpe.WordEncoder(tokenizer)
    for _ in range(2):
        found = [np.frombuffer(ids, np.int32).tolist() for ids in encoder.encode(texts)]
        assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.apart and encoder.numbers["two"] < len(encoder.ends) - 1 < 20


@pytest.mark.parametrize("pieces", [None, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
def test_vocabulary_that_joins_words(pieces):
    space = " " if pieces is None else bpe.SPACE
    vocabulary = {"a": 0, "b": 1, space: 2, "a" + space: 3, "b" + space: 4}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", space), ("b", space)]))
    if pieces is not None:
        tokenizer.pre_tokenizer = pieces
    found = bpe.WordEncoder(tokenizer).encode(["a b a b"])
    assert np.frombuffer(found[0], np.int32).tolist() == tokenizer.encode("a b a b").ids == [3, 4, 3, 1]


class CountingTokenizer:
    """Counts the characters that reach the tokenizer."""

    def __init__(self, tokenizer):
        self.tokenizer, self.characters = tokenizer, 0

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode(self, text, **options):
        self.characters += len(text)
        return self.tokenizer.encode(text, **options)

    def encode_batch_fast(self, texts, **options):
        self.characters += sum(map(len, texts))
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_new_chunks_of_known_words_are_not_encoded_again():
    tokenizer = CountingTokenizer(bpe.load(queries.tokenizer_file("word_bpe_49k.json")))
    pick = random.Random(2)
    texts = [" ".join(pick.choices(["river", "stone", "it's", "cloud,", "42", "green."], k=2000)) for _ in range(10)]
    found = [np.frombuffer(ids, np.int32).tolist() for ids in bpe.ChunkEncoder(tokenizer).encode(texts)]
    assert tokenizer.characters < sum(map(len, texts)) / 4
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
