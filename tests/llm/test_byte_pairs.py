import random

import numpy as np
import pytest
import tiktoken
from corpora import SCHEMA, corpus, frame, vocabulary

from ledgerspark.llm import byte_pairs

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Made-up texts with what the split pattern and the merges treat specially.
ODD = ["it's we'll I'D", "  two  spaces ", "\n\n\t lines\r\n x ", "a" * 5000, "=" * 3001, "ab" * 900, "1234567890" * 40,
       "東京都 🙂🙂 naïve", "\x00\x1f​", " " * 700 + "x", "<|endoftext|>", "aaabdaaabac" * 30]


@pytest.fixture(scope="module")
def library():
    own = byte_pairs.load(vocabulary(RANKS))
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=own.ranks, special_tokens={})


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, library):
    rows = [*corpus(), *((400 + i, t) for i, t in enumerate(ODD)), (3, "a used id"), (None, "no id")]
    found = byte_pairs.encode_documents(frame(spark, rows), vocabulary(RANKS)).collect()
    assert (sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in found)
            == sorted((str(i), library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows))


def test_random_words_merge_as_in_the_library(library):
    dice = random.Random(4)
    own = byte_pairs.load(vocabulary(RANKS))
    for letters in ("ab", "aeinrst", "abcdefghijklmnopqrstuvwxyz", "éüñ漢字かな"):
        words = ["".join(dice.choices(letters, k=dice.randint(1, 60))) for _ in range(1500)]
        for word, ids in zip(words, own.encode([w.encode() for w in words]), strict=True):
            assert ids.tolist() == library.encode_ordinary(word), word


def test_a_new_pair_of_lower_rank_joins_before_further_places_of_the_last_one():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"cab": 3, b"abc": 4, b"ab": 5}
    joined = byte_pairs.merge(np.array([[0, 1, 2, 0, 1]]), byte_pairs.Pairs(ranks))
    assert joined[joined != byte_pairs.NONE].tolist() == [4, 5]  # abc ab; both "ab" at once would leave ab cab


def test_empty_table(spark):
    assert byte_pairs.encode_documents(spark.createDataFrame([], SCHEMA), vocabulary(RANKS)).count() == 0


def test_long_words_merge_as_in_the_library(library):
    """Made-up words of random letters, in which many places of one pair join in the same round."""
    dice = random.Random(5)
    texts = ["".join(dice.choices(letters, k=8000)) for letters in ("ab", "acgt", "aethn", "กขคงจ", "etaoinshrdlu")]
    own = byte_pairs.load(vocabulary(RANKS))
    for text in texts:
        assert own.encode([text.encode()])[0].tolist() == library.encode_ordinary(text)
