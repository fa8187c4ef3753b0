import random

import numpy as np
import sentencepiece
from corpora import SCHEMA, corpus, frame, vocabulary

from ledgerspark.llm import pieces

MODEL = "piece_bpe_32k.model"
ODD = ["two  spaces   three", " leading", "trailing ", "\n\nlines\n x", "tab\tand\rreturn", "東京都 🙂🙂 naïve", "a" * 700, "   ", "\x00\x1f"]


def test_ids_equal_the_librarys_and_decode_to_the_text(spark):
    rows = [*corpus(), *((400 + i, t) for i, t in enumerate(ODD))]
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary(MODEL))
    found = {r.doc_id: r for r in pieces.encode_documents(frame(spark, rows), vocabulary(MODEL)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        assert found[i].ids == (model.encode(text) if text else []), text
        assert found[i].decoded == (text or "")


def test_words_of_any_length_join_as_in_the_library():
    """Made-up words without spaces: runs, repeated patterns and random letters, with characters the model spells in bytes."""
    dice = random.Random(7)
    texts = ["a" * 5001, "ab" * 3000, "=" * 999, "lorem" * 4000]
    texts += ["".join(dice.choices(letters, k=size)) for letters in ("ab", "acgt", "aethn-=_s", "東京都の🙂ab", "etaoinshrdlu")
              for size in (2, 7, 40, 40, 700, 20000)]
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary(MODEL))
    for text, ids in zip(texts, pieces.encode([t.encode() for t in texts], vocabulary(MODEL)), strict=True):
        assert ids.tolist() == model.encode(text), text[:40]


def test_viterbi_takes_the_best_of_all_segmentations():
    dice = random.Random(6)
    listed = ["a", "b", "c", "ab", "bc", "abc", "ca", "cab", "bca"]
    scores = np.array([-dice.random() * 5 for _ in listed])
    own = pieces.Vocabulary(listed, np.arange(len(listed)), scores, False, np.zeros(256, np.int64))

    def best(word):
        if not word:
            return 0.0
        return max(scores[i] + best(word[len(p):]) for i, p in enumerate(listed) if word.startswith(p))

    words = ["".join(dice.choices("abc", k=9)) for _ in range(50)]
    for word, ids in zip(words, own.encode(words), strict=True):
        assert "".join(listed[i] for i in ids) == word
        assert np.isclose(scores[ids].sum(), best(word))


def test_empty_table(spark):
    assert pieces.encode_documents(spark.createDataFrame([], SCHEMA), vocabulary(MODEL)).count() == 0
