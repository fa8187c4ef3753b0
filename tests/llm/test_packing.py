import random
import zlib
from collections import defaultdict

import numpy as np
from corpora import SCHEMA, corpus, frame, vocabulary
from tokenizers import Tokenizer

from ledgerspark.llm import packing

WORD_BPE = "word_bpe_49k.json"


def test_pieces_hold_every_token_once_and_fill_sequences_without_gaps(spark):
    rows = [*corpus(), (300, "It's 50% of $3.20 -- don't!  <|endoftext|> naïve İstanbul 東京 🙂🙂")]
    tokenizer = Tokenizer.from_file(vocabulary(WORD_BPE))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    found = packing.pack(frame(spark, rows), vocabulary(WORD_BPE), capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(part.tobytes()), len(ids[r.doc_id]))
    for runs, lengths in ((pieces, {i: len(t) for i, t in ids.items()}), (sequences, None)):
        for key, own in runs.items():
            at = 0
            for start, length in sorted(own):
                assert start == at and length > 0
                at += length
            assert at == lengths[key] if lengths else at <= 256
    assert set(pieces) == set(ids)
    total = sum(map(len, ids.values()))
    assert len(sequences) <= -(-total // 256) + 1


def test_words_have_the_tokens_of_the_whole_text():
    own, tokenizer = packing.Words(vocabulary(WORD_BPE)), Tokenizer.from_file(vocabulary(WORD_BPE))
    dice = random.Random(2)
    parts = ["Straße", "ÉTÉ", "it's", "I'D", "u.s.'s", "a_,b", "...", "x.,", '."', "42nd", "3.14", "ça.", "e\u0301.", "fi", "ΣΑΣ", "İ",
             "<|ENDOFTEXT|>", "don't!", "(a),", "ñ?", "\x85", "​", "word", "a" * 300]
    texts = ["".join(dice.choice(parts) + dice.choice(["", " ", "\n"]) for _ in range(12)) for _ in range(1500)]
    texts += [f"a.<|endoftext|>B, {t}" for t in texts[:50]]
    for text, numbers in zip(texts, own.table.numbers([own.cut(t.encode()) for t in texts]), strict=True):
        assert own.table.values_of(numbers).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_fill_is_the_closest_possible():
    dice = random.Random(4)
    for _ in range(200):
        capacity = dice.randint(5, 40)
        lengths = [dice.randint(1, capacity) for _ in range(dice.randint(1, 9))]
        counts = np.bincount(lengths, minlength=capacity + 1)
        chosen = packing.closest_fill(counts, capacity)
        sums = {0}
        rest = sorted(lengths)
        longest = rest.pop()
        for n in rest:
            sums |= {s + n for s in sums if s + n + longest <= capacity}
        assert all(0 < n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == longest + max(sums)


def test_repeated_rows_rows_without_id_and_empty_table(spark):
    found = packing.pack(frame(spark, [(1, "one"), (1, "one"), (None, "two"), (2, None)]), vocabulary(WORD_BPE), 8).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "2", "None"]
    assert len({(r.sequence_id, r.offset) for r in found}) == 4
    assert packing.pack(spark.createDataFrame([], SCHEMA), vocabulary(WORD_BPE)).count() == 0
