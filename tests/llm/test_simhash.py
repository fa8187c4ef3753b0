import random

import numpy as np
import pytest
import xxhash
from corpora import SCHEMA, corpus, frame

from ledgerspark.llm import simhash
from ledgerspark.llm.components import components


def _fingerprint(text):
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    size = min(3, len(w))
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + size]), 42) for i in range(len(w) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints: dict[int, int], radius: int = 3) -> dict[int, int]:
    """The smallest id that links within the radius reach from each id."""
    ids, out = sorted(prints), {}
    for i in ids:
        if i in out:
            continue
        out[i], todo = i, [i]
        while todo:
            a = todo.pop()
            for b in ids:
                if b not in out and (prints[a] ^ prints[b]).bit_count() <= radius:
                    out[b] = i
                    todo.append(b)
    return out


def test_fingerprints_and_groups_equal_all_pairs_compared(spark):
    rows = corpus()
    prints = {i: _fingerprint(t) for i, t in rows}
    groups = _groups(prints)
    found = simhash.near_duplicates(frame(spark, rows)).collect()
    assert {tuple(r) for r in found} == {(i, f"{p:016x}", groups[i]) for i, p in prints.items()}


@pytest.mark.parametrize("bucket_prints", [4096, 8])
def test_no_link_is_lost_in_dense_buckets(spark, bucket_prints):
    dice = random.Random(5)
    centres = [dice.getrandbits(64) for _ in range(12)]
    prints = {c for c in centres}
    for _ in range(700):  # steps of up to five bits from what is there
        prints.add(dice.choice(sorted(prints)) ^ sum({1 << dice.randrange(64) for _ in range(dice.randint(1, 5))}))
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    dealt = simhash.buckets(spark.createDataFrame([(p,) for p in signed], "print long"), 3, bucket_prints)
    links = (dealt.repartition("band", "value").sortWithinPartitions("band", "value", "print")
             .mapInArrow(simhash._compare(3), "a long, b long"))
    root = {r.node: r.root for r in components(links).collect()}
    expected = _groups({s: s & (1 << 64) - 1 for s in signed})
    for s in signed:
        assert root.get(s, s) == expected[s]


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:], strict=False)) + [(900, 901), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(300), 0), 900: 900, 901: 900}


def test_one_document_of_each_group_stays(spark):
    rows = corpus()
    docs = frame(spark, [*rows, (None, "no id")])
    groups = _groups({i: _fingerprint(t) for i, t in rows})
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*groups.values(), None}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
