"""Best-fit packing: every token in one place, and hardly more sequences than the tokens need. Texts are made up."""

from __future__ import annotations

import collections
import itertools
import random
import zlib

import numpy as np
import pytest

from fxroll.llm import best_fit, tokens


def _prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["ka", "lo", "mi", "ré", "stu"], k=pick.randint(1, 5))) for _ in range(words))


def _fewest(lengths, capacity):
    """The fewest bins, by trying every way to put the pieces into bins."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= lengths[i]}.values():
            place(i + 1, rooms[:k] + [rooms[k] - lengths[i]] + rooms[k + 1 :])
        place(i + 1, rooms + [capacity - lengths[i]])

    place(0, [])
    return best


def test_plan_uses_every_piece_and_few_sequences():
    pick = random.Random(7)
    for capacity, pieces in itertools.product((10, 64), (0, 1, 9)):
        lengths = sorted((pick.randint(1, capacity) for _ in range(pieces)), reverse=True)
        plan = best_fit.packing_plan(collections.Counter(lengths), capacity)
        assert sum(plan.values()) <= _fewest(lengths, capacity) + 1
    # Many pieces, most of them over half a sequence or of one length: close to the tokens' own need.
    for draw in (lambda: pick.randint(1, 256), lambda: pick.choice([100, 156, 200, 3]), lambda: int(pick.triangular(20, 256, 40))):
        histogram = collections.Counter(draw() for _ in range(50_000))
        plan = best_fit.packing_plan(histogram, 256)
        used = collections.Counter()
        for contents, count in plan.items():
            assert sum(contents) <= 256
            for length in contents:
                used[length] += count
        assert used == histogram
    need = -(-sum(s * n for s, n in histogram.items()) // 256)
    assert sum(plan.values()) <= need * 1.002


@pytest.mark.parametrize("length", [64, 2048])
def test_documents_are_packed_whole(spark, length):
    texts = [None, "", "one", _prose(1, 5_000), *[_prose(i, i % 90) for i in range(300)], "one", "one"]
    # A repeated and a null doc_id, and an extra column with the name of an intermediate one.
    ids = [*range(len(texts) - 2), 2, None]
    documents = spark.createDataFrame([(i, t, 5) for i, t in zip(ids, texts)], "doc_id long, text string, number int").repartition(5)
    tokenizer = tokens.load_tokenizer(tokens.tokenizer_path())
    encoded = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    found = best_fit.pack_best_fit(documents, tokens.tokenizer_path(), length).collect()
    by_document, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in found:
        own = np.frombuffer(p.ids, "<u2")
        assert len(own) == p.length and p.ids_crc32 == zlib.crc32(own.astype("<u4").tobytes())
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, ids_ in zip(ids, encoded):
        if doc_id in (None, 2):
            continue
        pieces = sorted(by_document[doc_id], key=lambda p: p.piece)
        assert [p.piece for p in pieces] == list(range(-(-len(ids_) // length)))
        assert all(p.length == length for p in pieces[1:])
        assert [p.start for p in pieces] == [0, *np.cumsum([p.length for p in pieces])[:-1]]
        assert np.concatenate([np.frombuffer(p.ids, "<u2") for p in pieces]).tolist() == ids_
    assert len(by_document[2]) == 2 and len(by_document[None]) == 1
    for pieces in by_sequence.values():
        pieces.sort(key=lambda p: p.offset)
        assert [p.offset for p in pieces] == [0, *np.cumsum([p.length for p in pieces])[:-1]]
        assert sum(p.length for p in pieces) <= length
    assert len(by_sequence) <= -(-sum(map(len, encoded)) // length) * 1.02 + 1


def test_no_documents(spark):
    assert best_fit.pack_best_fit(spark.createDataFrame([], "doc_id long, text string"), tokens.tokenizer_path()).count() == 0
