"""Alignment of two tokenizers against a plain version, on made-up texts."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest

from fxroll.llm import alignment, tokens

TEXTS = [
    "Hello world, the tokens meet.", "Hello  world", None, "", " ", "  two  spaces  ", "\n", "a\tb\r\n c", "naïve café 日本語のテキスト",
    "x" * 500 + " end", "<|endoftext|> <s> <0x41> </s>", "▁lower one eighth block", "a▁b", "\x00 zero", "don't . ,x 12345 !!!",
    "emoji 👩‍👩‍👧 done", "trailing ", "　wide space", "Hello world, the tokens meet.", "é" * 300,
]


@pytest.fixture(scope="module")
def paths():
    first = tokens.tokenizer_path()
    return first, os.path.join(os.path.dirname(first), alignment.PIECE_FILE)


def plain_tokens(paths, text):
    """Ids and bytes of both tokenizers over the whole text."""
    from sentencepiece import SentencePieceProcessor

    a, b = tokens.load_tokenizer(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    one, other = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    # The library's own byte offsets: decode each id alone is not reversible for parts of characters.
    table = alignment.byte_level_bytes([a.id_to_token(i) for i in range(a.get_vocab_size())])
    pieces = [b.id_to_piece(i) for i in other]
    spelled = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(other, pieces)]
    return [(i, table[i].as_py()) for i in one.ids], list(zip(other, spelled))


def plain_groups(paths, text):
    if not text:
        return []
    a, b = plain_tokens(paths, text)
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
        return []
    ends = []
    for side in (a, b):
        at, own = 0, {}
        for i, spelled in side:
            at += len(spelled)
            own[at] = i
        ends.append(own)
    groups, position = [], [[0, 0], [0, 0]]
    for end in sorted(ends[0].keys() & ends[1].keys()):
        group = []
        for side, state in zip((a, b), position):
            own = []
            while state[1] < end:
                own.append(side[state[0]][0])
                state[1] += len(side[state[0]][1])
                state[0] += 1
            group.append(own)
        groups.append(group)
    return groups


def test_alignment_equals_a_plain_version(spark, paths):
    rows = [(i // 2, t, 0) for i, t in enumerate(TEXTS)]
    aligned = alignment.align_documents(spark.createDataFrame(rows, "doc_id int, text string, row int"), *paths).persist()
    want = [plain_groups(paths, t) for t in TEXTS]
    counts = collections.Counter((a[-1], b[-1]) for own in want for a, b in own)
    most = collections.defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    linked = alignment.linked_tokens(aligned).persist()
    assert {(r.a, r.b): (r["count"], r.best) for r in linked.collect()} == {k: (n, n == most[k[1]]) for k, n in counts.items()}
    expected = collections.Counter()
    for (doc_id, _, _), own in zip(rows, want):
        links = [(a[-1], b[-1]) for a, b in own]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        expected[
            doc_id, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), written,
            sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
        ] += 1
    # With all pairs broadcast, and with most of them shuffled.
    for bound in (alignment.BROADCAST_PAIRS, 5):
        found = aligned.join(alignment.link_quality(aligned, linked, bound), "row", "left").collect()
        assert expected == collections.Counter(
            (r.doc_id, r.n_a, r.n_b, r.n_groups, r.groups, r.n_best or 0, r.count_sum or 0) for r in found
        )


def test_common_ends_of_random_tokens():
    pick = random.Random(3)
    for density in (0.02, 0.3, 0.9):
        sides, texts = [], [pick.randint(1, 400) for _ in range(20)]
        for _ in range(2):
            ends, firsts, start = [], [0], 0
            for size in texts:
                ends += [e for e in range(start + 1, start + size) if pick.random() < density] + [start + size]
                start += size
                firsts.append(len(ends))
            sides.append(alignment.Side(np.arange(len(ends)), np.array(firsts), np.array(ends)))
        for side, other, cuts in zip(sides, sides[::-1], alignment.common_ends(*sides)):
            assert cuts.tolist() == np.isin(side.ends, other.ends).tolist()


def test_no_documents(spark, paths):
    none = alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), *paths)
    linked = alignment.linked_tokens(none)
    assert linked.count() == alignment.link_quality(none, linked).count() == 0
