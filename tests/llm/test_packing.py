"""Packed sequences: every token once, the tokenizer's own ids, little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tallyframe.llm.packing import pack_histogram, packed_pieces
from tallyframe.llm.queries import token_ranks

from .rows import ODD_TEXTS, documents, made_up_text


def test_pieces_hold_all_tokens_once_and_fit(spark):
    draw = random.Random(4)
    texts = ODD_TEXTS + ["<|endoftext|> a  b\n c", "x <|endoftext|><|endoftext|>\ny<|endoftext|>", "don't 12 's  x ", " lead", "tail "]
    texts += [made_up_text(draw.randint(1, 900), i) for i in range(400)]
    rows = list(enumerate(texts))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {doc: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for doc, text in rows}

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed_pieces(documents(spark, rows), token_ranks()).collect():
        assert zlib.crc32(ids[r.doc_id][r.start: r.start + r.length].tobytes()) == r.ids_crc32
        assert r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(ids)
    for doc, parts in pieces.items():
        assert _joined(parts) == len(ids[doc])
    lengths = [_joined(parts) for parts in sequences.values()]
    assert max(lengths) <= 1024
    assert sum(lengths) > 0.97 * 1024 * len(lengths)


def _joined(parts):
    end = 0
    for start, length in sorted(parts):
        assert start == end
        end += length
    return end


def test_histogram_packing_places_every_rank_once():
    draw = random.Random(8)
    histogram = {n: draw.randint(1, 50) for n in draw.sample(range(1, 101), 60)} | {3: 5000}
    ranks, filled = defaultdict(list), defaultdict(int)
    for length, first, count, sequence, _ in pack_histogram(histogram, 100):
        ranks[length] += range(first, first + count)
        for s in range(sequence, sequence + count):
            filled[s] += length
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in histogram.items()}
    assert max(filled.values()) <= 100


def test_no_documents(spark):
    assert packed_pieces(documents(spark, []), token_ranks()).count() == 0
