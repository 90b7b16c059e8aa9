"""Packing on texts made up for the test."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from agroweather.llm.byte_tokens import ByteTokens
from agroweather.llm.packing import hilbert_keys, packed_documents

SHAPE = "doc_id long, text string, ids string, place string, width string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_public_library(path):
    random.seed(2)
    parts = ["a", "B", "'s", " ", "  ", "\n", "\t", "\xa0", "\x1c", "²", "9", "_", "<|endoftext|>", "é", "日本", "!?", "😀"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 20))) for _ in range(3000)] + [" " * 700_000 + "x"]
    reference = Tokenizer.from_file(path)
    reference.encode_special_tokens = True
    tokens = ByteTokens(path)
    for text, coded in zip(texts, reference.encode_batch(texts, add_special_tokens=False)):
        assert tokens.encode(text).tolist() == coded.ids


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (4, 3)])
def test_the_curve_visits_every_cell_in_single_steps(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij"), -1).reshape(-1, axes)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def made_up_texts():
    random.seed(3)
    fields = [[f"{a}{b}ing" for a in "bcdfgh" for b in ("erry", "olt", "amp")], [f"{a}{b}ado" for a in "klmnpr" for b in ("esc", "urt", "ov")]]
    texts = [(i, " ".join(random.choices(fields[i % 2], k=random.randint(1, 500)))) for i in range(400)]
    return texts + [(400, None), (401, ""), (402, "long " * 30_000), (403, "x"), (None, "no id")] + [(7, texts[7][1])] * 60


def test_every_token_lies_in_one_piece(spark, path):
    texts = made_up_texts()
    rows = spark.createDataFrame([(*t, None, None, None) for t in texts], SHAPE).repartition(4)
    pieces = packed_documents(rows, path).collect()
    tokens = ByteTokens(path)
    expected = sorted([(i is None, i or 0), *tokens.encode(t).tolist(), 0] for i, t in texts)

    # Rows that share an id are told apart by where their pieces lie.
    whole, opened = [], {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        before = opened.pop(p.doc_id, []) if p.start else []
        assert len(before) == p.start
        if len(before) + p.length == p.doc_tokens:
            whole.append([(p.doc_id is None, p.doc_id or 0), *before, *ids])
        else:
            opened[p.doc_id] = before + ids
    assert not opened and sorted(whole) == expected

    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 1024 and ends & (ends - 1) == 0


def test_like_documents_lie_together(spark, path):
    texts = [(i, t) for i, t in made_up_texts()[:400] if len(t) > 400]
    rows = spark.createDataFrame([(*t, None, None, None) for t in texts], SHAPE)
    pieces = sorted(packed_documents(rows, path).collect(), key=lambda p: (p.sequence_id, p.offset))
    order = list(dict.fromkeys(p.doc_id for p in pieces))
    same = [a % 2 == b % 2 for a, b in zip(order, order[1:])]
    assert sum(same) / len(same) > 0.8  # half, if order had nothing to do with content


def test_empty_table(spark, path):
    assert packed_documents(spark.createDataFrame([], SHAPE), path).count() == 0
