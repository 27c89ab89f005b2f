"""Packing along a curve: the curve itself, and exact round trips of small made-up texts."""

import os
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from hourwise.llm import curve_packing

SCHEMA = "doc_id long, text string, row string, n string, key string"


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_each_cell_once_in_single_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    numbers = curve_packing.curve_numbers(cells, bits)
    assert sorted(numbers) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(numbers)], axis=0)).sum(1) == 1).all()


def _texts():
    draw = random.Random(8)
    kinds = [["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(50)] for letters in ("abcdefgh", "stuvwxyz")]
    rows = [(i, " ".join(draw.choices(kinds[i % 2], k=draw.randint(1, 60)))) for i in range(200)]
    return [*rows, (500, None), (501, ""), (502, " \n"), (None, "no number"), (503, "é" * 9000), (504, rows[0][1]), (504, rows[0][1])]


def test_all_tokens_lie_in_one_piece_without_gaps_or_padding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(*x, "own", "own", "own") for x in _texts()]
    pieces = curve_packing.pack_along_curve(spark.createDataFrame(rows, SCHEMA).repartition(3), path, 256, with_ids=True).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for x in pieces:
        assert len(x.ids) == x.length and zlib.crc32(np.array(x.ids, "<u4").tobytes()) == x.ids_crc32
        sequences[x.sequence_id].append((x.offset, x.length))
        documents[x.doc_id].append((x.start, x.ids, x.doc_tokens))
    for number, text in _texts():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        copies = 2 if number == 504 else 1
        assert all(x[2] == len(ids) for x in documents[number])
        assert sum(len(x[1]) for x in documents[number]) == copies * len(ids)
        assert all(x[1] == ids[x[0] : x[0] + len(x[1])] for x in documents[number])
    lengths = []
    for _, parts in sorted(sequences.items()):
        ends = [a + b for a, b in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]]
        lengths.append(ends[-1])
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(x == 256 or x.bit_count() == 1 for x in lengths) and sum(x < 256 for x in lengths) < 9


def test_like_texts_share_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([x for x in _texts() if x[0] is not None and x[0] < 200], "doc_id long, text string")
    kinds = defaultdict(set)
    for x in curve_packing.pack_along_curve(docs, path, 512).collect():
        kinds[x.sequence_id].add(x.doc_id % 2)
    assert sum(len(x) == 1 for x in kinds.values()) > 0.7 * len(kinds)


def test_no_documents_give_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert curve_packing.pack_along_curve(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).isEmpty()
