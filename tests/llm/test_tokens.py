import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm.packing import best_fit_decreasing, bins_needed, pack_pieces, token_pieces
from shoplens.llm.token_files import decode_ranks, encode_ranks, read_token_files, write_token_files
from shoplens.llm.tokens import encoder, tokenizer_path
from tests.llm.samples import ODD_ROWS, SCHEMA, prose


def plain_ids(text):
    return encoder(tokenizer_path()).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_cached_words_give_the_tokenizers_ids():
    rng = random.Random(3)
    bits = ["a", "B", " ", "  ", "\n", "\t", "'s", "é", "9", ",", "\x1c", "\x85", "\r", "!!", "_",
            "<|endoftext|>", "猫", "\u3000", "\u200b", "'", "\xa0", ".", "x.", "…", "\U0001f600"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 14))) for _ in range(8000)]
    texts += [None, "", " ", "\n", " a", "a ", prose(1, 3000)]
    enc = encoder(tokenizer_path())
    for text, ids in zip(texts, enc.encode(pa.array(texts))):
        assert np.frombuffer(ids, enc.dtype).tolist() == plain_ids(text), repr(text)


@pytest.mark.parametrize("code_bits,top", [(1, 1 << 16), (2, 1 << 32)])
def test_ranks_survive_the_round_trip(code_bits, top):
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 5, 8, 1000):
        ranks = (top ** rng.random(n)).astype(np.int64) - 1
        control, data = encode_ranks(ranks, code_bits)
        back = decode_ranks(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), n, code_bits)
        assert back.tolist() == ranks.tolist()


def test_files_hold_every_document_in_order(spark, tmp_path):
    rows = list(ODD_ROWS) + [(i, prose(i, 5 + i)) for i in range(60, 0, -1)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", ids int").repartition(5)
    write_token_files(docs, str(tmp_path / "out"), tokenizer_path(), end_id=2, tokens_per_file=700)
    got = read_token_files(spark, str(tmp_path / "out"), with_ids=True).orderBy("start").collect()
    assert sorted((r.doc_id, r.ids) for r in got if r.doc_id) == sorted(
        (i, plain_ids(t) + [2]) for i, t in rows if i)
    at = 0
    for r in got:
        assert (r.start, r.n_tokens) == (at, len(r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        at += r.n_tokens
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer_path())
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_bound_is_below_the_best_packing_and_bins_are_valid():
    rng = np.random.default_rng(7)
    for capacity, n in ((10, 7), (12, 9), (100, 400)):
        for _ in range(20):
            sizes = rng.integers(1, capacity + 1, n)
            bins, offsets, used = best_fit_decreasing(sizes, capacity)
            fill = np.zeros(used, int)
            for i in np.lexsort((offsets, bins)):
                assert offsets[i] == fill[bins[i]]
                fill[bins[i]] += sizes[i]
            assert fill.max() <= capacity
            assert bins_needed(np.bincount(sizes, minlength=capacity + 1)) <= used + 1e-9
    # six items of two fifths: their sum needs 3 bins, and so does the packing, two in each
    assert bins_needed(np.bincount([6] * 5, minlength=11)) == 5  # more than half: one in each


def test_packed_pieces_cover_every_document(spark):
    rows = list(ODD_ROWS) + [(i, prose(i, 7 * i)) for i in range(1, 80)]
    docs = spark.createDataFrame(rows, SCHEMA)
    packed = pack_pieces(token_pieces(docs, tokenizer_path(), 64, end_id=2), 64,
                         pieces_per_partition=100).toPandas()
    by_sequence = packed.sort_values(["sequence_id", "offset"])
    before = by_sequence.groupby("sequence_id")["length"].cumsum() - by_sequence["length"]
    assert (before == by_sequence["offset"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 64
    for i in range(1, 80):
        ids = plain_ids(prose(i, 7 * i)) + [2]
        own = packed[packed.doc_id == i].sort_values("piece")
        assert own["piece"].tolist() == list(range(-(-len(ids) // 64)))
        for r in own.itertuples():
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
        assert own["length"].sum() == len(ids)
    assert len(packed[packed.doc_id == 7005]) == 2 and packed.doc_id.isna().sum() == 1
    assert packed.sequence_id.nunique() <= bins_needed(
        np.bincount(packed["length"], minlength=65)) + 3
    assert pack_pieces(token_pieces(docs.limit(0), tokenizer_path(), 64, 2), 64).count() == 0
