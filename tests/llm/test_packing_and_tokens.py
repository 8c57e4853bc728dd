"""Token ids, packed sequences and token files: exact round trips on small, odd rows."""

import os
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadwatch.llm import huffman, packing, token_files, tokens
from roadwatch.llm.tokens import WordEncoder, default_tokenizer

TEXTS = [None, "", " ", "One two  three.\n\nFour", "  lead", "trail ", "it's  'tis", "é ü\xa0x  y", "日本 語。 x", "a\x1c b",
         "<|endoftext|> a <|endoftext|>b", "word " * 6000, "One two  three.\n\nFour"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, TEXTS[3], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, sequence_id string").repartition(3)


def ids_of(tokenizer, text, end):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_words_encode_like_whole_texts(tokenizer):
    ids, ends = WordEncoder(default_tokenizer()).encode(pa.array(TEXTS))
    for i, text in enumerate(TEXTS):
        assert ids[ends[i]:ends[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_plain_words_skip_the_search_for_word_ends(tokenizer):
    encoder, whole = WordEncoder(default_tokenizer()), []
    encode_batch_fast = encoder.tokenizer.encode_batch_fast
    encoder.tokenizer = SimpleNamespace(encode_batch_fast=lambda texts, **options: whole.extend(texts) or encode_batch_fast(texts, **options))
    texts = ["So the café, the Straße!!\nand Москва... end", "So x\n\ny it's 3rd a<|endoftext|> É&&&\nÈ; end"]
    ids, ends = encoder.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[ends[i]:ends[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert {w for text in whole for w in text.split(" ")} == {"", "So", "x\n\ny", "it's", "3rd", "a<|endoftext|>"}


def test_frequent_words_stay_known(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "WORDS_KEPT", 20)
    encoder = WordEncoder(default_tokenizer())
    for run in range(12):
        texts = [f"Start the same, words it's {' '.join(f'rare{run}x{k}' for k in range(9))}", f"{run} again the end"]
        ids, ends = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[ends[i]:ends[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert run < 2 or {"the", "same,", "it's"} <= encoder.known[" "].keys()
    assert encoder.n_words < 50 and "rare0x0" not in encoder.known[" "]


def test_packed_pieces_cover_all_documents_without_gaps(docs, tokenizer):
    rows = packing.pack(docs, capacity=100).toPandas()
    assert len(set(zip(rows["sequence_id"], rows["offset"]))) == len(rows)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence["length"].cumsum() - sequence["length"]).tolist() == sequence["offset"].tolist()
        assert sequence["length"].sum() <= 100
    for i, text in enumerate(TEXTS):
        own, ids = rows[rows["doc_id"] == i].sort_values(["piece", "sequence_id"]), ids_of(tokenizer, text, 0)
        assert len(own) == -(-len(ids) // 100) * (2 if i == 3 else 1)
        for p in own.itertuples():
            assert zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32
    assert packing.pack(docs.limit(0)).count() == 0


def test_the_fullest_sequence_that_fits_is_taken():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 4, 9, 5)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0)]
    bins.place(8)  # closes sequence 2, the fullest
    assert bins.place(1) == (4, 8)


@pytest.mark.parametrize("n", [1, 2, 3, 500, 40_000])
def test_codes_are_short_and_decode(n):
    rng = np.random.default_rng(n)
    counts = rng.zipf(1.4, n).clip(0, 1 << 40)
    bits = huffman.code_lengths(counts)
    assert bits.max() <= huffman.MAX_BITS and (2.0 ** -bits).sum() <= 1
    code, runs = huffman.Code(bits), [rng.integers(0, n, k) for k in (700, 1, 0, 1024)]
    ids, ends = np.concatenate(runs), np.append(0, np.cumsum([len(r) for r in runs]))
    stream, begins, marks, mark_ends = code.encode(ids, ends)
    for i, run in enumerate(runs):
        at = marks[mark_ends[i]:mark_ends[i + 1]]
        sizes = np.diff([*range(0, len(run), huffman.SPACING), len(run)]) if len(run) else np.zeros(0, int)
        assert code.decode(stream[begins[i]:begins[i + 1]], at, sizes).tolist() == run.tolist()


def test_code_lengths_are_optimal_where_the_limit_allows():
    assert huffman.code_lengths(np.array([1, 1, 2, 4, 0])).tolist() == [3, 3, 2, 1, 0]
    assert huffman.code_lengths(np.array([1, 1, 2, 4]), max_bits=2).tolist() == [2, 2, 2, 2]


def test_token_files_return_every_document_in_order(spark, docs, tokenizer, scratch_dir):
    token_files.write_tokens(docs, os.path.join(scratch_dir, "tokens"))
    rows = token_files.read_tokens(spark, os.path.join(scratch_dir, "tokens")).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 0, 1, 2, 3, *range(3, len(TEXTS))]
    before = 0
    for r in rows:
        text = "no id" if r["doc_id"] is None else TEXTS[r["doc_id"]]
        assert r["start"] == before and bytes(r["ids"]) == ids_of(tokenizer, text, 2).tobytes()
        before += len(r["ids"]) // 4


def test_an_empty_table_gives_an_empty_token_folder(spark, docs, scratch_dir):
    token_files.write_tokens(docs.where(F.lit(False)), os.path.join(scratch_dir, "none"))
    assert token_files.read_tokens(spark, os.path.join(scratch_dir, "none")).count() == 0
