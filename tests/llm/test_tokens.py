"""Encoding, token files and packing: equal to the tokenizer itself, and exact round trips."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import packing, token_files
from quarry.llm.tokenizing import BYTE_PIECES, WORD_PIECES, PieceEncoder, vocabulary
from tests.llm.corpus import SCHEMA, rows

KINDS = {"word_bpe_49k.json": WORD_PIECES, "byte_bpe_50k.json": BYTE_PIECES}
ENCODERS = {name: PieceEncoder(vocabulary(name), pieces) for name, pieces in KINDS.items()}
PLAIN = {name: Tokenizer.from_file(vocabulary(name)) for name in KINDS}


def ids_of(name: str, text: str | None) -> list[int]:
    return PLAIN[name].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", KINDS)
@settings(max_examples=400, deadline=None)
@given(text=st.text(st.sampled_from("aZé ñ́  \n\t\r'sdt.,#*-_19५İßΣ中\x1c\x00<|>") | st.characters(codec="utf-8"), max_size=40))
def test_pieces_never_change_the_ids(name, text):
    (found,) = ENCODERS[name].encode([text])
    assert np.frombuffer(found, "<u4").tolist() == ids_of(name, text)


@pytest.mark.parametrize("name", KINDS)
def test_letters_before_punctuation_and_special_tokens(name):
    letters = [chr(c) for c in range(0x250) if chr(c).isalpha()]
    texts = [f"TAR{letter}{mark}" for letter in letters for mark in (":", ".", "'s", "-", " b")]
    texts += ["TARİHİ: 1", "a <|endoftext|> b", "a<|endoftext|>b.<|endoftext|>", "<|startoftext|>É", "<|endoftext"]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in ENCODERS[name].encode(texts)]
    assert found == [ids_of(name, text) for text in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("aZé ñ́  \n\t\r's.,#5İΣ中\x1c\x85\x00<|>") | st.characters(codec="utf-8"), max_size=40), max_size=6))
def test_words_of_many_texts_never_change_the_ids(texts):
    name = "word_bpe_49k.json"
    texts = [*texts, "a <|endoftext|> b<|endoftext|>c"]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in ENCODERS[name].encode_words(texts, at_once=4)]
    assert found == [ids_of(name, text) for text in texts]


def test_each_different_word_is_cut_once():
    class Counted:
        pattern, cut = WORD_PIECES.pattern, 0

        def findall(self, text):
            found = WORD_PIECES.findall(text)
            self.cut += len(found)
            return found

    name, pieces = "word_bpe_49k.json", Counted()
    encoder = PieceEncoder(vocabulary(name), pieces)
    texts = ["One, two, one, two. " * 50, None, "Two, one!"] * 20
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_words(texts)] == [ids_of(name, t) for t in texts]
    assert pieces.cut <= 2 * len({word for text in texts for word in (text or "").split()})


@given(st.lists(st.integers(0, 900), max_size=1500))
@settings(max_examples=40, deadline=None)
def test_wavelet_matrix(ids):
    w = token_files.WaveletMatrix.build(np.array(ids, np.uint32))
    assert w.ids().tolist() == ids
    for at in range(0, len(ids), 97):
        value = ids[at]
        assert w.access(at) == value
        assert w.rank(value, at) == ids[:at].count(value)
        assert w.select(value, ids[:at].count(value)) == at
    assert w.select(901, 0) == -1


def test_wavelet_matrix_of_several_stretches():
    ids = np.random.default_rng(3).integers(0, 49_000, 3 * token_files.STRETCH + 77).astype(np.uint32)
    w = token_files.WaveletMatrix.build(ids)
    assert (w.ids() == ids).all()
    for at in (0, token_files.STRETCH, len(ids) - 1):
        assert w.access(at) == ids[at]
        assert w.select(int(ids[at]), int((ids[:at] == ids[at]).sum())) == at


def test_token_files(spark, tmp_path):
    docs = rows(6)
    table = spark.createDataFrame(docs, SCHEMA).repartition(4)
    token_files.write_token_files(table, vocabulary("word_bpe_49k.json"), str(tmp_path / "t"), shard_tokens=3000)
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r["start"])
    assert [r["start"] for r in found] == [sum(r["n_tokens"] for r in found[:i]) for i in range(len(found))]
    keys = [-1 if r["doc_id"] is None else int(r["doc_id"]) for r in found]
    assert keys == sorted(keys) and len(keys) == len(docs)
    got = sorted((str(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in found)
    assert got == sorted((str(d[0]), [*ids_of("word_bpe_49k.json", d[1]), 1]) for d in docs)
    empty = str(tmp_path / "e")
    token_files.write_token_files(table.limit(0), vocabulary("word_bpe_49k.json"), empty)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_packing(spark):
    docs = [(i, *d[1:]) for i, d in enumerate(rows(7, 120))]
    table = spark.createDataFrame(docs, SCHEMA).coalesce(2)
    pieces = packing.pack_documents(table, vocabulary("byte_bpe_50k.json"), capacity=256).collect()
    texts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0 and p["start"] == len(texts.get(p["doc_id"], []))
        texts.setdefault(p["doc_id"], []).extend(ids)
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert texts == {d[0]: [*ids_of("byte_bpe_50k.json", d[1]), 1] for d in docs}
    padding = 0
    for parts in sequences.values():
        size = 0
        for offset, length in sorted(parts):
            assert offset == size
            size += length
        assert size <= 256
        padding += 0 if size & (size - 1) == 0 else 256 - size
    assert padding < 0.01 * sum(map(len, texts.values()))
    assert packing.pack_documents(table.limit(0), vocabulary("byte_bpe_50k.json")).count() == 0


def test_packed_stage_returns_the_token_ids(spark):
    docs = [(1, "One short text.", "a", 0, "", ""), (2, "Another, somewhat longer text.", "a", 0, "", "")]
    pieces = corpus_pipeline.packed(spark, spark.createDataFrame(docs, SCHEMA).coalesce(1), "").collect()
    texts = {d[0]: [] for d in docs}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        texts[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert texts == {d[0]: [*ids_of("byte_bpe_50k.json", d[1]), 1] for d in docs}
