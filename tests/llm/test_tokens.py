"""Tokenizers, counts, token files and packing against the libraries themselves."""

import hashlib
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from rewardflow.llm import packing, sentence_pieces, token_counts, token_files
from rewardflow.llm.pieces import PieceTable
from rewardflow.llm.prefixes import ByteLevelTable
from rewardflow.llm.storage import Scratch
from rewardflow.llm.tokenizer import TextEncoder
from tests.llm.texts import ODD, random_texts

TEXTS = ODD + random_texts(300)
PLAIN = [t or "" for t in TEXTS]


def library_ids(path, texts):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(vocabularies, name):
    path = f"{vocabularies}/{name}"
    texts = PLAIN + random_texts(3000, 1)
    for _ in range(2):  # a second time from the table of pieces
        ids, lengths = TextEncoder(path).encode(texts)
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == library_ids(path, texts)


def test_a_small_table_of_pieces_gives_the_same_ids(vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    encoder = TextEncoder(path)
    encoder._table._limit = 50
    for seed in range(5):
        texts = random_texts(200, seed)
        ids, lengths = encoder.encode(texts)
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == library_ids(path, texts)


def test_common_pieces_stay_known_after_a_task(vocabularies, monkeypatch):
    path, texts = f"{vocabularies}/byte_bpe_50k.json", ["some common words, and common signs."] * 2
    encoder = TextEncoder(path)
    encoder.encode(texts)
    encoder.forget()
    monkeypatch.setattr(encoder, "_library", None)  # nothing is left for the library to do
    ids, lengths = encoder.encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == library_ids(path, texts)


def test_a_table_of_pieces_keeps_the_most_frequent():
    table = PieceTable(lambda new: (np.array([len(p) for p in new], np.int32), np.ones(len(new), np.int64)), limit=4)
    table.ids([["a", "bb", "ccc", "bb", "dddd", "dddd", "dddd"]])
    table.forget()
    assert list(table._index) == ["bb", "dddd"]
    assert table.ids([["dddd", "a", "bb"]])[0].tolist() == [4, 1, 2]


@pytest.mark.parametrize(("merges", "added"), [([("a", "b")], []), ([("b", "Ġ")], []), ([("a", "b")], ["ab"])])
def test_words_with_tokens_across_their_edges(tmp_path, merges, added):
    letters = sorted(ByteLevel.alphabet())
    vocabulary = {token: k for k, token in enumerate(letters + ["".join(m) for m in merges])}
    library = Tokenizer(BPE(vocabulary, merges))
    library.pre_tokenizer = ByteLevel(add_prefix_space=False)
    library.add_special_tokens(added)
    library.save(f"{tmp_path}/small.json")
    texts = ["ab cab abc b", "b ab, aab. cé ab"]
    ids, lengths = TextEncoder(f"{tmp_path}/small.json").encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == library_ids(f"{tmp_path}/small.json", texts)


def test_every_prefix_is_counted_exactly(vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    table = ByteLevelTable(path)
    for text in [t for t in PLAIN if len(t) < 100][:60]:
        prefixes = [text[:n] for n in range(len(text) + 1)]
        assert table.prefix_counts(text) == [len(ids) for ids in library_ids(path, prefixes)]


def test_token_counts(documents, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    got = {r["doc_id"]: r for r in token_counts.token_counts(documents(TEXTS), path, 10).collect()}
    for k, (text, ids) in enumerate(zip(PLAIN, library_ids(path, PLAIN))):
        assert (got[k]["n_bytes"], got[k]["n_tokens"], got[k]["over_limit"]) == (len(text.encode()), len(ids), len(ids) > 10)


def test_longest_prefix_within_a_budget(spark, documents, vocabularies):
    docs = documents(["one two three four", None])
    counts = token_counts.prefix_counts(docs["text"], f"{vocabularies}/byte_bpe_50k.json")
    got = dict(docs.select("doc_id", token_counts.longest_prefix(counts, 2)).collect())
    assert got == {0: len("one two"), 1: 0}


@pytest.mark.parametrize("limit", [0, 7, 60])
def test_longest_texts_within_a_limit(documents, vocabularies, limit):
    path, texts = f"{vocabularies}/byte_bpe_50k.json", [*TEXTS, " ".join(["some plain words, and more."] * 9)]
    rows = token_counts.token_counts(documents(texts), path, limit).collect()
    table = token_counts.counter(path).table
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["fitting_chars"] == max(at for at, n in enumerate(table.prefix_counts(text)) if n <= limit)


def test_sentence_pieces_equal_the_library(documents, vocabularies):
    path = f"{vocabularies}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = sentence_pieces.encode_documents(documents(TEXTS), path)
    ids = dict(encoded.collect())
    assert [ids[k] for k in range(len(TEXTS))] == library.encode(PLAIN)
    decoded = dict(sentence_pieces.decode_documents(encoded, path).collect())
    assert [decoded[k] for k in range(len(TEXTS))] == [library.decode(x) for x in library.encode(PLAIN)]
    digests = {r["doc_id"]: r for r in sentence_pieces.round_trip_digests(documents(TEXTS), path).collect()}
    for k, own in enumerate(library.encode(PLAIN)):
        assert digests[k]["ids_sha256"] == hashlib.sha256(",".join(map(str, own)).encode()).hexdigest()
        assert digests[k]["decoded_sha256"] == hashlib.sha256(library.decode(own).encode()).hexdigest()


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << min(bits, 31), 1000)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    assert (token_files.unpack(packed, bits, 0, 1000) == ids).all()
    assert (token_files.unpack(packed, bits, 333, 100) == ids[333:433]).all()
    with pytest.raises(ValueError):
        token_files.pack(np.array([1 << bits]), bits)


def test_token_file_round_trip(spark, documents, vocabularies, workdir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 100)
    path = f"{vocabularies}/byte_bpe_50k.json"
    token_files.write_tokens(documents(TEXTS), f"{workdir}/t", path, 2)
    got = sorted(token_files.read_documents(spark, f"{workdir}/t").collect())
    want = [[*ids, 2] for ids in library_ids(path, PLAIN)]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == want
    assert [r["start"] for r in got] == [sum(map(len, want[:k])) for k in range(len(want))]
    flat = [i for ids in want for i in ids]
    some = sorted(token_files.read_tokens(spark, f"{workdir}/t", 500, 300).collect())
    assert [r["id"] for r in some] == flat[500:800]


def test_empty_tables(spark, documents, vocabularies, workdir):
    none = documents(["x"]).filter("doc_id < 0")
    token_files.write_tokens(none, f"{workdir}/t", f"{vocabularies}/byte_bpe_50k.json", 2)
    assert token_files.read_documents(spark, f"{workdir}/t").count() == 0
    assert packing.pack_documents(none, Scratch(spark, "t"), f"{vocabularies}/word_bpe_49k.json", 2).count() == 0


def test_packing_places_every_token_once(spark, documents, vocabularies):
    path = f"{vocabularies}/word_bpe_49k.json"
    pieces = packing.pack_documents(documents(TEXTS), Scratch(spark, "t"), path, 2, length=256).collect()
    want = [[*ids, 2] for ids in library_ids(path, PLAIN)]
    documents_, sequences = {}, {}
    for p in pieces:
        own = want[p["doc_id"]][p["start"] : p["start"] + p["length"]]
        assert len(own) == p["length"] and p["doc_tokens"] == len(want[p["doc_id"]])
        assert p["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
        documents_.setdefault(p["doc_id"], []).append((p["start"], p["length"]))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for spans, size in [(documents_[k], len(ids)) for k, ids in enumerate(want)] + [(s, None) for s in sequences.values()]:
        ends = [0] + [a + n for a, n in sorted(spans)]
        assert ends[:-1] == [a for a, _ in sorted(spans)] and (ends[-1] == size if size else ends[-1] <= 256)


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(3)
    histogram = {k: int(n) for k, n in enumerate(rng.zipf(1.4, packing.BINS + 1).clip(0, 10**6)) if k}
    left = dict(histogram)
    for sizes, count in packing.plan(histogram):
        assert sum(sizes) <= packing.BINS
        for size in sizes:
            left[size] -= count
    assert not any(left.values())
    even = dict.fromkeys(range(1, packing.BINS + 1), 1000)
    used = sum(count for _, count in packing.plan(even))
    assert used <= 1.01 * sum(k * n for k, n in even.items()) / packing.BINS
