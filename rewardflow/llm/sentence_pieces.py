"""Encoding and decoding with a SentencePiece byte-pair model.

Encoding fills a table with each prefix's last token and reads the ids off it backwards
(see ``prefixes``). The model's pieces never reach across the start of a word, so texts
are cut there and each distinct word of a task is encoded once.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardflow.llm.pieces import PieceTable, portions
from rewardflow.llm.prefixes import NEVER, MergeTable

#: The sign that SentencePiece writes for a blank.
SPACE = "▁"
_BAD_BYTE = re.compile("[\udc80-\udcff]")
_WORD_START = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")


class PieceModel:
    """A SentencePiece model file of the byte-pair kind with byte fallback, without
    normalization of the text beyond the blank that is put before it."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {k: model.id_to_piece(k) for k in range(model.get_piece_size())}
        plain = {k: p for k, p in pieces.items() if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))}
        if any(_WORD_START.search(p) for p in plain.values()):
            raise ValueError("the model has pieces that reach across the start of a word")
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(not model.is_byte(k) for k in self._bytes):
            raise ValueError("the model has no byte fallback")
        values = {k: bytes([b]) for b, k in enumerate(self._bytes)}
        self._values = [
            values.get(k) or (p.replace(SPACE, " ").encode() if k in plain else b"" if model.is_control(k) else model.decode([k]).encode())
            for k, p in pieces.items()
        ]
        self._spaced = {k for k, p in plain.items() if p.startswith(SPACE)}
        # A better score merges earlier; equal scores have equal ranks.
        scores = sorted({model.get_score(k) for k in plain}, reverse=True)
        order = {score: rank for rank, score in enumerate(scores)}
        self._ranks = {p: order[model.get_score(k)] for k, p in plain.items()}
        ids = {p: k for k, p in plain.items()}
        halves = {k: (ids[a], ids[b]) for k, p in plain.items() if len(p) > 1 for a, b in [self._last_merge(p)]}
        self._merges = MergeTable(plain, halves, lambda a, b: self._ranks.get(plain[a] + plain[b], NEVER))
        self._table = PieceTable(self._encode_new)

    def _last_merge(self, piece: str) -> tuple[str, str]:
        """The two parts that become ``piece`` when its letters are merged in order."""
        parts = list(piece)
        while len(parts) > 2:
            _, k = min((self._ranks.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts[0], parts[1]

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for word in words:
            before = len(ids)
            for token, end in self._merges.tokens(word):
                if token < 0:
                    ids += [self._bytes[b] for b in word[end - 1].encode()]
                else:
                    ids.append(token)
            lengths.append(len(ids) - before)
        return np.array(ids, np.int32), np.array(lengths, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        ids, lengths = self._table.ids([_WORD_START.split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts])
        return ids, lengths

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the blank that encoding put before it.
        Bytes that are no valid UTF-8 become U+FFFD each."""
        found = b"".join(map(self._values.__getitem__, ids))
        try:
            text = found.decode()
        except UnicodeDecodeError:
            text = _BAD_BYTE.sub("\ufffd", found.decode("utf-8", "surrogateescape"))
        first = next((i for i in ids if self._values[i]), None)
        return text[1:] if first in self._spaced else text


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model of a file, kept in the Python worker between tasks."""
    return PieceModel(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each text without begin and end ids.

    ``model`` is a model file that every worker can open. A null text counts as empty and
    has no ids; repeated rows are encoded each.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, lengths = piece_model(model).encode(texts.to_pylist())
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), ids)

    return docs.select("doc_id", encode(F.coalesce("text", F.lit(""))).alias("ids"))


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` of documents given by ``ids``; null ids give a null text."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        own = piece_model(model)
        return pa.array([None if i is None else own.decode(i) for i in ids.to_pylist()], pa.string())

    return encoded.select("doc_id", decode("ids").alias("text"))


def round_trip_digests(docs: DataFrame, model: str) -> DataFrame:
    """Digests of each text's encoding and of the text decoded from it again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas)
    and ``decoded_sha256`` (of the decoded text in UTF-8), to compare two installations or
    versions without storing the ids. Null texts count as empty.
    """

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digest(texts: pa.Array) -> pa.Array:
        own, rows = piece_model(model), []
        for portion in portions(texts.to_pylist()):
            ids, lengths = own.encode(portion)
            for part in np.split(ids, np.cumsum(lengths)[:-1]):
                part = part.tolist()
                rows.append(
                    {
                        "n_tokens": len(part),
                        "ids_sha256": hashlib.sha256(",".join(map(str, part)).encode()).hexdigest(),
                        "decoded_sha256": hashlib.sha256(own.decode(part).encode()).hexdigest(),
                    }
                )
        return pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))

    return docs.select("doc_id", digest(F.coalesce("text", F.lit(""))).alias("digest")).select("doc_id", "digest.*")
