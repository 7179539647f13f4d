"""Byte-level BPE encoding and decoding through a sentencepiece model built from the ranks.

A byte-level vocabulary lists byte strings by merge rank. Mapped byte by byte to
printable characters, each becomes a piece of a sentencepiece BPE model whose score
is the negative rank, so that the best-scored merge is the lowest-ranked one. The
model is serialised directly from the vocabulary, with identity normalisation and no
training. Texts are cut by the vocabulary's split pattern, each pre-token is encoded
on its own, and decoding maps the pieces back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import prepare_workers, read_table

#: The pre-token pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED_TOKENS = 50_000
REMEMBERED_LENGTH = 64
#: Bytes stand as the 256 printable characters from here on, none of which sentencepiece treats specially.
FIRST_CHAR = 0x4E00
CHAR_BYTES = {FIRST_CHAR + b: b for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, in the order of their ranks, which run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranked[i] for i in range(len(ranked))]


def as_pieces(tokens: list[bytes]) -> list[str]:
    """``tokens`` with every byte as its printable character, mapped together and cut apart again."""
    mapped = (np.frombuffer(b"".join(tokens), np.uint8) + np.uint16(FIRST_CHAR)).astype("<u2").tobytes().decode("utf-16-le")
    ends = list(accumulate(map(len, tokens)))
    return [mapped[start:end] for start, end in zip([0, *ends], ends)]


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model with one piece per token, id and negative score equal to the rank."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    for rank, piece in enumerate(as_pieces(tokens)):
        model.pieces.add(piece=piece, score=-float(rank), type=proto.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encodes texts to little-endian 32-bit ids, and ids back to bytes."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size() - 1))
        self.tokens = [piece.translate(CHAR_BYTES).encode("latin-1") for piece in pieces]
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = self.split(text)
        known = self.known
        try:
            return b"".join([known[word] for word in words])
        except KeyError:
            missing = {word for word in words if word not in known}
        found = {word: self.older[word] for word in missing if word in self.older}
        new = [word for word in missing if word not in found]
        coded = self.processor.encode(as_pieces([word.encode("utf-8") for word in new]), num_threads=1)
        found.update((word, struct.pack(f"<{len(ids)}I", *ids)) for word, ids in zip(new, coded))
        out = b"".join([known[word] if word in known else found[word] for word in words])
        if len(known) > REMEMBERED_TOKENS:  # words met again since the last change move on, the others are forgotten
            self.older, self.known = known, {}
        self.known.update((word, ids) for word, ids in found.items() if len(word) <= REMEMBERED_LENGTH)
        return out

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


_codecs: dict[str, Codec] = {}


def _codec(model: bytes) -> Codec:
    """The codec of ``model``, built once per worker process."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _codecs:
        _codecs[key] = Codec(model)
    return _codecs[key]


def _with_coded(docs: DataFrame, source: str, target: str, ranks_path: str, step) -> DataFrame:
    """``docs`` with the binary column ``target``, computed from ``source`` by ``step(codec, value)``."""
    spark = docs.sparkSession
    prepare_workers(spark)
    model = spark.sparkContext.broadcast(serialise_model(read_ranks(ranks_path)))  # as large as the vocabulary

    @F.arrow_udf("binary")
    def coded(values: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        return pa.array((step(codec, value.as_py()) for value in values), pa.binary())

    # Marked as not deterministic so that what is computed from the column does not compute it once more.
    return docs.withColumn(target, coded.asNondeterministic()(source))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``ids``: its text column as little-endian unsigned 32-bit token ids, one after another.

    Whole texts are encoded, without special tokens. A NULL text counts as empty,
    and an empty text has no ids. An existing column ``ids`` is replaced.
    """
    return _with_coded(docs, "text", "ids", ranks_path, lambda codec, text: codec.encode(text or ""))


def decode(rows: DataFrame, ranks_path: str) -> DataFrame:
    """``rows`` with ``decoded``: the bytes that the column ``ids`` stands for; NULL ids give no bytes."""
    return _with_coded(rows, "ids", "decoded", ranks_path, lambda codec, ids: codec.decode(ids or b""))


def ranks_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the whole ``documents`` table, encoded and decoded again."""
    path = ranks_file()
    coded = decode(encode(read_table(spark, folder, "documents").select("doc_id", "text"), path).drop("text"), path)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
