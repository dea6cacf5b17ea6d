"""SentencePiece encoding and decoding, with giant documents split between tasks.

Texts are encoded by the sentencepiece library, so the ids are those that the
model's own merges give.  A giant text is cut into chunks first, only between
characters that stand side by side in no piece of the vocabulary.  As every
merge makes a piece, none can reach over such a place, and the chunks' pieces
in a row are those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.llm.words import documents, saved, text_slices
from jobfeed.session import run_dir

AS_IS = b"\x1a\x06\x12\x00\x18\x00\x20\x00"  # appended to a model file: texts are normal already, add no first space


class Vocabulary:
    """A piece model that also encodes parts of normalized texts."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.inner = sentencepiece.SentencePieceProcessor(model_proto=model + AS_IS)
        self.pieces = {lib.id_to_piece(i) for i in range(len(lib))
                       if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))}
        self.neighbours = {piece[i:i + 2] for piece in self.pieces for i in range(len(piece) - 1)}

    def chunks(self, text: str, size: int) -> Iterator[str]:
        """A normalized text in parts of ``size`` characters, or more up to a place that no merge reaches over."""
        begin = 0
        while begin < len(text):
            end = begin + size
            # Unknown characters in a row can be one piece, so a chunk starts with a known one.
            while end < len(text) and (text[end - 1:end + 1] in self.neighbours or text[end] not in self.pieces):
                end += 1
            yield text[begin:end]
            begin = end


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    library = vocabulary(model).library
    for batch in batches:
        texts = batch.column("text").fill_null("")
        for row, _, offsets in text_slices(texts):
            some = texts.slice(row, len(offsets) - 1).to_pylist()
            ids = library.encode(some, num_threads=1)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(row, len(some)), "pieces": pa.array(ids, pa.list_(pa.int32())),
                "restored": [a == b for a, b in zip(library.decode(ids), some)]})


def _chunks(batches: Iterator[pa.RecordBatch], model: bytes, chunk: int) -> Iterator[pa.RecordBatch]:
    own = vocabulary(model)
    for batch in batches:
        for copy, text in zip(batch.column("copy"), batch.column("text")):
            for part, some in enumerate(own.chunks(own.library.normalize(text.as_py()), chunk)):
                yield pa.record_batch({"copy": [copy.as_py()], "part": pa.array([part], pa.int32()), "text": [some]})


def _chunk_pieces(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    inner = vocabulary(model).inner
    for batch in batches:
        for copy, part, text in zip(*(batch.column(c) for c in ("copy", "part", "text"))):
            yield pa.record_batch({"copy": [copy.as_py()], "part": pa.array([part.as_py()], pa.int32()),
                                   "pieces": pa.array([inner.encode(text.as_py())], pa.list_(pa.int32()))})


def _restored(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    library = vocabulary(model).library
    for batch in batches:
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "pieces": batch.column("pieces"),
            "restored": [library.decode(p.as_py()) == t.as_py()
                         for p, t in zip(batch.column("pieces"), batch.column("text"))]})


def encode(docs: DataFrame, model_file: str, *, chunk: int = 1 << 16) -> DataFrame:
    """Encode the documents (doc_id, text) with a piece model.

    Returns doc_id, pieces (ids) and restored (whether decoding them gives the
    text back), a row for each input row.  Texts of more than ``chunk``
    characters are encoded in chunks of about that size by several tasks, with
    the same ids as in one.  Null and empty texts have no pieces.  Characters outside the vocabulary become
    bytes.  Other columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    folder = run_dir(docs.sparkSession, "piece-encoding")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    giant = F.coalesce(F.length("text") > chunk, F.lit(False))
    schema = "doc_id long, pieces array<int>, restored boolean"
    ordinary = docs.where(~giant).mapInArrow(partial(_encode, model=model), schema)
    giants = saved(docs.where(giant).withColumn("copy", F.monotonically_increasing_id()), f"{folder}/giants")
    if giants.isEmpty():
        return ordinary
    pieces = (giants.select("copy", "text")
              .mapInArrow(partial(_chunks, model=model, chunk=chunk), "copy long, part int, text string")
              .repartition("copy", "part")
              .mapInArrow(partial(_chunk_pieces, model=model), "copy long, part int, pieces array<int>")
              .groupBy("copy").agg(F.flatten(F.transform(
                  F.sort_array(F.collect_list(F.struct("part", "pieces"))), lambda p: p["pieces"])).alias("pieces")))
    return ordinary.union(giants.join(pieces, "copy").select("doc_id", "pieces", "text")
                          .mapInArrow(partial(_restored, model=model), schema))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) for every row (doc_id, pieces); null pieces give an empty text."""
    with open(model_file, "rb") as file:
        model = file.read()

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = [p or [] for p in batch.column("pieces").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "text": pa.array(vocabulary(model).library.decode(pieces), pa.string())})
    return encoded.select(F.col("doc_id").cast("long"), "pieces").mapInArrow(texts, "doc_id long, text string")


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as piece ids."""
    return encode(documents(spark, data_dir), default_model())


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as piece ids, ready for training."""
    return encode(docs, default_model())
