"""Piece encoding: whole and chunked texts get the plain library's ids, and every text comes back."""

import random

import sentencepiece
from pyspark.sql import functions as F

from jobfeed.llm.piece_encoding import decode, default_model, encode, vocabulary


def made_up_texts():
    """Invented texts: words, spaces in rows, rare characters, long runs without a space."""
    pick = random.Random(4)
    word = lambda: "".join(pick.choices(["re", "tion", "an", "the", "ß", "é", "qu", "x", "☃", "0", ".", "\n"],
                                        k=pick.randint(1, 9)))
    texts = ["", None, " ", "a", "   two  spaces ", "x" * 700, "the" * 300, " " * 300, "日本語" * 100]
    return texts + ["".join(word() + " " * pick.choice([1, 1, 1, 0, 3]) for _ in range(pick.randint(1, 120)))
                    for _ in range(40)]


def test_ids_are_those_of_the_plain_library(spark):
    plain = sentencepiece.SentencePieceProcessor(model_file=default_model())
    texts = made_up_texts() + ["The other readers", "The weather there is rather unsettled. " * 20]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(3, "a", 1)],
                                 "doc_id long, text string, pieces int")
    for chunk in (1, 37, 200, 1 << 16):
        rows = encode(docs, default_model(), chunk=chunk).collect()
        assert len(rows) == len(texts) + 1
        assert all(r.restored for r in rows)
        for r in rows:
            assert r.pieces == plain.encode(texts[r.doc_id] or ""), texts[r.doc_id]


def test_long_texts_are_cut_into_many_chunks():
    with open(default_model(), "rb") as file:
        own = vocabulary(file.read())
    text = own.library.normalize("The weather there is rather unsettled. " * 200)
    chunks = list(own.chunks(text, 100))
    assert "".join(chunks) == text and max(map(len, chunks)) < 120


def test_decoding_and_empty_tables(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    back = {r.doc_id: r.text for r in decode(encode(docs, default_model(), chunk=100), default_model()).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    assert encode(docs.where(F.lit(False)), default_model()).count() == 0
    plain = sentencepiece.SentencePieceProcessor(model_file=default_model())
    assert plain.decode(encode(docs.where("doc_id = 20"), default_model()).first().pieces) == texts[20]
