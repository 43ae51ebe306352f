"""Encoding equals the sentencepiece library's, and decoding gives the text back."""

import os
import random

import pytest
import sentencepiece

from bokslut.llm.sentencepiece_codec import Codec, encode_and_decode, read_vocabulary

ODD = ["", " ", "   ", "a", " a  b ", "\n\n a\n", "\t\t x", "▁a▁▁b", "日本語 漢字", "😀😀 é é", "<s>x</s> <0x41> <unk>",
       "a" * 3000, "\r\n　​", "x" + " " * 40 + "y", "the " * 500]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_ids_and_text_as_the_library(model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    codec = Codec(read_vocabulary(model_file), kept=500)  # small, so that what is remembered gets dropped too
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("abcdethrnoi    \nABéß.,0", k=rng.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        ids = [*library.encode(text), library.eos_id()]
        assert codec.encode(text) == " ".join(map(str, ids)), repr(text)
        assert codec.decode(codec.encode(text)) == library.decode(ids), repr(text)


def test_rows_of_a_table(spark, model_file):
    rows = [(1, "to be", "x", 7), (1, "to be", "x", 7), (None, None, None, None), (2, "", "y", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_tokens int")
    got = sorted(map(tuple, encode_and_decode(docs, model_file).collect()), key=str)
    assert [(r[0], r[1], r[3]) for r in got] == [(1, 3, "to be"), (1, 3, "to be"), (2, 1, ""), (None, 1, "")]
    assert encode_and_decode(docs.limit(0), model_file).count() == 0
