"""Token counts and encodings against the tokenizers library."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mercurio.llm import bpe, encoding, lexicon, token_counts

# Made-up texts with odd white space, scripts, contractions and special strings.
TEXTS = [None, "", "  a  b   c ", "\n\nfoo\n bar  ", "x<|endoftext|> Y <|startoftext|><|endoftext|>", "aaaa" * 50,
         "ſ ΣΑΣ İstanbul 漢字 　 \x1c a\x1cb 12 34's 'S é Ⅷ ẞ", "it's   we'll !!", " lead", "trail ", "a  b\x0b c",
         "́x ͅ", "word " * 3000, "z" * 2000]


def library(name):
    return Tokenizer.from_str(bpe.read_tokenizer(name).decode())


def test_counts_equal_the_library():
    expected = [len(library("byte_bpe_50k.json").encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    assert token_counts.count_batch(pa.array(TEXTS), bpe.read_tokenizer("byte_bpe_50k.json")).tolist() == expected


@pytest.mark.parametrize("known", [[], ["word", "foo", "we'll", "12", "ab", "a"]])
def test_encoding_and_decoding_equal_the_library(known):
    data, reference = bpe.read_tokenizer("word_bpe_49k.json"), library("word_bpe_49k.json")
    ids = encoding.encode_batch(pa.array(known, pa.string()), data)
    words = lexicon.Lexicon(lexicon.compile_lexicon({w.encode(): np.asarray(i.values) for w, i in zip(known, ids)}))
    got = encoding.encode_batch(pa.array(TEXTS), data, words)
    expected = [reference.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert got.to_pylist() == expected
    assert encoding.decode_batch(got, data).to_pylist() == reference.decode_batch(expected, skip_special_tokens=False)


def test_byte_level_decoding_restores_the_text():
    data = bpe.read_tokenizer("byte_bpe_50k.json")
    texts = ["Olá, mundo!  é 漢字\n", ""]
    ids = pa.array([library("byte_bpe_50k.json").encode(t).ids for t in texts], pa.list_(pa.int32()))
    assert encoding.decode_batch(ids, data).to_pylist() == texts


def test_lexicon_finds_its_words_only():
    words = {w.encode(): np.array([i, i + 1]) for i, w in enumerate(["cars", "car", "bars", "bar", "é"])}
    block = lexicon.Lexicon(lexicon.compile_lexicon(words))
    found = block.find(pa.array(["bar", "bars", "car", "cars", "é", "ca", "carsx", ""], pa.large_string()))
    assert found.tolist() == [0, 1, 2, 3, 4, -1, -1, -1]
    assert len(block.final) < 8  # endings are shared
