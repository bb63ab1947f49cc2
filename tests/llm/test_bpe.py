"""Test BPE tokenization against the Hugging Face tokenizers library."""

import hashlib
import json
import os
import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json
from tokenizers import Tokenizer

from holdfast.llm import jobs
from holdfast.llm.arrays import counts_to_offsets
from holdfast.llm.bpe import BpeTokenizer
from holdfast.llm.merge_tree import MergeRules
from tests.llm.texts import EDGE_CASE_TEXTS, evaluate_column

MERGES = {(1, 1): 3, (0, 1): 4, (3, 3): 5, (4, 2): 6, (0, 0): 7, (2, 3): 8, (7, 6): 9}


def vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def naive_bpe_merge(word):
    ranks = {pair: rank for rank, pair in enumerate(MERGES)}
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(word, word[1:])) if p in ranks
    ]:
        i = min(candidates)[1]
        word = [*word[:i], MERGES[word[i], word[i + 1]], *word[i + 2 :]]
    return word


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=8),
    st.integers(500, 520),
)
def test_merges_leftmost_lowest_rank_pair_first(words, length):
    words = [*words, random.Random(length).choices(range(3), k=length)]
    symbols = np.array([symbol for word in words for symbol in word])
    tokens, offsets = MergeRules(MERGES).apply(
        symbols, counts_to_offsets([len(word) for word in words])
    )
    merged = [part.tolist() for part in np.split(tokens, offsets[1:-1])]
    assert merged == [naive_bpe_merge(word) for word in words]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_texts_match_reference_tokenizer(spark, sample_texts, name):
    characters = [chr(code) for code in range(0x3100)] + [
        "\ua7cb",
        "\U00010d50",
        "\U0001e4ec",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts[:30],
        "It's <|endoftext|><|startoftext|>we'LL <|ENDOFTEXT|> <|endoftext| 12,345.6 ''s",
        *(f"A{character}b {character}\u0301'{character}" for character in characters),
    ]
    tokenizer = BpeTokenizer(vocabulary_path(name))
    reference = Tokenizer.from_file(vocabulary_path(name))
    ids = tokenizer.encode("text")
    round_trip = F.struct(ids.alias("ids"), tokenizer.decode(ids).alias("text"))
    for text, actual in zip(
        texts, evaluate_column(spark, texts, round_trip), strict=True
    ):
        expected = reference.encode(text or "", add_special_tokens=False).ids
        assert actual == {
            "ids": expected,
            "text": reference.decode(expected, skip_special_tokens=False),
        }


def test_decode_skips_invalid_token_ids(spark):
    tokenizer = BpeTokenizer(vocabulary_path("byte_bpe_50k.json"))
    ids = from_json("text", "array<int>")
    json_arrays = [None, "[]", "[64, null, -1, 999999, 65]", "[127]"]
    assert evaluate_column(spark, json_arrays, tokenizer.decode(ids)) == [
        "",
        "",
        "ab",
        "\ufffd",
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    with open(vocabulary_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        config = json.load(file)
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="model"):
        BpeTokenizer(str(tmp_path / "dropout.json"))


def test_report_hashes_token_ids_and_decoded_text(result, small_dir, sample_texts):
    reference = Tokenizer.from_file(vocabulary_path(jobs.VOCABULARY_FILE))
    report = result(jobs.token_round_trip, small_dir).sort_values("doc_id")
    for text, row in zip(sample_texts, report.itertuples(), strict=True):
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(decoded).hexdigest()
