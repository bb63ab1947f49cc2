"""Byte-level BPE encoding and decoding, configured by a Hugging Face ``tokenizers`` file."""

import json
import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from holdfast.llm.arrays import (
    list_array,
    counts_to_offsets,
    get_string_buffers,
    batch_slices,
)
from holdfast.llm.merge_tree import MergeRules
from holdfast.llm.text import map_texts

# Default byte-level pre-tokenization pattern, used when the tokenizer file does not specify one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}

# Merges run once per distinct word in a batch, so larger batches are faster but use more memory.
_ENCODE_BATCH_BYTES = 3 * 2**20
_DECODE_BATCH_TOKENS = 2**19


class BpeTokenizer:
    """BPE tokenizer that matches ``tokenizers``, without truncation, padding or post-processing.

    The tokenizer file is read on the driver. Unsupported settings raise ``ValueError`` rather than
    being approximated.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        self._encoder = _Encoder(config)
        self._decoder = _Decoder(config)

    def encode(self, text: Column | str) -> Column:
        """Encode text to token IDs, recognizing special tokens. Null or empty text gives no IDs."""
        return map_texts(self._encoder, text, "array<int>", _ENCODE_BATCH_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text, skipping null and unknown IDs. A null array counts as empty."""
        decoder = self._decoder

        @arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            batches = batch_slices(_list_lengths(id_lists), _DECODE_BATCH_TOKENS)
            return pa.concat_arrays([decoder(id_lists[batch]) for batch in batches])

        return decode_ids(ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``.

        Spark would otherwise re-evaluate :meth:`encode` for each use inside another Python UDF.
        With ``packed``, the IDs are serialized as little-endian 32-bit integers, the binary format
        that trainers read.
        """
        encoder, decoder = self._encoder, self._decoder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            fields = [_pack_token_ids(ids) if packed else ids, decoder(ids)]
            return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        schema = f"ids {'binary' if packed else 'array<int>'}, decoded string"
        return map_texts(encode_and_decode, text, schema, _ENCODE_BATCH_BYTES)


class _PreTokenizer:
    """Normalizes text and splits it into words, each of which is BPE-encoded independently."""

    def __init__(self, config: dict):
        self.steps = _get_config_steps(config["normalizer"], "normalizers")
        first_step = _get_config_steps(config["pre_tokenizer"], "pretokenizers")[0]
        self.words = regex.compile(
            first_step.get("pattern", {}).get("Regex", _BYTE_LEVEL_PATTERN)
        )

        # Libraries use different Unicode versions, so they may disagree on newer characters.
        # Text containing them falls back to the slower pre-tokenizer that built the vocabulary.
        bmp_chars = map(chr, range(2**16))
        stable_chars = "".join(
            c
            for c in bmp_chars
            if unicodedata.ucd_3_2_0.category(c) not in ("Cn", "Cs")
        )
        self.recent = re.compile(f"[^{re.escape(stable_chars)}]")
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        reference = Tokenizer.from_str(json.dumps(config | empty_model))
        self.normalizer = reference.normalizer
        self.pre_tokenizer = reference.pre_tokenizer

    def __call__(self, text: str) -> list[str]:
        if not text.isascii() and self.recent.search(text):
            text = self.normalizer.normalize_str(text) if self.steps else text
            pieces = self.pre_tokenizer.pre_tokenize_str(text)
            return [_token_to_bytes(piece).decode() for piece, _ in pieces]
        for step in self.steps:
            if step["type"] == "Replace":
                text = step["content"].join(regex.split(step["pattern"]["Regex"], text))
            elif step["type"] == "Lowercase":
                # Match per-character lowercasing, which does not apply the final-sigma rule.
                text = text.replace("Σ", "σ").lower()
            else:
                text = unicodedata.normalize(step["type"], text)
        return self.words.findall(text)


class _Encoder:
    def __init__(self, config: dict):
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = {(vocabulary[a], vocabulary[b]): vocabulary[a + b] for a, b in pairs}
        self.rules = MergeRules(merges)
        self.split = _PreTokenizer(config)

        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self.inner_ids = np.array([vocabulary[char] for char in alphabet])
        self.final_ids = np.array([vocabulary[char + suffix] for char in alphabet])
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        word_lists, special_ids = [], []
        for text in texts.to_pylist():
            first, *rest = self.special.split(text)
            words = self.split(first)
            for special_token, segment in zip(rest[::2], rest[1::2]):
                special_ids.append([self.special_ids[special_token]])
                words += [None, *self.split(segment)]
            word_lists.append(pa.array(words, pa.string()))

        words = pa.concat_arrays(word_lists).dictionary_encode()
        indices = words.indices.fill_null(-1).to_numpy().copy()
        indices[indices < 0] = len(words.dictionary) + np.arange(len(special_ids))
        merged = self._merge(words.dictionary)
        tokens = pa.concat_arrays([merged, pa.array(special_ids, merged.type)]).take(
            indices
        )
        text_offsets = counts_to_offsets([len(words) for words in word_lists])
        return list_array(tokens.offsets.to_numpy()[text_offsets], tokens.values)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_string_buffers(words)
        symbols = self.inner_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self.final_ids[data[last_positions]]
        tokens, offsets = self.rules.apply(symbols, offsets)
        return list_array(offsets, tokens.astype(np.int32))


class _Decoder:
    """Joins tokens with spaces, or restores their bytes if a byte-level decoder is configured."""

    def __init__(self, config: dict):
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        self.restores_bytes = config["decoder"] is not None
        to_bytes = _token_to_bytes if self.restores_bytes else str.encode
        by_id = {
            n: to_bytes(token)
            for token, n in (config["model"]["vocab"] | added).items()
        }
        self.tokens = pa.array(map(by_id.get, range(max(by_id) + 1)), pa.binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        valid_offsets = counts_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[counts_to_offsets(_list_lengths(id_lists))]
        separator = b"" if self.restores_bytes else b" "
        joined = pc.binary_join(list_array(offsets, tokens.drop_null()), separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _pack_token_ids(id_lists: pa.Array) -> pa.Array:
    return pa.array(
        [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists], pa.binary()
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _token_to_bytes(token: str) -> bytes:
    """Convert a token to bytes, using UTF-8 for added tokens outside the byte-level alphabet."""
    try:
        return bytes(_CHAR_TO_BYTE[char] for char in token)
    except KeyError:
        return token.encode()


def _get_config_steps(section: dict | None, sequence_key: str) -> list[dict]:
    return [] if section is None else section.get(sequence_key, [section])


def _check_supported(config: dict) -> None:
    model = config["model"]
    model_options = "dropout", "continuing_subword_prefix", "ignore_merges"
    token_options = "single_word", "lstrip", "rstrip"
    normalizers = _get_config_steps(config["normalizer"], "normalizers")
    *splits, last = _get_config_steps(config["pre_tokenizer"], "pretokenizers") or [
        {"type": None}
    ]
    supported = {
        "model": model["type"] == "BPE" and not any(map(model.get, model_options)),
        "normalizer": all(
            step["type"] in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")
            or (step["type"] == "Replace" and "Regex" in step["pattern"])
            for step in normalizers
        ),
        "pre_tokenizer": last["type"] == "ByteLevel"
        and not last["add_prefix_space"]
        and len(splits) + last.get("use_regex", True) == 1
        and all(
            split.get("invert")
            and split["behavior"] == "Removed"
            and "Regex" in split["pattern"]
            for split in splits
        ),
        "added_tokens": not any(
            any(map(token.get, token_options)) or (token["normalized"] and normalizers)
            for token in config["added_tokens"]
        ),
        "decoder": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
    }
    if unsupported := [
        section for section, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(
            f"The tokenizer file has unsupported settings in: {', '.join(unsupported)}"
        )
