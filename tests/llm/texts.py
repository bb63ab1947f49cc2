"""Synthetic texts and DataFrame helpers for the tests."""

import random

from holdfast.sources.tables import create_small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "nul\x00inside and\x00\x00 again",
    "ÉCOLE e\u0301cole İstanbul ΟΔΟΣ straße ǅ",
    "no\u00a0break\u2028line\u3000wide\x85next\x1cfile",
    "日本語のテキスト 🙂🙂 𝒳 ١٢٣ ½",
    "again " * 3_000,
    "x" * 20_000,
]


def prose(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate random nonsense text. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(num_words))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "aeioubdkmt"))


def create_documents(spark, texts, ids=None):
    """Create a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return create_small_table(spark, rows, "doc_id long, text string")


def evaluate_column(spark, texts, column):
    """Evaluate a column expression on each text and return the values in input order."""
    table = (
        create_documents(spark, texts).select("doc_id", column.alias("value")).toArrow()
    )
    return table.sort_by("doc_id")["value"].to_pylist()
