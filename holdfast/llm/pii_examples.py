"""Synthetic training data for the PII tagger, for use when no labelled data is available.

All names, numbers, addresses and secrets are randomly generated. The surrounding words are random
too, so the tagger learns token shapes and context keywords rather than one language's vocabulary.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.tables import create_small_table

# Template syntax: 9 = digit, h = hex digit, U = uppercase letter or digit, b = letter or digit,
# w = word, W = capitalized word. Text in angle brackets is literal.
_PII_TEMPLATES = {
    "name": ["W W", "W W", "W W-W", "W W W"],
    "address": [
        "99 W <Street>",
        "999 W <Avenue>",
        "9 W W <Road>",
        "9999 W <Lane>",
        "99 W <Drive>",
    ],
    "phone": [
        "+9 (999) 999-9999",
        "(999) 999-9999",
        "999-999-9999",
        "+99 99 9999 9999",
    ],
    "account": [
        "9" * 16,
        "9" * 15,
        "9999-9999-9999-9999",
        "999-99-9999",
        "<DE>" + "9" * 20,
    ],
    "secret": ["h" * 32, "h" * 40, "b" * 24, "<ghp_>" + "b" * 36, "<sk->" + "b" * 32],
    "key": ["<AKIA>" + "U" * 16, "U" * 20, "U" * 26],
    "password": ["h" * 12, "h" * 18, "b" * 10, "b" * 16, "W9999", "w99"],
}
_LABELS = {"key": "secret", "password": "secret"}
_ALPHABETS = {
    "9": string.digits,
    "h": "0123456789abcdef",
    "U": string.ascii_uppercase + string.digits,
    "b": string.ascii_letters + string.digits,
}
_CONTEXT_TEMPLATES = """
    Dear {name},|Mr. {name}|Mrs. {name}|Ms. {name}|Dr. {name}|my name is {name}|Name: {name}|
    signed by {name}|Sincerely, {name}|lives at {address}|Address: {address}|{address}|{address}|
    {phone}|{phone}|call {phone}|Tel: {phone}|{phone} {account}|{account}|{account}|{account}|
    account {account}|SSN: {account}|{secret}|{secret}|{key}|{key}|token = "{secret}"|
    api_key: {secret}|Bearer {secret}|password={password}|Password: {password}|
    passwd = "{password}"|secret={password}
"""
# Hard negatives: non-PII text that resembles PII or appears next to its context keywords.
# Email and IP addresses are included because the regex patterns already handle them.
_NON_PII_TEMPLATES = """
    W W|W W W|W W W W|w W W W,|<by> W W|<is> W W|<is>. W W|<at> W W|W. W W|W, W W|W: W W|W-W|
    <Ha Ha Ha Ha Ha Ha>|<Version> 9.9.|<version> 9.|9.9.9|9999|<in> 9999,|99|999 w|99 W w|
    9999-99-99|99:99|$999.99|99%|9,999,999|(9999)|(w)|9999-9999|w=99|w = w|w: W|<password> w|
    <token> w|<secret> w|<name> w|<dear> w|<Dear> w|<dr>. W w|<Dr>. W w|<ms>. W w|<mr>. W w|
    <call> w|<account> w|<street> w|w_w|w/w|w.w|W.w|w9|<https://>w.w/w|<CC BY-SA> 9.9.|w@w.w|
    w.w@w.w|w.99@w9.w.w|W_W@w-w.w|99.9.99.99|199.99.199.9|199.199.199.199
"""


def build_synthetic_examples(
    spark: SparkSession, rows: int = 2_500, seed: int = 42
) -> DataFrame:
    """Generate ``text`` with labelled name, address, phone, account and secret ``spans``."""
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return create_small_table(spark, generate_example_rows(rows, seed), schema)


def generate_example_rows(
    rows: int, seed: int
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate the rows for :func:`build_synthetic_examples`. Every other row contains PII."""
    rng = random.Random(seed)
    positive_templates, negative_templates = (
        re.split(r"\|\s*", text.strip())
        for text in (_CONTEXT_TEMPLATES, _NON_PII_TEMPLATES)
    )
    examples = []
    for i in range(rows):
        style = rng.choice(
            ["plain"] * 5 + ["shouted", "cluttered"] + ["headline"] * (i % 2)
        )
        text, spans = "".join(f"{word} " for word in _random_prose(rng, style)), []
        if i % 2:
            text += _fill_template(
                rng, negative_templates[i // 2 % len(negative_templates)]
            )
        else:
            for literal, kind, _, _ in string.Formatter().parse(
                positive_templates[i // 2 % len(positive_templates)]
            ):
                text += literal
                if kind:
                    start, text = len(text), text + _fill_template(
                        rng, rng.choice(_PII_TEMPLATES[kind])
                    )
                    spans.append((_LABELS.get(kind, kind), start, len(text)))
        examples.append(
            (
                " ".join(
                    [text + _random_punctuation(rng, style), *_random_prose(rng, style)]
                ),
                spans,
            )
        )
    return examples


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[1]:
            return match[1]
        if match[0] in _ALPHABETS:
            return rng.choice(_ALPHABETS[match[0]])
        word = _random_word(rng, rng.randint(2, 10))
        return word.capitalize() if match[0] == "W" else word

    return re.sub("<([^>]+)>|[9hUbwW]", expand_placeholder, template)


def _random_prose(rng: random.Random, style: str) -> list[str]:
    words = []
    for _ in range(rng.randint(0, 12 if style == "headline" else 5)):
        word = _random_word(rng, rng.randint(1, rng.choice([4, 8, 12, 36])))
        if style == "shouted":
            word = word.upper()
        elif style == "headline" or rng.random() < 0.15:
            word = word.capitalize()
        words.append(word + _random_punctuation(rng, style))
    return words


def _random_punctuation(rng: random.Random, style: str) -> str:
    if style == "cluttered":
        return rng.choice(["", " "]) + rng.choice("!#$%&*|<>;~") * rng.randint(1, 3)
    return rng.choice([""] * 8 + [".", ".", ",", "?", "!", "!!"])


def _random_word(rng: random.Random, length: int) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=length))
