"""Small corpora with odd rows, made up for the tests, and plain versions of word rules."""

import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, hits int, row string"
# Columns that clash with names used inside the operators.
CLASH = ("big", 7, "r")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def documents(spark, texts, source=lambda i: f"s{i % 4}", lang=lambda i: None):
    """A row per text, with ids from 0."""
    rows = [(i, t, lang(i), source(i), len(t or ""), *CLASH) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [
    None, "", " \t\n", "one", "Two words", "a b  　c\x0bd\x1ce", "###", "ÉCOLE école İstanbul ſecret",
    "the same line\nthe same line\n\n\nthe same line \n", "word " * 3000, "x" * 50_000, "🎉 emoji 🎉 text\x00nul",
]
