"""Test tokenisation against reference regular expressions, and the Arrow column helpers."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, tokenize_words
from tests.support import executed_plan, rows
from visitlens.llm.corpus import with_arrow_columns, iter_slices
from visitlens.llm.words import NOT_ALPHANUMERIC, WHITESPACE, split_words

TEXTS = st.lists(st.none() | st.text("aB9 \n\x0b\x1c\x00_é İ\U0001f354"), max_size=6)
WORD_PATTERNS = {
    WHITESPACE: r"[^\x20\x09-\x0D]+",
    NOT_ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(database=None, deadline=None)
@given(TEXTS, st.sampled_from(list(WORD_PATTERNS)))
def test_tokens_and_character_spans_match_regex(texts, separators):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], separators)
    expected = [tokenize_words(text, WORD_PATTERNS[separators]) for text in texts]
    assert list(words.counts) == [len(tokens) for tokens in expected]
    assert words.spellings.to_pylist() == [
        token.encode() for tokens in expected for token in tokens
    ]

    indices = np.arange(len(words.spellings))
    lowercased = ((text or "").encode().lower().decode() for text in texts)
    expected_spans = [
        match.span()
        for text in lowercased
        for match in re.finditer(WORD_PATTERNS[separators], text)
    ]
    assert list(zip(*words.character_spans(indices, indices))) == expected_spans


def test_slices_cover_all_values_and_split_after_oversized_value():
    values = pa.array(["aa", None, "aa", "a" * 20, "a", ""])
    assert [(chunk.start, chunk.stop) for chunk in iter_slices(values, 4)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


def test_arrow_column_overwrites_existing_column_and_is_computed_once(spark):
    def compute_doubled_lengths(texts):
        return {"n_chars": [2 * len(text) for text in texts.to_pylist()]}

    docs_df = documents(spark, [(1, "a"), (2, "abc")])
    result = with_arrow_columns(
        docs_df, compute_doubled_lengths, "n_chars long", "text", slice_bytes=1
    ).filter("n_chars > 2")
    assert rows(result) == [(2, "abc", "en", "web", 6)]
    assert executed_plan(result).count("ArrowEvalPython") == 1
