"""Test spelling groups against a brute-force search of single edits. All words are synthetic."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    make_edge_case_docs,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_rows, read_non_null_rows, rows
from visitlens.llm import spelling
from visitlens.llm.bidirectional_index import VocabularyIndex
from visitlens.llm.spelling import (
    count_words,
    group_spellings,
    spelling_variants,
    extract_words,
)


def deletions_and_substitutions(word: str, alphabet: set[str]) -> set[str]:
    edits = {
        word[:pos] + c + word[pos + 1 :]
        for pos in range(len(word))
        for c in alphabet | {""}
    }
    return edits - {word}


def brute_force_corrections(counts: dict[str, int]) -> list[tuple]:
    alphabet = set("".join(counts))
    neighbours = {word: set() for word in counts}
    corrections = {}
    for word in counts:
        for candidate in deletions_and_substitutions(word, alphabet) & counts.keys():
            neighbours[word].add(candidate)
            neighbours[candidate].add(word)
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


def counted(texts: list[str | None]) -> dict[str, int]:
    counts = Counter(
        word for text in texts for word in tokenize_words(text, "[a-zÀ-ÿ]+")
    )
    return {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}


def vocabulary(spark, data):
    return spark.createDataFrame(data, "word string, n long").coalesce(2)


@settings(database=None, deadline=None, max_examples=200)
@given(st.lists(st.text("abé", min_size=1, max_size=5), unique=True), st.integers(1, 5))
def test_index_finds_each_neighbour_once_for_any_gap_size(words, gap_size):
    searches = [
        (word_id, *bounds)
        for word_id, word in enumerate(words)
        for bounds in pairwise([*range(0, len(word), gap_size), len(word)])
    ]
    actual = VocabularyIndex(words).neighbours(
        *np.array(searches, int).reshape(-1, 3).T
    )
    assert sorted(
        (words[a], words[b]) for pairs in actual for a, b in zip(*pairs)
    ) == sorted(
        (word, neighbour)
        for word in words
        for neighbour in deletions_and_substitutions(word, {*"abé"}) & {*words}
    )


def test_spelling_variants_match_brute_force(spark, sample_dir):
    texts = [text for (text,) in read_non_null_rows(sample_dir, "documents", "text")]
    expected = brute_force_corrections(counted(texts))
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)
    assert_rows(spelling_variants(spark, sample_dir), expected)


def test_skewed_prefix_is_split_without_losing_neighbours(spark, rng):
    def make_word(min_length: int, max_length: int) -> str:
        return "".join(
            rng.choices("abc\U0001f354ＺÀ", k=rng.randint(min_length, max_length))
        )

    words = {f"prefixed{make_word(3, 5)}" for _ in range(1500)} | {
        make_word(1, 5) for _ in range(900)
    }
    counts = {word: 2 ** rng.randrange(9) for word in sorted(words)}
    vocab_df = vocabulary(spark, counts.items())
    assert_rows(
        group_spellings(vocab_df, shard_characters=8000),
        brute_force_corrections(counts),
    )
    anchor_sizes = (
        spelling._build_postings(vocab_df, 500)
        .groupBy("anchor")
        .agg(F.sum(F.length("word")))
    )
    assert max(size for _, size in rows(anchor_sizes)) <= 500


def test_resolves_long_correction_chains_and_ignores_invalid_words(spark):
    chain = {"z" * length: 2**length for length in range(1, 20)} | {
        "y" * 700: 6,
        "y" * 699: 3,
    }
    edge_cases = [
        (None, 9),
        ("", 9),
        ("zy", None),
        ("zx", 0),
        ("ab", 1),
        ("ab", 1),
        ("ac", 1),
    ]
    actual = group_spellings(
        with_conflicting_columns(vocabulary(spark, [*chain.items(), *edge_cases]))
    )
    assert_rows(actual, brute_force_corrections(chain | {"ab": 2, "ac": 1}))


def test_counts_all_words_in_edge_case_rows_and_lowercases_only_ascii(spark, rng):
    data = [
        *make_edge_case_docs(rng),
        *[(1, "x " * 200_000 + "ÉCOLE-école×2 Ÿabcde ſtraße")] * 3,
    ]
    docs = with_conflicting_columns(documents(spark, data)).selectExpr(
        "*", "1 word", "2 n"
    )
    expected = counted([text for _, text in data])
    assert {"École", "école×", "abcde", "traße"} < expected.keys()
    assert_rows(count_words(extract_words(docs)), expected.items())


def test_empty_input_returns_no_rows(spark):
    assert rows(group_spellings(count_words(extract_words(documents(spark, []))))) == []


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="min_ratio"):
        group_spellings(vocabulary(spark, []), min_ratio=1)
