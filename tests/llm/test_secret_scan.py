"""Test secret patterns, randomness checks and detection of injected keys. All secrets are fake."""

from hashlib import sha256

import numpy as np
import pytest

from tests.llm import plain_secrets
from tests.llm.support import (
    documents,
    make_edge_case_docs,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_non_null_rows, rows
from visitlens.llm.randomness import ENCODINGS, battery, infer_encoding
from visitlens.llm.secret_scan import find_secrets, secret_spans

# Synthetic texts mapped to the spans that the patterns should match.
PATTERN_CASES = {
    '\U0001f354é API_Key\' : "aaaaaaaaaaa." x': "assign:3:27",
    "token=0000000000000000": "assign:0:22,hex:6:22",
    "passwd=elevenchars": "",
    "secret=token: aaaaaaaaaaaz": "",
    "ſecret=aaaaaaaaaaaz toKen=aaaaaaaaaaaz": "",
    "xAKIAZZZZZZZZZZZZZZ AKIAZZZZZZZZZZZZZ": "access:1:19",
    "fffffffffffffff g" + "f" * 16 + "\nsecret\n=aaaaaaaaaaaz": "hex:17:33",
    None: "",
}


def test_patterns_produce_expected_counts_and_digest(spark, tmp_path):
    documents(spark, enumerate(PATTERN_CASES)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    kinds = "assign", "access", "hex"
    assert rows(secret_spans(spark, str(tmp_path))) == [
        (n, *map(spans.count, kinds), sha256(spans.encode()).hexdigest(), spans, 0)
        for n, spans in enumerate(PATTERN_CASES.values())
    ]


def test_smallest_alphabet_is_inferred():
    actual = [infer_encoding(token) for token in ("09af", "word", "AZ27", "aZ0", "a+")]
    assert actual == ["hex", "lower case", "base32", "base62", "base64"]


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62"])
@pytest.mark.parametrize("length", [20, 64, 500])
def test_random_token_rejection_rates_match_significance_level(rng, encoding, length):
    tokens = [
        "".join(rng.choices(ENCODINGS[encoding], k=length)).encode()
        for _ in range(3000)
    ]
    rejection_rates = (battery(tokens, encoding) < 0.05).mean(axis=0)
    assert rejection_rates == pytest.approx([0.05] * 3, abs=0.025)


def test_each_randomness_test_detects_its_target_pattern(rng):
    alternating = bytes(rng.choice(half) for half in (b"01234567", b"89abcdef") * 32)
    tokens = [
        b"0ff0" * 16,
        alternating,
        bytes(sorted(alternating)),
        b"0f1e2d3c4b5a6978" * 4,
    ]
    failed = battery(tokens, "hex") < 1e-4
    assert failed[:, 0].tolist() == [True, False, False, True]
    assert np.diag(failed).all() and not failed[0, 1:].any()


def test_detects_injected_keys_and_ignores_long_benign_tokens(spark, rng):
    def make_benign_text() -> str:
        compound = random_text(rng, 6).replace(" ", "")
        path = random_text(rng, 6).replace(" ", "/")
        return f"{random_text(rng, 80)} {compound} {path} {random_text(rng, 5).title().replace(' ', '')}2024"

    data = [(n, make_benign_text()) for n in range(1000)]
    injected = set()
    for n in range(1000, 1120):
        alphabet = ENCODINGS[
            rng.choice(["hex", "base32", "base62", "base64", "base64url"])
        ]
        prefix = f"é {make_benign_text()} "
        key = "".join(rng.choices(alphabet, k=rng.choice([32, 40, 88])))
        data.append((n, f"{prefix}{key} 0123456789abcdefghijklmnopqrstuvwxyz"))
        injected.add((n, len(prefix), len(prefix) + len(key)))

    detected = {
        (doc_id, span["start"], span["end"])
        for doc_id, spans in rows(find_secrets(documents(spark, data)))
        for span in spans
        if span["kind"] == "random"
    }
    assert len(detected & injected) >= 0.95 * len(injected)
    assert len(detected - injected) <= 0.05 * len(detected)


def random_key(rng, encoding: str, length: int) -> str:
    return "".join(rng.choices(ENCODINGS[encoding], k=length))


@pytest.mark.parametrize("prose_documents", [0, 50])
def test_detects_bearer_tokens_with_or_without_prose_documents(
    spark, rng, prose_documents
):
    data = [
        (n, f"Authorization: Bearer {random_key(rng, 'base62', 40)}")
        for n in range(1000)
    ]
    data += [(-1, random_text(rng, 300)) for _ in range(prose_documents)]
    detected = [
        spans for _, spans in find_secrets(documents(spark, data)).collect() if spans
    ]
    assert len(detected) >= 990 and all(
        spans == [(22, "random", 62)] for spans in detected
    )


def test_detects_keys_at_end_of_long_document(spark, rng):
    text = (
        f"{random_text(rng, 200_000)} {random_key(rng, 'base62', 40)} token={'z' * 12}"
    )
    [(_, spans)], end = find_secrets(documents(spark, [(1, text)])).collect(), len(text)
    assert spans == [(end - 59, "random", end - 19), (end - 18, "assign", end)]


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_randomness_tests_match_python_reference(rng, encoding):
    alphabet = ENCODINGS[encoding]
    tokens = [random_key(rng, encoding, length) for length in range(2, 300)]
    tokens += [alphabet, alphabet[0] * 20, alphabet[::-3] * 5]
    expected = np.array(
        [plain_secrets.run_randomness_tests(token, encoding) for token in tokens]
    )
    assert battery([token.encode() for token in tokens], encoding) == pytest.approx(
        expected
    )


def test_random_spans_match_python_reference_despite_duplicates(spark, rng, sample_dir):
    data = read_non_null_rows(sample_dir, "documents", "doc_id", "text")
    for n in range(600):
        key = random_key(
            rng, rng.choice(list(ENCODINGS)), rng.choice([20, 21, 30, 200])
        )
        name = random_text(rng, 12).title().replace(" ", "")[:20]
        data.append((-n, f"{key} {name} {name.lower()} {name.upper()}7"))
    expected = plain_secrets.find_random_spans(data)
    assert 400 < len(expected) < 650
    actual = find_secrets(documents(spark, data + data[-3:] * 500))
    spans = (
        actual.selectExpr("doc_id", "inline(spans)")
        .filter("kind = 'random'")
        .drop("kind")
    )
    assert_rows(spans.distinct(), expected)


def test_handles_edge_case_rows_and_empty_input(spark, rng):
    data = make_edge_case_docs(rng)
    actual = find_secrets(with_conflicting_columns(documents(spark, data)))
    assert rows(actual.select("spans")) == [([],)] * len(data)
    assert rows(find_secrets(documents(spark, []))) == []
