"""Tests for secret scanning against a plain regex reference. All credentials are synthetic."""

import hashlib
import re
import zlib
from random import Random

from riskloom.llm.queries import secret_report
from riskloom.llm.secret_scan import BASE58, BASE62, find_secrets
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import make_documents, make_edge_case_rows, write_tables

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
FRAGMENTS = [
    *"password PASSWD Secret token api_key ApiKey ſecret toKen AKIA akia".split(),
    *"= = : ' \" 0123abcd 0123ABCD deadbeef XYZ42Q é 😀 / .".split(),
    *" \n",
]


def reference_scan_report(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, is_valid)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    serialized_spans = ",".join(entry for *_, entry in spans)
    counts = [
        sum(span[1] == pattern_index for span in spans) for pattern_index in range(3)
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def encode_number(number, alphabet, width):
    digits = [
        number // len(alphabet) ** position % len(alphabet)
        for position in reversed(range(width))
    ]
    return "".join(alphabet[digit] for digit in digits)


def test_prefiltered_scan_matches_regex_reference(spark, folder):
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(1500)]
    texts += [
        "f" * 100_000,
        "word " * 200_000 + "token=abcdefghijkl",
        "token=token:abcdefghijkl",
    ]
    rows = [
        {"doc_id": i, "text": text} for i, text in enumerate(texts)
    ] + make_edge_case_rows(texts[0])
    expected = [reference_scan_report(**row) for row in rows]
    assert all(sum(row[column] for row in expected) > 20 for column in (1, 2, 3))
    report_df = secret_report(
        spark, write_tables(folder, documents=make_documents(spark, rows))
    )
    assert_same_rows(report_df, expected)
    assert get_physical_plan(report_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(report_df)


def test_token_detection_requires_valid_checksum(spark):
    body = "MadeUpForThisTestOnlyZzZzZzZzZ"
    body_with_crc = body + encode_number(zlib.crc32(body.encode()), BASE62, 6)
    key = bytes.fromhex("0488ade4") + bytes(74)
    key += hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    tokens = {
        "github": f"ghp_{body_with_crc}",
        "npm": f"npm_{body_with_crc}",
        "wallet": encode_number(int.from_bytes(key), BASE58, 111),
        # Encodes the key b"B" * 32.
        "age": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }
    corrupted_tokens = [token[:20] + "7" + token[21:] for token in tokens.values()]
    texts = [f"é {token}." for token in [*tokens.values(), *corrupted_tokens]]
    actual = [
        row.spans
        for row in sorted(find_secrets(make_documents(spark, texts)).collect())
    ]
    assert (
        actual
        == [[(kind, 2, 2 + len(token))] for kind, token in tokens.items()] + [[]] * 4
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents(spark)).collect() == []
