"""Credential detection in text.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex is then matched only
at its keyword positions, and tokens with an embedded checksum are reported only if it is valid.
The scan is a narrow transformation and needs no shuffle.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import Column, DataFrame

from riskloom.functions.columns import ColumnOrName
from riskloom.llm.batches import Texts, map_texts
from riskloom.llm.spans import SPANS_TYPE, Span, sort_spans

# Standard encoding alphabets, ordered by digit value, and the Bech32 generator (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Lowercase the automaton's input and map every hex digit to 0, so that bare hex keys, which have
# no fixed prefix, can also be found by keyword.
_KEYWORD_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
)


def _number(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def _is_valid_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _number(match["checksum"], BASE62)


def _is_valid_base58check(match: re.Match) -> bool:
    value = _number(match[0], BASE58)
    raw = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _is_valid_bech32(match: re.Match) -> bool:
    prefix, _, data = match[0].lower().rpartition("1")
    high_bits, low_bits = zip(*(divmod(ord(char), 32) for char in prefix))
    remainder = 1
    for value in [*high_bits, 0, *low_bits, *map(BECH32.index, data)]:
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            if overflow >> bit & 1:
                remainder ^= term
    return remainder == 1


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. Every match of ``pattern`` must start with one of ``keywords``."""

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool


# Secrets detected by format alone.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", ("0" * 16,), r"[0-9a-f]{16,}"),
)

# Publicly documented token formats with an embedded checksum.
_CRC32_TOKEN = r"(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})"
CHECKSUM_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        f"gh._{_CRC32_TOKEN}",
        _is_valid_crc32,
    ),
    SecretRule("npm", ("npm_",), f"npm_{_CRC32_TOKEN}", _is_valid_crc32),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        f"[xyz]prv[{BASE58}]{{107}}",
        _is_valid_base58check,
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        f"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        _is_valid_bech32,
    ),
)
RULES = GENERIC_RULES + CHECKSUM_RULES


def _normalize_for_keywords(text: str) -> str:
    return (
        text.encode("ascii", "replace")
        .translate(_KEYWORD_NORMALIZATION_TABLE)
        .decode("ascii")
    )


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            for keyword in map(_normalize_for_keywords, rule.keywords):
                rule_entries = self._keywords.get(keyword, [])
                self._keywords.add_word(
                    keyword, [*rule_entries, (rule_index, len(keyword))]
                )
        self._keywords.make_automaton()

    def spans(self, text: str) -> Iterator[Span]:
        hits = sorted(
            (last_index + 1 - length, rule_index)
            for last_index, rule_entries in self._keywords.iter(
                _normalize_for_keywords(text)
            )
            for rule_index, length in rule_entries
        )
        last_match_ends = [0] * len(self._rules)
        for start, rule_index in hits:
            rule, pattern = self._rules[rule_index]
            if start >= last_match_ends[rule_index] and (
                match := pattern.match(text, start)
            ):
                last_match_ends[rule_index] = match.end()
                if rule.is_valid(match):
                    yield rule.kind, start, match.end()


def secret_spans(text: ColumnOrName, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return the secret spans in the full ``text``, sorted by start offset, then rule order.

    Each rule yields its leftmost non-overlapping matches, excluding those that fail validation.
    Matches of different rules may overlap. Null or empty text yields an empty array.
    """
    kinds = [rule.kind for rule in rules]

    def scan_batch(texts: Texts) -> list[list[Span]]:
        scanner = _Scanner(rules)
        return [sort_spans(scanner.spans(text or ""), kinds) for text in texts]

    return map_texts(text, scan_batch, SPANS_TYPE)


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicates and null ids."""
    return documents.select("doc_id", secret_spans("text", rules).alias("spans"))
