"""Detection and masking of personally identifiable information (PII).

Regular expressions find candidate spans, checksums and range checks validate them, and context words
raise or lower each span's score. All processing is partition-local, with no shuffle.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from cohortloom.llm.batches import Batches
from cohortloom.llm.documents import select_id_and_text, with_text

PII_KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")
SPANS_TYPE = (
    "array<struct<kind: string, start: long, end: long, score: double, core: boolean>>"
)

# Positive context words raise the score of a nearby span of their kind; negative ones lower it for any kind.
POSITIVE_CONTEXT_WORDS = {
    "email": {"email", "mail", "contact", "courriel", "correo"},
    "ip": {"ip", "ipv4", "ipv6", "host", "server", "client", "login"},
    "card": {
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "amex",
        "kreditkarte",
        "carte",
        "tarjeta",
    },
    "phone": {
        "phone",
        "telephone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    },
    "iban": {"iban", "bank", "account", "transfer", "konto", "compte", "cuenta"},
    "ssn": {"ssn", "social", "taxpayer"},
    "secret": {"token", "secret", "password", "key", "apikey", "bearer"},
}
NEGATIVE_CONTEXT_WORDS = {
    "version",
    "build",
    "isbn",
    "order",
    "invoice",
    "serial",
    "tracking",
    "commit",
    "checksum",
}
CONTEXT_CHARS = 40
SUPPORT, OPPOSITION = 0.35, 0.25

_WORD_PATTERN = regex.compile(r"\p{L}+")
_NON_DIGIT_PATTERN = regex.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has a valid length and mod-97 checksum."""
    account = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in account[4:] + account[:4])
    return 15 <= len(account) <= 34 and int(number) % 97 == 1


def _make_digit_validator(
    min_digits: int, max_digits: int, check: Callable[[str], bool] = bool
) -> Callable[[str], bool]:
    def validate(match: str) -> bool:
        digits = _NON_DIGIT_PATTERN.sub("", match)
        return min_digits <= len(digits) <= max_digits and check(digits)

    return validate


def _is_ipv4(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return sum(map(bool, match.split(":"))) >= 3


def _is_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_high_entropy(match: str) -> bool:
    return (
        len(set(match)) >= 10
        and 3 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= len(match) - 3
    )


class Recogniser(NamedTuple):
    """A detection rule for one kind of PII.

    ``hint`` is a cheap RE2 prefilter that matches every text that ``pattern`` matches. A ``core``
    recogniser detects the standard format of its kind, and context never lowers its score below the
    default threshold. With ``shorten``, a match that fails validation is retried with its trailing
    space-separated groups removed one at a time.
    """

    kind: str
    hint: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    core: bool = False
    shorten: bool = False


# (*SKIP) does not affect the matches here. It keeps the search linear on long runs of letters or digits.
RECOGNISERS = (
    Recogniser(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        0.9,
        core=True,
    ),
    Recogniser(
        "ip", r"\d\.\d+\.\d", r"[0-9]+(*SKIP)(?:\.[0-9]+){3}", _is_ipv4, 0.8, core=True
    ),
    Recogniser(
        "card",
        r"(\d[ -]?){16}",
        r"[0-9](?:[ -]?[0-9])+",
        _make_digit_validator(16, 19, passes_luhn),
        0.85,
        core=True,
    ),
    Recogniser(
        "phone",
        r"\+\d",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_validator(8, 15),
        0.8,
        core=True,
    ),
    # Email addresses obfuscated with [at] and [dot] to evade crawlers.
    Recogniser(
        "email",
        r"(?i)[\[(]at[\])]",
        r"(?i)[a-z0-9._%+-]+(*SKIP) ?[\[(]at[\])] ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+",
        bool,
        0.6,
    ),
    # Shorter card numbers, and card or phone numbers adjacent to another number.
    Recogniser(
        "card",
        r"(\d[ -]?){13}",
        r"(?<![\w+]|[0-9]\.)(?:[0-9]{16,19}|[3-6][0-9]{12,14}|[0-9]{4}(?:[ -][0-9]{4}){3}"
        r"|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5})(?!\w)",
        _make_digit_validator(13, 19, passes_luhn),
        0.6,
    ),
    Recogniser(
        "phone",
        r"\+\d",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        bool,
        0.7,
    ),
    Recogniser(
        "phone",
        r"\d{3}[ .-]\d{4}",
        r"(?<![\w+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        bool,
        0.35,
    ),
    Recogniser(
        "ip",
        r":[0-9A-Fa-f]*:",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
        0.6,
    ),
    Recogniser(
        "iban",
        r"[A-Z]{2}\d{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        passes_mod_97,
        0.8,
        shorten=True,
    ),
    Recogniser(
        "ssn",
        r"\d-\d\d-\d",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_ssn,
        0.35,
    ),
    Recogniser(
        "secret",
        r"\d[A-Za-z]|[A-Za-z]\d",
        r"(?<![\w-])[A-Za-z0-9_-]{24,}",
        _is_high_entropy,
        0.25,
    ),
)


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float
    core: bool


def _find_validated_spans(text: str, recogniser: Recogniser) -> Iterator[Span]:
    for match in regex.finditer(recogniser.pattern, text):
        candidate = match[0]
        while candidate and not recogniser.confirm(candidate):
            candidate = candidate.rpartition(" ")[0] if recogniser.shorten else ""
        if not candidate:
            continue
        start = match.start()
        end = match.start() + len(candidate)
        context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        context_words = set(_WORD_PATTERN.findall(context.lower()))
        boost = SUPPORT * bool(context_words & POSITIVE_CONTEXT_WORDS[recogniser.kind])
        score = (
            recogniser.score
            + boost
            - OPPOSITION * bool(context_words & NEGATIVE_CONTEXT_WORDS)
        )
        yield Span(
            recogniser.kind, start, end, round(min(score, 1.0), 6), recogniser.core
        )


def find_spans_by_row(texts: pa.Array, threshold: float) -> dict[int, list[Span]]:
    """Map row indices to their spans, sorted by kind and then start. Rows without spans are omitted.

    Core spans are kept even when different kinds overlap. Other spans are kept only if they include
    text that is not already covered.
    """
    recognisers_by_row: dict[int, list[Recogniser]] = {}
    for recogniser in RECOGNISERS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recogniser.hint)
        ).to_pylist():
            recognisers_by_row.setdefault(row, []).append(recogniser)
    spans_by_row = {}
    for row, recognisers in recognisers_by_row.items():
        text = texts[row].as_py()
        spans, covered = [], np.zeros(len(text), bool)
        for recogniser in recognisers:
            for span in _find_validated_spans(text, recogniser):
                if span.score >= threshold and (
                    span.core or not covered[span.start : span.end].all()
                ):
                    covered[span.start : span.end] = True
                    spans.append(span)
        if spans:
            spans_by_row[row] = sorted(
                spans,
                key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end),
            )
    return spans_by_row


def detect_pii(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, listing each :class:`Span` scoring at least ``threshold``.

    Null and empty texts have no spans, and long texts are scanned without truncation. Rows with null
    ids and duplicate rows are preserved. Empty input produces empty output.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
            "core": pa.bool_(),
        }
    )

    def scan_partition(batches: Batches) -> Batches:
        for batch in batches:
            spans_by_row = find_spans_by_row(batch["text"], threshold)
            spans = pa.array(
                [spans_by_row.get(row, []) for row in range(len(batch))],
                pa.list_(span_type),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return select_id_and_text(docs).mapInArrow(
        scan_partition, f"doc_id long, spans {SPANS_TYPE}"
    )


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def mask_pii(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace the spans found by :func:`detect_pii` with tags such as ``<EMAIL>``, preserving all rows.

    Overlapping spans are merged under the tag of the earliest span, with ties going to the longest.
    Null text stays null. ``n_chars`` is updated to match the masked text; other columns are unchanged.
    """

    @arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        spans_by_row = find_spans_by_row(texts, threshold)
        masked = pa.array(
            [
                _mask_spans(texts[row].as_py(), spans_by_row[row])
                for row in sorted(spans_by_row)
            ],
            texts.type,
        )
        return pc.replace_with_mask(
            texts, np.isin(np.arange(len(texts)), list(spans_by_row)), masked
        )

    return with_text(
        docs,
        mask_texts.asNondeterministic()(make_valid_utf8(col("text").cast("string"))),
    )
