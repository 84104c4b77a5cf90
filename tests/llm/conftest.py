import pytest

from cohortloom.sources.scratch import create_local_dataframe

# Input columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "copy",
    "lost",
    "lines",
    "fingerprint",
    "score",
    "quality_score",
    "spans",
    "ids",
    "_key0",
)
SCHEMA = "doc_id long, text string, n_chars long, " + ", ".join(
    f"{name} string" for name in CONFLICTING_COLUMNS
)

SAMPLE_TEXT = "The harbour was quiet at dawn, and two boats lay at anchor. Later a light wind came up from the south."
LONG_TEXT = " ".join(
    f"Sentence number {number} tells of thing{number % 977}."
    for number in range(30_000)
)

# Covers nulls; empty, blank and very long texts; a duplicate row; and a duplicate ID with different texts.
EDGE_CASE_ROWS = [
    (1, SAMPLE_TEXT),
    (1, SAMPLE_TEXT),
    (2, None),
    (3, ""),
    (4, " \t\n "),
    (None, "Nobody knows who wrote this note about the weather."),
    (5, LONG_TEXT),
    (6, "Grüße aus Köln, 你好 😀"),
    (6, "Quite another text under the very same id."),
    (-(2**63), "The smallest id there is."),
]


@pytest.fixture
def make_docs(spark):
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs."""

    def create_docs_df(rows):
        full_rows = [
            (doc_id, text, len(text or ""), *CONFLICTING_COLUMNS)
            for doc_id, text in rows
        ]
        return create_local_dataframe(spark, full_rows, SCHEMA).coalesce(2)

    return create_docs_df


@pytest.fixture(params=[EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def odd_rows(request):
    return request.param
