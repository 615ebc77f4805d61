"""Helpers for building small synthetic test corpora."""

from random import Random

from riskloom.sources.tables import small_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bag block bucket class_id count digest document draw is_copy item keep key label leaks node "
    "rank row score shard size spans target weight words _draw"
).split()

# Syllables for four synthetic languages; the first two and the last two are closely related.
SYLLABLES = {
    "en": "the ing and wh ou ea st er on".split(),
    "de": "sch ung ein ch au ei st er en".split(),
    "fr": "eau oi que é ai eux la de on".split(),
    "es": "ción ll ado ñ ue os la de en".split(),
}


def make_unique_words(count: int, seed: object) -> list[str]:
    """Generate seeded random words that are very unlikely to occur in other test text."""
    rng = Random(repr(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=8)) for _ in range(count)
    ]


def make_prose(lang: str, word_count: int, seed: object) -> str:
    rng = Random(repr(seed))
    lengths = (rng.randint(1, 4) for _ in range(word_count))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])


def make_documents(spark, rows=()):
    """Build documents from strings or dicts, with default IDs from 0 and conflicting columns."""
    rows = [row if isinstance(row, dict) else {"text": row} for row in rows]
    rows_with_ids = [{"doc_id": doc_id, **row} for doc_id, row in enumerate(rows)]
    return with_conflicting_columns(
        small_table(spark, DOCUMENT_SCHEMA, rows_with_ids)
    ).coalesce(3)


def make_edge_case_rows(text: str) -> list[dict]:
    """Return null, empty and blank rows, plus ``text`` in two duplicate rows and a null-ID row."""
    blank_rows = [
        {"doc_id": -i, "text": value} for i, value in enumerate([None, "", " \n\t"], 1)
    ]
    return [
        *blank_rows,
        *[{"doc_id": doc_id, "text": text} for doc_id in (-4, -4, None)],
    ]


def write_tables(output_dir, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)
