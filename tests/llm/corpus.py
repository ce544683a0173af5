"""Small test corpora built from synthetic words."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu en er ing".split()
_STOPWORDS = "the of and to in a is that".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate one line of text that shares no passage with the text from any other seed."""
    rng = Random(seed)
    return " ".join(
        (
            rng.choice(_STOPWORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: list[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and any ``extra_ddl`` columns, in a few partitions."""
    schema = ", ".join(filter(None, ("doc_id long, text string", extra_ddl)))
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal ones, and one whose name needs quoting."""
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*names, "odd.name"))
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


LONG_TEXT = generate_text(9001, 100_000)
# Null, empty and whitespace-only text, a null ID, a duplicate row, a duplicate ID and a very long text.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t "),
    (None, generate_text(9002)),
    (904, generate_text(9003)),
    (904, generate_text(9003)),
    (904, generate_text(9004)),
    (905, LONG_TEXT),
]
