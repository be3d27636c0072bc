"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "size",
        "digest",
        "count",
        "component",
        "kept",
        "keep_id",
        "group_size",
        "features",
        "score",
        "overlap",
    ),
    *(
        "language",
        "n_tokens",
        "words",
        "spans",
        "license",
        "Slot",
        "epoch",
        "taken",
        "target",
        "path",
        "odd.name",
    ),
)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with three partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            create_map(lit("extra"), lit(1)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def generate_words(seed: object, count: int) -> list[str]:
    """Generate reproducible random words. Different seeds are unlikely to produce the same sequence."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, blanks, duplicate texts, a duplicate row, unusual whitespace and very long texts."""
    base_text = " ".join(generate_words("plain", 80))
    long_doc_words = generate_words("long", 60_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "ONE"),
        (6, base_text),
        (6, base_text),
        (7, base_text),
        (-8, "\n" + base_text.replace(" ", " \t") + " "),
        (9, base_text.replace(" ", "\u00a0")),
        (10, "Éa éa \x1c 日本語 \U0001f600 \x00"),
        (11, "éa éa \x1c 日本語 \U0001f600 \x00"),
        (None, base_text),
        (None, "a row without an id"),
        (12, " ".join(long_doc_words)),
        (13, " ".join(long_doc_words[:-100] + generate_words("ending", 100))),
        (14, "la " * 3000),
        (15, "la " * 70),
        (2**63 - 1, None),
    ]
