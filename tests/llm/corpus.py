"""Test helpers for generating synthetic text and the edge-case inputs that every operator must handle."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa ze é ñ ü".split()

# Column names that the operators use internally.
CLASHING_NAMES = """size score key row bundle digest part lot position weights lines lost kept line_hash secrets
    shard slot _range _group quality fold label floor rank dimensions item_id words""".split()


def prose(seed, words):
    """Generate synthetic text with the given number of words, deterministically for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(words)
    )


def replace_random_words(text, seed, num_edits):
    """Replace randomly chosen words with new tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def words_of(text):
    """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from literal rows and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    ).coalesce(3)


def with_clashing_columns(df):
    """Add columns that collide with internal column names. Operators must not read them or fail because of them."""
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def read_sample_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as tuples, without using Spark."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(
        zip(*(arrow_table[column].to_pylist() for column in columns), strict=True)
    )


def sort_rows(rows):
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
