"""Small test corpora and helpers. All texts, insults and addresses are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.sources.frames import from_rows

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = """row score predicted shard slot kept copies spans n_bytes text_hash id_hash fingerprint
    document ids hash start size ticket category rule verdict vector""".split()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa té vo zü ña".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice(["", "", "", "."])
        for _ in range(num_words)
    )


LONG_TEXT = generate_text("long", 40_000)

# Nulls, empty and long texts, duplicate rows, duplicate IDs, and texts differing only in whitespace.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, generate_text(5, 200)),
    (5, generate_text(5, 200)),
    (6, generate_text(6, 150)),
    (6, generate_text(7, 150)),
    (None, generate_text(8, 150)),
    (None, generate_text(9, 150)),
    (None, None),
    (9, generate_text(9, 150).replace(" ", " \r\n", 3)),
    (-10, LONG_TEXT),
    (11, f"{LONG_TEXT[:90_000]} changed {LONG_TEXT[90_000:]}"),
    (12, "日本語 🎮 e\u0301 \x00 İΣ\u00a0ΟΔΟΣ <|endoftext|> it's 1234"),
    (13, "ab" * 3000),
    (2**62, "x" * 5000 + "." * 2000),
]


def table(spark, rows, schema):
    """Build a multi-partition DataFrame with extra columns that expose column name collisions."""
    df = from_rows(spark, rows, StructType.fromDDL(schema))
    extra_columns = {
        name: F.lit("extra")
        for name in COLLIDING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns).coalesce(3)


def documents(spark, rows):
    return table(spark, rows, "doc_id long, text string")


def load_sample_documents(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"]) for row in rows]


def run_sql(data_dir, sql):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql).to_arrow_table()


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
