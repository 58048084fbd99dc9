"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_executed_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12 345 !?",
    "nul\x00inside and\x1cseparators\x85next\xa0line\u2028end",
    "İSTANBUL \u212aelvin STRASSE straße ÉCOLE école",
    "😀 😀😀 e\u0301 漢字かな 𝔘𝔫𝔦 \ufeffmark",
    "quotes ' \" ` \\ ${brace} %s",
]
# Finnish, Russian, Chinese and gibberish.
NON_ENGLISH_TEXTS = [
    "Hyvää huomenta, tämä teksti kertoo järvistä ja metsistä sekä pitkästä talvesta.",
    "Сегодня хорошая погода, и мы пойдём гулять в парк вместе с друзьями.",
    "今天天气很好，我们一起去公园散步，然后回家吃饭。",
    "xqzj kkwp vvbq zzxk qqjw pvkx",
]


def random_words(seed: object, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words deterministically from a seed."""
    rng = random.Random(str(seed))
    syllables = "ba de ki lo mu na pe ri so tu".split()
    return [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(n_words)
    ]


def table(spark: SparkSession, rows: Iterable[tuple], columns: str) -> DataFrame:
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns and one with a dot in its name, all set to the literal `extra`."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in ("odd.name", *column_names))
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as conn:
        for table_name in ("documents", "benchmark", "pages"):
            conn.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(conn.sql(query))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def assert_no_python_udfs_or_cross_joins(df: DataFrame) -> None:
    assert not re.findall(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(df)
    )
