"""Small test corpora. All texts are synthetic, including the deliberately malformed ones."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "variant",
    "_facts0",
    "_variant0",
    "_record0",
    "_key0",
    "_part0",
    "_cut0",
    "word",
    "n",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    rng: random.Random, n_words: int, vocab_size: int = 5000, prefix: str = "w"
) -> str:
    return " ".join(f"{prefix}{rng.randrange(vocab_size)}" for _ in range(n_words))


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank, very long and non-ASCII texts, null, extreme and reused IDs, and duplicate rows."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c "),
        (9004, "One"),
        (9005, "  Ünï CÖDE\tİstanbul 漢字 😀\n\x00 \x1c end  "),
        (9006, generate_text(rng, 30_000, 10**6)),
        (9007, "x" * 5000 + " " + "é" * 1500),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9009, generate_text(rng, 60)),
        (9009, generate_text(rng, 60)),
        (None, generate_text(rng, 60)),
        (None, None),
        (-(2**62), "echo " * 200),
    ]


def create_documents_df(
    spark: SparkSession, rows: Sequence[Document], n_partitions: int = 3
) -> DataFrame:
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(n_partitions)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
