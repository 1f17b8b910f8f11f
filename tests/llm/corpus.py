"""Small test corpora. All texts are synthetic."""

import random
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtide.llm.tokenizing import resolve_tokenizer_path

BYTE_BPE = resolve_tokenizer_path("byte_bpe_50k.json")
WORD_BPE = resolve_tokenizer_path("word_bpe_49k.json")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "7",
    "x",
    "\x00\x1f\x7f",
    "İstanbul ΟΔΟΣ Straße e\u0301 \u0301",
    "中文没有空格，但是有标点。",
    "😀😀 👩\u200d👩\u200d👧 ok",
    "it's  two\u00a0 spaces\u2003 ,and.\n\n\nlines ",
    "a  <|endoftext|> b<|startoftext|>.<|endoftext|",
]

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id key count start stop length ids words hashes digest group band bucket size item_id features"
    " probability prediction label n_tokens n_words n_bytes pool kept component_id findings row"
).split()


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a reproducible string of random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_text_df(
    spark: SparkSession, rows, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Create a DataFrame from (id, text) rows."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({id_col: ids, text_col: texts}))


def make_edge_case_rows(*texts: str) -> list[tuple]:
    """Build rows from `texts` and the edge cases, plus a duplicate row, duplicate id and null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (rows[0][0], random_text(901, 30)),
        (None, random_text(902, 30)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns or require quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


@cache
def _load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def reference_token_ids(path: str, text: str | None) -> list[int]:
    """Return token ids for the full text, encoded directly with the `tokenizers` library."""
    return _load_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
