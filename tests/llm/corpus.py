"""Small text tables for tests. All texts, pages, URLs and chat turns are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lanetally.runtime import create_small_df
from tests.compare import assert_same_rows, run_sql

_LONG, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": _LONG,
            "text": _TEXT,
            "lang": _TEXT,
            "source": _TEXT,
            "n_chars": _LONG,
        }
    ),
    "labels": pa.schema({"doc_id": _LONG, "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": _LONG, "text": _TEXT}),
    "pages": pa.schema({"page_id": _LONG, "url": _TEXT, "html": _TEXT}),
    "conversations": pa.schema(
        {"conv_id": _LONG, "turn": _LONG, "role": _TEXT, "text": _TEXT}
    ),
}

# Deliberately corrupted or unusual texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "?!",
    "a\x00b \x00 c d e\x85f",
    "\U0001f600\U0001f600 ÉCOLE école İstanbul ß \u017f K K",
    "line\r\nline\r\nline\n\n \nline",
    "again " * 40,
    "y" * 3000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts with different seeds share no word 5-gram."""
    rng = random.Random(seed)
    syllables = ["ta", "re", "mi", "on", "sel", "ku", "da", "ven", "lo", "ith"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def make_texts_df(spark, texts):
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def write(output_dir, **tables) -> str:
    """Write every table as Parquet, empty if not given. Rows are tuples that may omit trailing columns."""
    Path(output_dir).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(output_dir) / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables() -> dict:
    items = [
        generate_text(900, 25),
        generate_text(901, 10),
        "Short, ODD item",
        "again again",
        "é",
        "...",
        "",
        None,
    ]
    notices = [
        "under the MIT\nlicense",
        "CC-BY-NC cc by nc",
        "Apache License, Version 2.0",
        "cc by ncx",
        "the mit",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 5 + 7 * seed) for seed in range(30)),
    ]
    texts += [
        f"{generate_text(50 + n, n)} {inserted} {generate_text(70 + n, 3 - n)}"
        for n, inserted in enumerate(items[:5] + notices)
    ]
    texts += [
        items[0].upper(),
        " ".join(items[0].split()[3:12]),
        "under the",
        "mit license",
        texts[20],
        texts[20] * 3,
    ]
    urls = [
        None,
        "",
        "example.org/es/1",
        "HTTP://WWW.Example.ORG/es/x",
        "https://example.org",
        "a://org/",
        "://",
    ]
    urls += [
        "http://notexample.org/es/1",
        "http://example.org/EN/1",
        "http://x.com/de",
        "http://x.com/de/?q=/fr/",
    ]
    urls += [
        "http://x.com?u=http://y.org/",
        "http://example.org:80/es/",
        "http://É.com/fr/é\n#/de/",
        "http://a.net/",
    ]
    urls += [f"https://site{n % 3}.example.org/en/{n}" for n in range(30)]
    return {
        "documents": [
            (n, t, ["xx", "yy", None][n % 3], ["a", "Z", "é", None][n % 4])
            for n, t in enumerate(texts)
        ],
        "labels": [(n, [1, 1, 0, None][n % 4]) for n in range(len(texts) + 5)],
        "benchmark": [
            *enumerate(items, start=8),
            (8, items[0]),
            (9, items[2]),
            (None, items[1]),
            (100, items[0]),
        ],
        "pages": [
            (n, url, f"<p>{generate_text(n, 20)}</p>" if n % 5 else None)
            for n, url in enumerate(urls)
        ],
        "conversations": [
            (n % 3, n // 4 or None, ["user", "assistant", None][n % 3], t)
            for n, t in enumerate(texts)
        ],
    }


def assert_columns_match_sql(df, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert_same_rows(df.select(*expected.column_names).toArrow(), expected)


def collect_ordered_by_id(df, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by the DataFrame's first column."""
    rows = sorted(df.collect(), key=lambda row: row[0])
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in rows
    ]
