"""Small test corpora. All text and personal data in them is synthetic."""

import random

import duckdb

from tests.helpers import collect_tuples

# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "text_hash",
    "rank",
    "label",
    "score",
    "words",
    "host",
    "key",
    "count",
    "_salt",
    "a.b",
)


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, adding the conflicting columns."""
    padded_rows = [
        (*row, "site")[:3] + ("extra",) * len(CONFLICTING_COLUMN_NAMES) for row in rows
    ]
    extra_columns_ddl = ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    schema = f"doc_id long, text string, source string, {extra_columns_ddl}"
    return spark.createDataFrame(
        spark.sparkContext.parallelize(padded_rows, num_partitions), schema
    )


def generate_text(seed, n_words, vocabulary=5000):
    """Generate random text of two- to four-syllable words, with punctuation and line breaks."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word_rng = random.Random(int(vocabulary ** rng.random()))
        syllables = word_rng.choices("ba ke lin mo su tér ñi the or and".split(), k=4)
        separator = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        words.append("".join(syllables[: word_rng.randint(2, 4)]) + separator)
    return "".join(words).strip()


def generate_overlapping_rows(seed, n_rows=60):
    """Generate exact and near duplicates, shared passages, and repetitive or empty texts with random IDs."""
    rng = random.Random(seed)
    passages = [
        generate_text(f"{seed}/{size}", size) for size in (4, 9, 19, 20, 21, 45, 120)
    ]
    texts = [
        None,
        "",
        " \n\t",
        "a",
        "a " * 300,
        "a " * 70,
        "ab ba " * 40,
        "é" * 90,
        "é" * 25,
    ]
    while len(texts) < n_rows:
        base_text = rng.choice(texts) or ""
        offset = rng.randint(0, len(base_text))
        segments = [
            generate_text(rng.random(), rng.randint(0, 30)),
            *rng.choices(passages, k=2),
        ]
        rng.shuffle(segments)
        near_duplicate = f"{base_text[:offset]}x{base_text[offset:]}"
        texts.append(
            rng.choice(
                [
                    base_text,
                    near_duplicate,
                    base_text[offset:],
                    *[" ".join(segments)] * 3,
                ]
            )
        )
    return list(
        zip(rng.sample(range(-n_rows, 10 * n_rows), n_rows), texts, strict=True)
    )


def assert_same_rows(actual, expected):
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)


def assert_matches_corpus_sql(df, folder, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert collect_tuples(df) == sorted(expected.fetchall())
