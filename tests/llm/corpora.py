"""Small test corpora. All texts, pages and vectors are synthetic."""

import random
from collections.abc import Iterable

import numpy as np

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it st ou ble tion".split(),
    "de": "sch ein ich ung der ge ver keit heit ber ach au ä ö ü ß pf tz ie zu".split(),
    "ru": "ст но то на ен ов ни ра во ко про ль ться ый ого при".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "  two  spaces ",
    "line\r\nbreaks\n\nand\ttabs",
    "<s> </s> <unk> <|endoftext|> <0x41>",
    "e\u0301 \u0301 ΟΔΟΣ İ ß \u00a0 \u3000 \u2581 x\u2581y",
    "nul\x00 and \x01 controls \x1c\x85",
    "日本語の文章には空白がありません。😀🧪",
    "12345 !!! ...",
]


def words(seed: int, count: int, lang: str = "en") -> list[str]:
    """Generate `count` synthetic words from the syllables of `lang`."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(seed: int, count: int, lang: str = "en") -> str:
    """Generate synthetic sentences with `count` words in total."""
    tokens = words(seed, count, lang)
    return " ".join(
        " ".join(tokens[n : n + 11]).capitalize() + "." for n in range(0, count, 11)
    )


def make_documents_df(spark, texts: Iterable[str | None], num_partitions: int = 3):
    """Create a (`doc_id`, `text`) DataFrame with sequential ids starting at 0."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.repartition(num_partitions)


def make_embeddings_df(spark, vectors: Iterable, element_type: str = "float"):
    """Create a (`vec_id`, `embedding`) DataFrame with sequential ids starting at 0."""
    rows = [
        (n, v.tolist() if isinstance(v, np.ndarray) else v)
        for n, v in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")


def with_conflicting_columns(df, *column_names: str):
    """Add dummy columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in column_names))


def collect_by_key(df, key: str) -> dict:
    """Collect rows into a dictionary indexed by `key`, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def brute_force_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, merging sets edge by edge."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
