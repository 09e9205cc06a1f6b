"""Small synthetic corpora, shared test helpers and reference implementations."""

import random
import re

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Leading and  double\tspaces \n\n and a line.\r\n",
    "it's we'll THEY'RE 3.14 1,000 <|endoftext|> a  <|endoftext|> b <s> </s>",
    "no break   em space line \x1c\x1d \x85 　wide \x00 nul ▁ mark",
    "Ünïcödé ΟΔΟΣ Σ İstanbul é ́e 漢字 かな 한글 😀👍🏽 مرحبا بالعالم",
]


def generate_text(seed, n_words, vocabulary=5000):
    """Generate a text of random words. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text, seed, n_replacements):
    """Replace ``n_replacements`` randomly chosen words with new, unique words."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, ids=None, clashing=(), **extra_columns):
    """Build a documents DataFrame. Each name in ``clashing`` adds a column holding that name, to test collisions."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns |= {name: [name] * len(texts) for name in clashing}
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return spark.createDataFrame(pa.table({"doc_id": ids, **string_columns})).coalesce(
        3
    )


def collect_rows(df):
    return df.toArrow().to_pylist()


def reference_connected_components(n_nodes, edges):
    """Label each node in ``range(n_nodes)`` with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
