"""Training data pipeline: clean, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. All but the last return the
``documents`` columns, recomputing ``n_chars`` if they modify the text. From the mixing stage on, rows also have a
``slot`` and a ``position``: sorted by these, every contiguous range of the output follows the target source proportions.

Run with ``python corpus_pipeline.py CORPUS OUTPUT``. A restarted run skips completed stages.
"""

from __future__ import annotations

import argparse
import hashlib
import logging
from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length

from crosswalk.llm.bpe import encode_and_decode
from crosswalk.llm.columns import sanitize_text
from crosswalk.llm.minhash import drop_near_duplicates
from crosswalk.llm.mixing import mix_sources
from crosswalk.llm.quality import judge_quality
from crosswalk.llm.queries import RANKS_FILE, MIX_CONFIG, read_table
from crosswalk.llm.substrings import remove_repeats
from crosswalk.llm.vocabulary import resolve_tokenizer_path
from crosswalk.session import build_session
from crosswalk.sources import files
from crosswalk.sources.scratch import short_lived_staging, stage
from crosswalk.sources.tables import get_table_path

log = logging.getLogger(__name__)

# Stages read only these input columns, so extra columns are dropped regardless of name. All are nullable, and an
# empty input produces an empty output at every stage.
COLUMNS = ["doc_id", "text", "lang", "source"]
TRAINING_ORDER_COLUMNS = ["slot", "position"]


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including documents with null or empty text.

    Each row is evaluated independently on its full text, so duplicate rows are either all kept or all dropped.
    """
    evaluated_df = judge_quality(docs.select(COLUMNS))
    return _to_document_schema(
        evaluated_df.filter("kept").withColumn("text", col("clean_text"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on the full text, keeping the document with the lowest id in each near-duplicate cluster.

    Null and empty texts form one cluster. Identical rows count as duplicates, and null ids sort last.
    """
    return drop_near_duplicates(docs.select(*COLUMNS, "n_chars"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all occurrences of duplicate substrings, and drop documents that lose all their words as a result.

    Null, empty and short texts are unchanged, and long texts are searched in full. No occurrence is kept, so no
    tie-breaking is needed. Duplicate rows match each other.
    """
    return _to_document_schema(
        remove_repeats(docs.select(COLUMNS)).filter(
            "n_removed = 0 OR n_removed < n_words"
        )
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to the target source proportions, and assign the training order.

    Upsampled copies keep their ``doc_id``. Null is a separate source, texts without words are dropped, and long texts are
    placed unsplit at their start position. Duplicate rows count separately, and ties in the shuffled order are broken by id.
    """
    return mix_sources(docs.select(*COLUMNS, "n_chars"), MIX_CONFIG).scheduled


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's full text as packed token ids (none for null text), and flag whether they round-trip.

    Training order columns are preserved, or set to null if absent. Duplicates share one encoding.
    """
    order_columns = (
        expr(name if name in docs.columns else "NULL").try_cast("long")
        for name in TRAINING_ORDER_COLUMNS
    )
    input_df = docs.select(*COLUMNS, *order_columns).toDF(
        *COLUMNS, *TRAINING_ORDER_COLUMNS
    )
    encoded_df = encode_and_decode(input_df, resolve_tokenizer_path(RANKS_FILE))
    round_trip = (col("decoded") == sanitize_text("text").cast("binary")).alias(
        "round_trip"
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trip,
        *TRAINING_ORDER_COLUMNS,
    )


STAGES = [
    ("quality_rules", clean),
    ("minhash_near_dedup", drop_copies),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet.

    Without ``output``, results are staged in the shared directory until the application ends. With it, they persist, and
    ``output/<stage>.json`` records each completed stage's directory and row count so that an interrupted run can resume.

    Raises:
        ValueError: ``output`` contains stages computed from different input files.
    """
    docs = read_table(spark, sf_dir, "documents")
    origin = output and _fingerprint_table(
        spark, get_table_path(sf_dir, "documents"), docs
    )
    for name, stage_fn in STAGES:
        compute = partial(stage_fn, spark, docs, sf_dir)
        docs = (
            _load_or_compute_stage(spark, compute, output, name, origin)
            if output
            else stage(compute())
        )
    return docs


def _fingerprint_table(spark: SparkSession, path: str, table: DataFrame) -> str:
    """Return a hash of the table's file names and total size."""
    return hashlib.sha256(
        repr(
            (sorted(table.inputFiles()), files.get_size_in_bytes(spark, [path]))
        ).encode()
    ).hexdigest()


def _load_or_compute_stage(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    output: str,
    name: str,
    origin: str,
) -> DataFrame:
    """Load a stage's result, computing it if needed. Each attempt writes a new directory, committed by its manifest."""
    manifest_path = f"{output}/{name}.json"
    if not files.exists(spark, manifest_path):
        attempt_dir = f"{name}/{uuid4().hex}"
        with short_lived_staging(spark):
            compute().write.parquet(f"{output}/{attempt_dir}")
        row_count = spark.read.parquet(f"{output}/{attempt_dir}").count()
        files.write_json_atomically(
            spark,
            manifest_path,
            {"folder": attempt_dir, "rows": row_count, "origin": origin},
        )
    manifest = files.read_json(spark, manifest_path)
    if manifest["origin"] != origin:
        raise ValueError(f"{output} was started on other documents; name a new output")
    log.info("%s: %d rows in %s/%s", name, manifest["rows"], output, manifest["folder"])
    return spark.read.parquet(f"{output}/{manifest['folder']}")


def _to_document_schema(rows: DataFrame) -> DataFrame:
    return rows.select(*COLUMNS, length("text").cast("long").alias("n_chars"))


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="where the stages' results are kept")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run(build_session("corpus pipeline"), args.corpus, args.output)


if __name__ == "__main__":
    main()
