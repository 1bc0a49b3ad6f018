"""Corpus pipeline from raw documents to token records: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns, regardless of their names. Texts are
never truncated, and empty input produces empty output.
"""

import argparse
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.corpus import Corpus
from shelfcast.llm.decontamination import (
    WINDOW_WORDS,
    build_benchmark_automaton,
    drop_contaminated,
)
from shelfcast.llm.jaccard_join import SHINGLE_WORDS, THRESHOLD, drop_near_duplicates
from shelfcast.llm.jobs import SOURCE_WEIGHTS, fit_quality_model, store_tokens
from shelfcast.llm.mixing import assign_cyclic_weights, mix_sources
from shelfcast.llm.quality_classifier import KEEP_THRESHOLD, drop_low_quality
from shelfcast.llm.rows import MAX_LABELLED, SESSION_SETTINGS
from shelfcast.llm.text import word_count
from shelfcast.llm.tokenizer import TokenizerFile
from shelfcast.scratch import scratch_scope
from shelfcast.session import build_session
from shelfcast.sources.tables import Outputs

# Per-stage parameters. Changing an entry invalidates that stage's persisted output.
PARAMETERS = {
    "quality": {"max_labelled": MAX_LABELLED, "threshold": KEEP_THRESHOLD},
    "near_duplicates": {"width": SHINGLE_WORDS, "threshold": THRESHOLD},
    "decontamination": {"width": WINDOW_WORDS},
    "mixing": {"weights": SOURCE_WEIGHTS},
}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null text is treated as empty, and documents without a source are scored on their text alone.
    Duplicate rows are either all kept or all dropped.
    """
    model = fit_quality_model(
        Corpus(spark, sf_dir), PARAMETERS["quality"]["max_labelled"]
    )
    return drop_low_quality(
        docs, model, F.col("source"), F.col("lang"), PARAMETERS["quality"]["threshold"]
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null ids sort last, duplicate rows are kept once, and texts with no words do not form a cluster.
    """
    return drop_near_duplicates(docs, **PARAMETERS["near_duplicates"])


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    automaton = build_benchmark_automaton(
        Corpus(spark, sf_dir).benchmark, **PARAMETERS["decontamination"]
    )
    return drop_contaminated(docs, automaton)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that per-source word counts follow the source weights.

    Upsampled rows keep their id. Null counts as a separate source, and duplicate rows are sampled together.
    """
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, PARAMETERS["mixing"]["weights"]),
        word_count("text"),
    )


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one token record per row and return ``doc_id, start, n_tokens, ids_crc32`` read back from the output.

    Null or empty text is encoded as just the EOS token, and rows with a null id sort last.
    """
    return store_tokens(docs, output_dir)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_records", encode),
]


def _stage_fingerprint(name: str, upstream_version: str) -> str:
    """Hash a stage's dependencies: the upstream version, its parameters and, if used, the tokenizer version."""
    tokenizer_version = (
        TokenizerFile.load().version if name == "token_records" else None
    )
    return hashlib.sha256(
        repr((upstream_version, PARAMETERS.get(name), tokenizer_version)).encode()
    ).hexdigest()[:32]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written to Parquet under the stage name and read back by the next stage,
    and its intermediate tables are cleaned up. Rerunning with the same ``output_dir`` resumes after
    the last completed stage; token records are written to its ``tokens/`` subdirectory. Each table
    records a fingerprint of its dependencies, so changing the inputs triggers a full rebuild, while
    changing parameters or the tokenizer rebuilds the affected stage and everything downstream.
    """
    corpus = Corpus(spark, sf_dir)
    outputs = Outputs(spark, output_dir)
    docs = corpus.documents
    upstream_version = corpus.version("documents", "labels", "benchmark")
    for name, stage in STAGES:
        table = outputs.table(name)
        fingerprint = _stage_fingerprint(name, upstream_version)
        if not table.exists() or f".from-{fingerprint}-as-" not in table.writes()[-1]:
            extra_args = [outputs.folder] if stage is encode else []
            with scratch_scope(spark):
                table.overwrite(
                    stage(spark, docs, sf_dir, *extra_args),
                    f"from-{fingerprint}-as-{uuid.uuid4().hex}",
                )
        docs = table.read()
        upstream_version = table.writes()[-1].rpartition("-as-")[2]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="folder of the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' tables and the token records",
    )
    options = parser.parse_args()
    run(build_session(SESSION_SETTINGS), options.input, options.output).agg(
        F.count("*"), F.sum("n_tokens")
    ).show()
