"""Jobs that run each text operator on a directory of tables and return a compact report per document or page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.alignment import TokenizerPair
from shelfcast.llm.chat import format_chats
from shelfcast.llm.corpus import Corpus
from shelfcast.llm.decontamination import build_benchmark_automaton, mark_contamination
from shelfcast.llm.fault_model import FaultModel, fit_fault_model
from shelfcast.llm.jaccard_join import find_near_duplicate_groups
from shelfcast.llm.line_dedup import drop_repeated_lines
from shelfcast.llm.mixing import allocate_copies, assign_cyclic_weights
from shelfcast.llm.page_archive import archive_pages, list_archived_pages
from shelfcast.llm.prefix_trie import build_prefix_trie
from shelfcast.llm.quality_classifier import score_quality, extract_url_site
from shelfcast.llm.quality_rules import apply_rules, learn_rules
from shelfcast.llm.rows import MAX_LABELLED, stored
from shelfcast.llm.text import word_count
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.token_links import alignment_report
from shelfcast.llm.token_records import read_token_records, write_token_records
from shelfcast.llm.tokenizer import TokenizerFile
from shelfcast.llm.url_filter import build_url_index, classify_urls, read_rule_lists
from shelfcast.operators.frames import literal_dataframe
from shelfcast.sources.tables import Outputs

# Context length: documents with more tokens do not fit in one training sequence.
CONTEXT_TOKENS = 1024

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# URL filter rules as (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Tokenizer to align with the default tokenizer.
OTHER_TOKENIZER_FILE = "piece_bpe_32k.model"

_MARKUP = r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*>"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    corpus = Corpus(spark, data_dir)
    marked = mark_contamination(
        corpus.documents, build_benchmark_automaton(corpus.benchmark)
    )
    return marked.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def fit_quality_model(corpus: Corpus, max_labelled: int = MAX_LABELLED) -> FaultModel:
    """Train a classifier on the corpus's junk and toxicity labels."""
    labels = corpus.labels.select(
        "doc_id",
        (F.col("quality") == 0).alias("junk"),
        (F.col("toxic") == 1).alias("toxic"),
    )
    return fit_fault_model(corpus.documents, labels, max_labelled)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is neither junk nor toxic.

    Documents have no URL, so the source is used as the host and the language as the path.
    """
    corpus = Corpus(spark, data_dir)
    scores = score_quality(
        corpus.documents, fit_quality_model(corpus), F.col("source"), F.col("lang")
    )
    probabilities = [
        F.round(f"faults.{name}", 6).alias(f"{name}_chance")
        for name in ("junk", "toxic")
    ]
    return scores.select(
        "doc_id", *probabilities, "host_quality", "path_quality", "quality", "kept"
    )


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page's text as in ``document_quality``, using the host and first path segment of its URL."""
    corpus = Corpus(spark, data_dir)
    pages = corpus.pages.withColumn(
        "text", F.regexp_replace(F.regexp_replace("html", _MARKUP, " "), " +", " ")
    )
    scores = score_quality(
        pages, fit_quality_model(corpus), *extract_url_site("url"), id_col="page_id"
    )
    return scores.drop("faults").withColumnRenamed("doc_id", "page_id")


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add new pages to the WARC files under ``pages/`` in the output directory, and list all archived pages."""
    archive_dir = Outputs(spark, output_dir).path("pages")
    archive_pages(Corpus(spark, data_dir).pages, archive_dir)
    return list_archived_pages(spark, archive_dir)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier documents, and hash the remaining text."""
    return drop_repeated_lines(Corpus(spark, data_dir).documents).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("bigint").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document. Runs with the same output directory share a cache."""
    cache_dir = Outputs(spark, output_dir).path("token_counts")
    counts = count_tokens(
        Corpus(spark, data_dir).documents, TokenizerFile.load(tokenizer_path), cache_dir
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def store_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_path: str | None = None
) -> DataFrame:
    """Write ``docs`` to ``tokens/`` in the output directory, and read back each record's offset and checksum."""
    tokens_dir = Outputs(docs.sparkSession, output_dir).path("tokens")
    write_token_records(docs, tokens_dir, TokenizerFile.load(tokenizer_path))
    records = read_token_records(docs.sparkSession, tokens_dir, packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as binary token records; see ``store_tokens``."""
    return store_tokens(Corpus(spark, data_dir).documents, output_dir, tokenizer_path)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, and whether and why the base or learned rules reject it."""
    corpus = Corpus(spark, data_dir)
    rules = learn_rules(
        corpus.documents,
        corpus.labels.select("doc_id", (F.col("quality") == 0).alias("bad")),
    )
    report_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
    ]
    return apply_rules(corpus.documents, rules).select(
        "doc_id", *[f"quality.{name}" for name in report_fields]
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's turns."""
    return format_chats(Corpus(spark, data_dir).conversations)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document, including repeats, when mixing by ``SOURCE_WEIGHTS``."""
    documents = Corpus(spark, data_dir).documents
    sizes = stored(
        documents.select("doc_id", "source", word_count("text").alias("size")),
        "word-counts",
    )
    mix = allocate_copies(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), F.col("size")
    )
    sampled_words = (F.col("size") * F.col("mix.copies")).alias("taken")
    return mix.select(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.target",
        sampled_words,
        "source",
        "mix.copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        Corpus(spark, data_dir).documents, width=3, threshold=0.9
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix, with the words saved by sharing it and its continuations."""
    nodes, _ = build_prefix_trie(Corpus(spark, data_dir).conversations)
    return nodes


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    block_list: str | None = None,
) -> DataFrame:
    """Return each page's verdict and matching rule from ``URL_RULES`` and any block list. Unmatched pages are allowed."""
    rules = literal_dataframe(
        spark,
        [
            dict(zip(("host", "path", "verdict"), rule, strict=True))
            for rule in URL_RULES
        ],
    )
    if block_list:
        rules = rules.union(read_rule_lists(spark, block_list))
    index = build_url_index(rules, Outputs(spark, output_dir).path("url_index"))
    return classify_urls(Corpus(spark, data_dir).pages, index).select(
        "page_id", "url_filter.*"
    )


def token_alignment(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    other_tokenizer_path: str | None = None,
) -> DataFrame:
    """Report how each document's tokens align across two tokenizers, and how common its links are in the corpus."""
    tokenizer_files = TokenizerFile.load(tokenizer_path), TokenizerFile.load(
        other_tokenizer_path, OTHER_TOKENIZER_FILE
    )
    return alignment_report(
        Corpus(spark, data_dir).documents, TokenizerPair.of(*tokenizer_files)
    )
