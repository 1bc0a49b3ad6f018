"""Readers for the Parquet tables of a text corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Corpus:
    """Lazy access to the ``<name>.parquet`` tables in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def version(self, *names: str) -> str:
        """Fingerprint the named tables from file metadata only. Adding, removing or rewriting a file changes it."""
        paths = [self._path(name) for name in names]
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return str(
            files.agg(
                F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        )

    @property
    def documents(self) -> DataFrame:
        """Text documents: ``doc_id, text, lang, source, n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) labels for a subset of the documents: ``doc_id, quality, toxic``."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Test questions and answers that must be excluded from training data: ``item_id, text``."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Web pages: ``page_id, url, html``."""
        return self._read("pages")

    @property
    def conversations(self) -> DataFrame:
        """Conversation turns: ``conv_id, turn, role, text``."""
        return self._read("conversations")
