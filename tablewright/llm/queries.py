"""Ready-made jobs over the tables ``documents`` and ``pages`` of a folder.

Each takes a Spark session and the folder, runs one operator over the whole table with its
production settings and returns ids with counts, digests or verdicts instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm import exact, html, language, mixing, near, packing, phrases, pieces, quality, scoring, search, secrets, warc
from tablewright.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file() -> str:
    """The tokenizer for packing, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, laid out as a reader sees it."""
    return html.page_texts(read_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those with a label."""
    return language.document_languages(read_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a language model of the corpus."""
    return scoring.document_scores(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return near.near_groups(read_table(spark, folder, "documents"), words_each=4, percent=85)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the line rules keep it."""
    return quality.judged_documents(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of sources at target weights takes."""
    return mixing.mixed_sizes(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4,096 tokens."""
    return packing.packed_sequences(read_table(spark, folder, "documents"), tokenizer_file())


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of passwords, keys and tokens in every document."""
    return secrets.found_secrets(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact.exact_copies(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it reads back from web archives that store equal payloads once."""
    return warc.archived_pages(read_table(spark, folder, "pages"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is encoded in SentencePiece ids, and what they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return pieces.round_trips(read_table(spark, folder, "documents"), model)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find items that leaked into them."""
    return search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Word pairs and triples of each language that belong together."""
    return phrases.collocations(read_table(spark, folder, "documents"))
