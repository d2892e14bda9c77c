"""From raw documents to training sequences: filter, de-duplicate, mix and pack a corpus.

Every stage reads what the one before it kept and writes its result as a table in the
shared scratch folder, so a run can lose executors and go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.llm.common import read_table, saved
from demandcast.llm.mixing import mixed_rows
from demandcast.llm.near_duplicates import one_of_each_group
from demandcast.llm.packing import pack, token_pieces, tokenizer_path
from demandcast.llm.repeats import cut_repeats
from demandcast.llm.toxicity import clean_documents, fit_toxicity

#: Bytes of a repeated passage that is cut. Fifty words take about 300; one stretch in seventy, of very short words,
#: takes less and stays. A lower limit would also cut shorter passages out of clean documents.
PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones doesn't call toxic."""
    return clean_documents(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages that occur more than once in the corpus."""
    return cut_repeats(docs, PASSAGE_BYTES)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as target weights of their sources ask for."""
    return mixed_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 1024 tokens."""
    return pack(token_pieces(docs, tokenizer_path()), docs.count())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
