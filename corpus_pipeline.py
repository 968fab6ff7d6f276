"""From a raw corpus to packed training sequences, in stages that can each be rerun.

Every stage takes (spark, docs, folder) and works on all that the stage before
it kept. run() writes each stage's result as Parquet and reads it again, so a
stage starts from a table that no lost executor can take away.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from spendlake.llm.common import read_benchmark, read_documents, read_labels, saved
from spendlake.llm.decontaminate import drop_contaminated
from spendlake.llm.line_dedup import drop_repeated_passages
from spendlake.llm.near_duplicates import keep_first_of_group
from spendlake.llm.packing import pack_documents, piece_digests
from spendlake.llm.quality_classifier import drop_rejected


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Low-quality and toxic documents go."""
    return drop_rejected(docs, read_labels(spark, folder))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that earlier documents hold are cut out of the text."""
    return drop_repeated_passages(docs)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the lowest id stays."""
    return keep_first_of_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that quote benchmark items go."""
    return drop_contaminated(docs, read_benchmark(spark, folder))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining texts as pieces of 2048-token sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return piece_digests(pack_documents(docs, tokenizer))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_passages),
    ("near-duplicate removal", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
