"""From raw documents to packed training sequences, one written table a stage.

Each stage takes the documents that the one before it kept. All but the last
return the columns of `documents`; the last says where each document's tokens
lie in the training sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.line_dedup import clean_rows
from bourse.llm.mixing import sampled_documents
from bourse.llm.packing import pack_documents
from bourse.llm.quality_rules import passing_documents
from bourse.llm.simhash import near_duplicate_groups
from bourse.llm.storage import corpus_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a host that does."""
    return passing_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their site's boilerplate lines, with `n_chars` as it is now."""
    cleaned = F.col("row").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return clean_rows(docs).select(cleaned.alias("row")).select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows without an id stay; rows that share an id are one document and stay or go together.
    """
    groups = near_duplicate_groups(docs.where("doc_id is not null"))
    copies = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, docs["doc_id"] == copies["doc_id"], "left_anti")


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled towards tempered shares of source, language and topic; rare kinds may repeat."""
    return sampled_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each piece of the remaining documents with its place in a sequence of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the written result of the one before."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
