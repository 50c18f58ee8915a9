"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
corpus tables. All stages except the last preserve the input columns. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, struct

from careloop.llm.execution import settle
from careloop.llm.jaccard import drop_near_duplicates
from careloop.llm.pii import default_model
from careloop.llm.quality import keep_good_documents
from careloop.llm.queries import build_packing_layout, train_quality_model, read_table
from careloop.llm.repeats import deduplicate_text_units


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the classifier. Null text is scored as empty; without labels, all rows are kept."""
    return keep_good_documents(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id per cluster of near duplicates or duplicate rows. Blank texts are not clustered."""
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping the first occurrence, and drop documents left empty.

    Documents whose text was already null or empty are kept.
    """
    deduplicated_docs = deduplicate_text_units(
        docs.select(
            "doc_id", "text", struct(*_quote_non_text_columns(docs)).alias("others")
        )
    )
    filtered_docs = deduplicated_docs.where("text <> '' OR size(removed) = 0").select(
        "others.*", "text"
    )
    return _update_char_counts(filtered_docs.to(docs.schema.toNullable()))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders. No rows are dropped, and null text remains null."""
    return _update_char_counts(docs.withColumn("text", default_model().mask("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences, one row per piece. Null or empty text yields only an EOS token."""
    return build_packing_layout(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_text", cut_repeated_text),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to shared scratch space and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _quote_non_text_columns(docs: DataFrame) -> list[str]:
    return [f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"]


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after the text has changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )
