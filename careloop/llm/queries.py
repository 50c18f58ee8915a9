"""Queries that apply the corpus operators to a directory of Parquet tables, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from careloop.llm.bpe import BytePairCodec
from careloop.llm.jaccard import near_duplicate_classes
from careloop.llm.neighbours import nearest_neighbours
from careloop.llm.packing import split_into_pieces, pack_pieces
from careloop.llm.pages import extract_main_text
from careloop.llm.pii import PATTERN_KINDS, default_model
from careloop.llm.quality import QualityModel, fit_quality_model
from careloop.llm.repeats import deduplicate_text_units
from careloop.llm.tokenizing import packed_token_ids, resolve_tokenizer_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
CONTEXT_LENGTH = 2048


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, source_dir, "documents")
    model = train_quality_model(documents, read_table(spark, source_dir, "labels"))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, holding out a third of the labels for evaluation."""
    return fit_quality_model(documents, labels.where(~_is_held_out()))


def token_round_trips(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec.from_file(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    encoded = read_table(spark, source_dir, "documents").select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def deduplicated_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and report the spans removed from each document."""
    deduplicated = deduplicate_text_units(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "n_chars_removed",
        expr("aggregate(removed, 0L, (n, span) -> n + span.end - span.start)"),
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_layout(
        read_table(spark, source_dir, "documents"), tokenizer_dir
    )


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, split and pack documents, replacing each piece's token ids with a CRC32 checksum."""
    token_ids = packed_token_ids(
        "text",
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    pieces = split_into_pieces(
        documents.select("doc_id", token_ids.alias("ids")), CONTEXT_LENGTH
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        ),
        CONTEXT_LENGTH,
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each web page's main text and the id of the page it was compared with."""
    extracted = extract_main_text(read_table(spark, source_dir, "pages"))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "paired_page_id",
        "n_shared_lines",
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return near_duplicate_classes(read_table(spark, source_dir, "documents"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the fixed-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    detections = read_table(spark, source_dir, "documents").select(
        "doc_id", default_model().spans().alias("found")
    )
    return detections.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(serialize_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("found")).alias("spans"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
