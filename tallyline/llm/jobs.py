"""Jobs that run each operator over a full stored table, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.bpe import Tokenizer, encode
from tallyline.llm.html_extraction import extract_main_text
from tallyline.llm.mixing import mix_sources
from tallyline.llm.near_duplicates import find_duplicate_groups
from tallyline.llm.pii import find_pii
from tallyline.llm.pii_patterns import PATTERN_KINDS
from tallyline.llm.sharding import assign_shards
from tallyline.llm.similar_links import SimilarityConfig
from tallyline.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from tallyline.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from tallyline.llm.vector_search import quantize, top_inner_products
from tallyline.sources.tables import table_path
from tallyline.workspace import materialize_parquet

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Sources totalling at most this fraction of the weight can be exhausted without ending the mixture.
MIXING_TOLERANCE = 0.01


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by at least 85% Jaccard similarity over five-word shingles."""
    return find_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(threshold=0.85),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a stream that weights sources by the square root of their size."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tolerance=MIXING_TOLERANCE)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the pattern-matched spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against `URL_RULES`. URLs that match no rule are allowed."""
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of eight shards balanced by row count, with each document's size and checksum.

    Changing the shard count moves every shard boundary, so `grown_shard` is null.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(content).cast("bigint") + 1
    checksum = F.crc32(content)
    docs = read_corpus_table(spark, data_dir, "documents")
    entries = materialize_parquet(
        docs.select(
            "doc_id", "source", size.alias("size"), checksum.alias("text_crc32")
        )
    )
    return assign_shards(entries, 8).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = encode(
        read_corpus_table(spark, data_dir, "documents"),
        Tokenizer.from_file(),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, using a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.to_json("offending_sentences").alias("offending_sentences"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding, quantized to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", quantize(F.col("embedding"), 256))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, 5)
