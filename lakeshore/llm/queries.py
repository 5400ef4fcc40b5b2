"""The corpus operators applied to whole tables of a folder, with their production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import run_dir

from . import filter_audit, inner_products, mixing, packing, piece_counts, piece_texts, quality, similar_texts, similar_vectors, token_files, toxicity, url_rules
from .common import held_out, labels_of, table
from .tokens import tokenizer_path

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


QUALITY_KEPT, TOXICITY_REJECTED = 0.3, 0.5


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt outside the held-out fifth."""
    scored = quality.score(table(spark, folder, "documents"), labels_of(spark, folder, "quality"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_KEPT).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt outside the held-out fifth."""
    scored = toxicity.score(table(spark, folder, "documents").select("doc_id", "text"), labels_of(spark, folder, "toxic"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXICITY_REJECTED).cast("int").alias("predicted"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and return a checksum of each as read back."""
    target = run_dir(spark, "token_files")
    token_files.write_token_files(table(spark, folder, "documents"), target, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in sequences of 1024 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 4096."""
    counts = piece_counts.count_tokens(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    mixed = mixing.mix(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_texts.join_similar(table(spark, folder, "documents"), size=3, percent=90)


def nearest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of largest inner product for every fiftieth vector, in whole 256ths."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long")))
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").cast("long"), whole.alias("vector"))
    return inner_products.largest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return similar_vectors.near_vectors(table(spark, folder, "embeddings"), cosine=0.9)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides on each page's URL."""
    return url_rules.judge(table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's sentence-piece ids and of the text that they decode to."""
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = piece_texts.encode_pieces(table(spark, folder, "documents").select("doc_id", "text"), model)
    digests = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"))
    return piece_texts.decode_pieces(digests, model).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language's documents, in all 120 orders."""
    failed = filter_audit.failed_filters(table(spark, folder, "documents").select("doc_id", "lang", "text"))
    marks = table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit(failed.join(marks, "doc_id", "left").withColumn("part", F.coalesce("lang", F.lit(""))))
