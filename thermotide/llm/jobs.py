"""Jobs over the text tables, one function per query taking ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``pages`` and ``embeddings`` as
``<table>.parquet``.  Every job reads its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide.config import new_run_dir
from thermotide.llm import (
    byte_bpe,
    exact_copies,
    language_id,
    packing,
    quality_rules,
    shards,
    simhash,
    token_counts,
    url_rules,
    vector_links,
    warc,
)
from thermotide.llm.vocabulary import ship_file, tokenizer_file

URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"
SHARDS = 40
SEQUENCE_LENGTH = 4096
END_ID = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    judged = url_rules.judge_urls(pages, rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of word pieces in every document, to budget training runs."""
    model = ship_file(spark, tokenizer_file("piece_bpe_32k.model"))
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", token_counts.token_count(F.col("text"), model).alias("n_tokens"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of the ids and of the decoded bytes."""
    ranks = ship_file(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = _table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode(F.col("ids"), ranks))
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its equals stays."""
    text = exact_copies.normalised(F.col("text"))
    docs = _table(spark, data_dir, "documents").select("doc_id", text.alias("text"))
    docs = docs.withColumn("text_sha256", F.sha2("text", 256))
    return exact_copies.mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of the same label."""
    return vector_links.near_vectors(_table(spark, data_dir, "embeddings"))


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from learning: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def send_small_batches(spark: SparkSession) -> None:
    """Send 1,000 rows at a time to Python workers, since texts are long; a number set by the user stays."""
    if spark.conf.get(ROWS_AT_ONCE) == "10000":  # Spark's default.
        spark.conf.set(ROWS_AT_ONCE, "1000")


def learned_model(spark: SparkSession, docs: DataFrame):
    """A language model of the documents that are not held out, for every executor."""
    send_small_batches(spark)
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        tokens = token_counts.model_tokens(file.read())
    return spark.sparkContext.broadcast(language_id.learn_languages(docs.where(~held_out()), tokens))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model learned from four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    model = learned_model(spark, docs)
    return docs.select(
        "doc_id", held_out().alias("held_out"), language_id.predicted(F.col("text"), model).alias("language")
    ).select("doc_id", "held_out", "language.*")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into shards that each match the mixture of sources."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = _table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return shards.stratified_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into full training sequences of neighbouring texts."""
    pieces = packed(spark, _table(spark, data_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    return packing.pack(docs, ship_file(spark, tokenizer_file("word_bpe_49k.json")), END_ID, SEQUENCE_LENGTH)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints nearly agree."""
    docs = simhash.with_fingerprint(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    grouped = simhash.near_copies(docs)
    return grouped.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, normalise these, and read every record back."""
    folder = new_run_dir(spark, "archives")
    warc.write_archives(warc.warc_records(_table(spark, data_dir, "pages")), f"{folder}/streams")
    records = warc.read_records(warc.normalise_archives(spark, f"{folder}/streams", f"{folder}/members"))

    def page(urn: str):
        return F.regexp_extract(urn, r"(-?\d+)$", 1).try_cast("bigint")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def document_quality(spark: SparkSession, data_dir: str, policy: str = "standard") -> DataFrame:
    """Measurements of every document, and whether it passes the base rules and those of ``policy``."""
    ledger = quality_rules.rule_ledger(_table(spark, data_dir, "documents"))
    base = quality_rules.passes("base")
    return ledger.select("*", (~base).alias("base_failed"), (base & quality_rules.passes(policy)).alias("kept"))
