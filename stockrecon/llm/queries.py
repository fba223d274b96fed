"""The corpus operators with production parameters over a folder of tables.

Each function reads whole tables below ``base`` and returns one row per document
(or piece), with digests in place of long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.llm import (
    bpe, exact_dedup, exact_search, line_dedup, manifest, packing, pii, quality_model, quality_rules, repeated_passages,
    sharding, simhash, vectors, whitening)


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def _utf8(text: Column) -> Column:
    return F.encode(F.coalesce(text, F.lit("")), "UTF-8")


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place every document in one of 24 shards: 3 regions of 2 racks of 4 shards.

    ``grown_shard`` is its place once a 25th shard has been added.
    """
    tree = sharding.shard_tree(3, 2, 4)
    docs = documents(spark, base).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(_utf8(F.col("text"))).alias("text_crc32"))
    return (sharding.assign_shards(docs, tree)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                    sharding.place(F.col("doc_id"), sharding.with_new_shard(tree)).alias("grown_shard")))


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """Measure every document's words, symbols and repetitions and judge its quality."""
    text = F.col("text")
    judged = quality_rules.judge(documents(spark, base))
    measured = judged.select(
        "doc_id", quality_rules.word_count(text).alias("n_words"), quality_rules.word_chars(text).alias("word_chars"),
        quality_rules.symbol_count(text).alias("n_symbols"), quality_rules.duplicate_lines(text).alias("n_dup_lines"),
        quality_rules.repeated_words(text).alias("n_repeat_words"), "rejected_by")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select("*", failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept")) \
        .drop("rejected_by")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint every document and name the group of near copies it belongs to."""
    found = simhash.near_duplicates(documents(spark, base), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Find every document's copies: the one that stays, and how many there are."""
    return exact_dedup.find_copies(documents(spark, base), carry=["doc_id"])


def token_round_trip(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode its tokens again; digests stand for both."""
    path = word_vocabulary(tokenizer_dir)
    encoded = bpe.encode(documents(spark, base), path, carry=["doc_id"])
    size = (F.octet_length("tokens") / 4).cast("long")
    sized = encoded.select("doc_id", size.alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), "tokens")
    decoded = bpe.decode(sized, path, carry=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document's tokens, with an end mark, into sequences of 4096 tokens."""
    pieces = text_pieces(documents(spark, base), tokenizer_dir, 4096)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack(digests, F.struct("doc_id", "piece"), 4096)


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Where each piece of each document goes, with its token ids as little-endian 32-bit integers."""
    return packing.pack(text_pieces(docs, tokenizer_dir, capacity, end_id), F.struct("doc_id", "piece"), capacity)


def text_pieces(docs: DataFrame, tokenizer_dir: str | None, capacity: int, end_id: int = 1) -> DataFrame:
    """The tokens of every document and an end mark, in pieces of at most ``capacity``."""
    encoded = bpe.encode(docs, word_vocabulary(tokenizer_dir), carry=["doc_id"])
    end = F.lit(end_id.to_bytes(4, "little"))
    ended = encoded.select("doc_id", F.concat("tokens", end).alias("tokens"))
    pieces = packing.cut_pieces(ended, F.octet_length("tokens") / 4, capacity)
    ids = F.substring("tokens", F.col("start").cast("int") * 4 + 1, F.col("length").cast("int") * 4)
    return pieces.select("doc_id", "piece", "start", "length", ids.alias("tokens"))


def pseudonymised_documents(spark: SparkSession, base: str, key: str = "demonstration key") -> DataFrame:
    """Every document with its personal values replaced; ``n_values`` counts them. Pass a secret key of your own."""
    return pii.pseudonymise(documents(spark, base).select("doc_id", "text"), key, count_col="n_values")


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line with at most one word changed."""
    return line_dedup.drop_repeated_lines(documents(spark, base).select("doc_id", "text"))


def documents_without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats earlier documents in stretches of 50 bytes, and a digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(documents(spark, base), threshold=50, carry=["doc_id"])
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score every document's quality with a model that learns from two thirds of the labels."""
    def held_out(doc_id: Column) -> Column:
        return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1

    docs = documents(spark, base)
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = quality_model.score(docs, quality_model.train(docs, labels), carry=["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Every document's proof that it belongs to the dataset, tried on the document itself.

    The trial takes line breaks out of about half of the documents first, so those that
    hold any must fail it.
    """
    def leaf(text: Column) -> Column:
        return manifest.leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)

    chosen = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 2 == 0
    tampered = F.when(chosen, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = documents(spark, base).select("doc_id", "source", leaf(F.col("text")).alias("leaf"), leaf(tampered).alias("tried"))
    folded = manifest.fold(F.col("tried"), F.col("proof"))
    return (manifest.with_proofs(leaves, "source", "doc_id")
            .select("doc_id", "leaf", "subroot", "root", manifest.digest(manifest.siblings(F.col("proof"))).alias("proof_sha256"),
                    folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 5 embeddings with the highest inner product for every fiftieth one, out of all others."""
    rows = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding")
    return exact_search.top_k(rows, rows.where("vec_id % 50 = 0"), k=5, scale=256)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's 16 strongest components, uncorrelated and of unit variance over the distinct embeddings.

    ``deviation`` is the squared distance from the mean, times the square of ``n``: a whole
    number, or null where it exceeds 64 bits.
    """
    rows = vectors.integer_vectors(spark.read.parquet(f"{base}/embeddings.parquet"), "vec_id", "embedding", 64, 1_000_000)
    model = whitening.fit(rows, components=16)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    n, zero = F.lit(model.n).cast("long"), F.lit(0).cast("long")
    away = F.zip_with("vector", F.lit(model.sums).cast("array<bigint>"), lambda x, total: F.try_subtract(
        F.try_multiply(n, F.coalesce(x, zero)), total))
    deviation = F.aggregate(away, zero, lambda sum_, x: F.try_add(sum_, F.try_multiply(x, x)))
    # The deviation travels as part of the id, so that no join is needed.
    whitened = whitening.whiten(rows.select(F.struct("id", deviation.alias("deviation")).alias("id"), "vector"), model)
    shares = F.lit(model.explained).cast("array<double>")
    return whitened.select("id.*", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).cast("int").alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(shares, "place").alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def word_vocabulary(tokenizer_dir: str | None) -> str:
    """The word-level vocabulary in ``tokenizer_dir``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
