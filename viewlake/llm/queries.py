"""Queries that run the operators on a data directory's full tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.llm import (
    chat,
    line_dedup,
    mixing,
    packing,
    quality,
    search,
    settings,
    simhash,
)
from viewlake.llm.corpus import sample_labelled_documents, null_to_empty, read_table
from viewlake.llm.sharding import write_shards
from viewlake.llm.tokenization import resolve_tokenizer_path
from viewlake.llm.toxicity import fit_toxicity
from viewlake.scratch import scratch_path


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text in the loss mask."""
    examples = chat.format_conversations(
        turns, resolve_tokenizer_path(settings.CHAT_TOKENIZER)
    )
    parsed = examples.withColumns(
        {
            "turns": chat.DEFAULT_TEMPLATE.parse(F.col("formatted")),
            "loss": chat.extract_loss_text(),
        }
    )
    newline = F.lit("\n")
    turn_texts = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turn_texts, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def fit_language_classifier(docs: DataFrame, data_dir: str) -> mixing.DomainClassifier:
    """Train a classifier for the target languages on documents marked high quality in `labels`."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    high_quality_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    domain_docs = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    examples = sample_labelled_documents(
        domain_docs, [high_quality_ids], settings.LANGUAGE_EXAMPLES
    )
    return mixing.fit_domain_classifier(examples, settings.LANGUAGE_WEIGHTS)


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document rates and copies for the target language mix at the same corpus size."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "text"
    )
    mixture = mixing.Mixture(settings.LANGUAGE_WEIGHTS)
    rates = mixing.compute_mixing_rates(
        docs, fit_language_classifier(docs, data_dir), mixture
    )
    posteriors = (
        F.zeroifnull(F.col("posteriors")[lang]).alias(f"posterior_{lang}")
        for lang in mixture.weights
    )
    return rates.select(
        "doc_id", "source", "lang", "n_tokens", *posteriors, "rate", "copies"
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write shuffled shards with equal row counts, and return each document's shard and slot."""
    docs = read_table(spark, data_dir, "documents")
    sharded = write_shards(
        docs, output or scratch_path(spark, "shards"), settings.NUM_SHARDS
    )
    text_bytes = null_to_empty("text").cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return line_dedup.dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, flagging those excluded from training as `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % settings.NUM_FOLDS == 0
    )
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    score = model.score(F.col("text")).alias("score")
    scored = docs.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces for packing, and add a checksum of each piece's token ids."""
    tokenizer = resolve_tokenizer_path(settings.PACKING_TOKENIZER)
    pieces = packing.split_into_pieces(
        docs, tokenizer, settings.SEQUENCE_TOKENS, settings.END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its sequence id and offset after packing."""
    pieces = document_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack(pieces.drop("ids"), settings.SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top-k neighbours of each query embedding by inner product, excluding itself."""
    vector = search.quantize(F.col("embedding"), settings.VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(F.col("vec_id") % settings.QUERY_STRIDE == 0).toDF(
        "query_id", "vector"
    )
    return search.top_k(queries, vectors, settings.NUM_NEIGHBOURS, skip_own_id=True)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using corpus-wide references."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = quality.evaluate_quality(docs, quality.fit_references(docs))
    return evaluated.select("doc_id", *quality.METRIC_COLUMNS, *quality.VERDICT_COLUMNS)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        shingle_words=settings.SHINGLE_WORDS,
        max_distance=settings.MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
