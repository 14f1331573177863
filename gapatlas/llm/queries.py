"""Queries that run each corpus operator with its production settings on the tables in a folder.

The folder contains ``documents``, ``labels``, ``pages``, ``conversations`` and ``embeddings`` as
``<name>.parquet``. Each query reads only the tables it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, get, lit, size

from gapatlas.llm.chat import audit_conversations, format_conversations
from gapatlas.llm.clustering import cluster_vectors
from gapatlas.llm.documents import is_held_out
from gapatlas.llm.graded_examples import build_graded_examples
from gapatlas.llm.jaccard_join import find_jaccard_components
from gapatlas.llm.line_rules import LINE_RULES, clean_lines
from gapatlas.llm.mixing import MixConfig, compute_mix_decisions
from gapatlas.llm.packing import pack_documents
from gapatlas.llm.quality_model import QualityModel, fit_quality_model, grade_documents
from gapatlas.llm.simhash import find_simhash_components
from gapatlas.llm.token_counts import count_tokens
from gapatlas.llm.tokenizer import TokenizerFile
from gapatlas.llm.top_k import top_k_search
from gapatlas.llm.toxicity import fit_toxicity, score_toxicity
from gapatlas.llm.url_filter import filter_urls
from gapatlas.llm.vectors import quantize
from gapatlas.llm.whitening import fit_whitening, whiten, clip_vector
from gapatlas.sources.scratch import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
SOURCE_MIX = MixConfig(weights=(5, 2, 1), budget=1.0, max_copies=3)

# URL rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# The rating scale, from worst to best.
JUNK, MOSTLY_JUNK, MOSTLY_PROSE, PROSE = GRADES = (0, 1, 2, 3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fit_quality_model_from_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model on texts labelled as junk or prose, plus synthetic mixtures of the two."""
    examples = build_graded_examples(docs, labels, top_grade=PROSE)
    return fit_quality_model(examples, examples, GRADES)


def piece_records(pieces: DataFrame) -> DataFrame:
    """Select each packed piece's boundary metadata, the CRC32 checksum of its token ids, and the ids themselves."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_name: str = TOKENIZER
) -> DataFrame:
    """Pack documents into training sequences and return the position of each piece."""
    docs = read_table(spark, folder, "documents")
    return piece_records(
        pack_documents(docs, TokenizerFile.load(tokenizer_name), SEQUENCE_LENGTH)
    ).drop("ids")


def url_verdicts(
    spark: SparkSession,
    folder: str,
    rules: tuple[tuple[str, str, str], ...] = URL_RULES,
) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page."""
    rules_df = spark.createDataFrame(
        list(rules), "host string, path string, verdict string"
    )
    return filter_urls(read_table(spark, folder, "pages"), rules_df)


def token_counts(
    spark: SparkSession,
    folder: str,
    cache_path: str | None = None,
    tokenizer_name: str = TOKENIZER,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the sequence length.

    If ``cache_path`` is not set, start with an empty cache.
    """
    docs = read_table(spark, folder, "documents")
    counts = count_tokens(
        docs, TokenizerFile.load(tokenizer_name), cache_path or new_scratch_path(spark)
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a grammar model trained without the labels of the 20% holdout set."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected grade and ``P(grade >= MOSTLY_PROSE)``. Training excludes the 20% holdout set."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model_from_labels(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    return grade_documents(docs, model, min_grade=MOSTLY_PROSE).withColumn(
        "held_out", is_held_out()
    )


def chat_audit(turns: DataFrame, tokenizer_name: str = TOKENIZER) -> DataFrame:
    """Format conversations for training, then hash the turns and the training target text decoded from the token ids."""
    tokenizer = TokenizerFile.load(tokenizer_name)
    return audit_conversations(format_conversations(turns, tokenizer), tokenizer)


def source_mix(
    spark: SparkSession, folder: str, config: MixConfig = SOURCE_MIX
) -> DataFrame:
    """Return the number of words sampled from each document for the source mix."""
    return compute_mix_decisions(read_table(spark, folder, "documents"), config)


def line_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, counts of removed lines and characters, and whether it is kept."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    removal_cols = (*(f"n_{rule}_lines" for rule in LINE_RULES), "lost_chars")
    cleaned = clean_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", *metric_cols, "base_failed", "kept", *removal_cols)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.85 on four-word shingles."""
    return find_jaccard_components(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def fingerprint_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its cluster, linking pairs within Hamming distance 2."""
    components = find_simhash_components(
        read_table(spark, folder, "documents"), shingle_words=3, radius=2
    )
    return components.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def _read_quantized_embeddings(
    spark: SparkSession, folder: str, scale: int, offset: int = 0
) -> DataFrame:
    vector = quantize(col("embedding"), scale, offset)
    return read_table(spark, folder, "embeddings").select(
        "vec_id", vector.alias("vector")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five other embeddings by quantized inner product for each one whose id is a multiple of 50."""
    vectors = _read_quantized_embeddings(spark, folder, scale=256)
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings (k=40, five iterations) and return assignments, distances, inertias and centroid hashes."""
    clustering = cluster_vectors(
        _read_quantized_embeddings(spark, folder, scale=256), k=40, rounds=5, seed=2
    )
    digest_expr = (
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256"
    )
    clusters = clustering.clusters.selectExpr(
        "cluster", "cluster_inertia", "inertia", digest_expr
    )
    return clustering.assignments.join(broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def whitened_embeddings(
    spark: SparkSession, folder: str, offset: int = 1_000_000
) -> DataFrame:
    """Return whitened values and fit statistics, with one row per embedding for each of the top 16 components.

    Finite values too large to quantize to an integer are clipped to the range whitening supports (``clip_vector``).
    """
    vector = quantize(clip_vector(col("embedding"), scale=64), scale=64, offset=offset)
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    model = fit_whitening(vectors, n_components=16, fill=offset)
    exploded = whiten(vectors, model).selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    )
    return exploded.select(
        "vec_id",
        expr("place + 1 AS component"),
        lit(model.mean.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )
