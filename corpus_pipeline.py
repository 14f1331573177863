"""Build packed training sequences from raw documents: filter by quality and toxicity, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output and the corpus directory. All stages except the
last preserve the input columns. Both filters are trained on the directory's ``documents`` and ``labels``
tables, so their models do not depend on what earlier stages removed. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from gapatlas.llm import queries
from gapatlas.llm.jaccard_join import drop_near_duplicates
from gapatlas.llm.mixing import mix_documents
from gapatlas.llm.packing import pack_documents
from gapatlas.llm.quality_model import drop_low_grades
from gapatlas.llm.tokenizer import TokenizerFile
from gapatlas.llm.toxicity import drop_toxic, fit_toxicity
from gapatlas.sources.scratch import new_scratch_path, scratch_scope


def _read_training_tables(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return queries.read_table(spark, sf_dir, "documents"), queries.read_table(
        spark, sf_dir, "labels"
    )


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely mostly junk or have no words. Each is scored independently on its full text."""
    model = queries.fit_quality_model_from_labels(*_read_training_tables(spark, sf_dir))
    return drop_low_grades(docs, model, min_grade=queries.MOSTLY_PROSE)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain any toxic clause. Null and empty texts are kept."""
    return drop_toxic(docs, fit_toxicity(*_read_training_tables(spark, sf_dir)))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per near-duplicate cluster. Rows with no words or a null ID are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share. Rows with no words are dropped."""
    return mix_documents(docs, queries.SOURCE_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into token sequences, one row per piece. Null text counts as empty."""
    return queries.piece_records(
        pack_documents(
            docs, TokenizerFile.load(queries.TOKENIZER), queries.SEQUENCE_LENGTH
        )
    )


STAGES = [
    ("quality_classifier", keep_prose),
    ("toxicity", keep_civil),
    ("jaccard_join", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def _run_stages(spark: SparkSession, sf_dir: str, num_stages: int) -> DataFrame:
    """Run the first ``num_stages`` stages, deleting each stage's scratch input and tables once its output is written."""
    if not num_stages:
        return queries.read_table(spark, sf_dir, "documents")
    output_path, (_, stage) = new_scratch_path(spark), STAGES[num_stages - 1]
    with scratch_scope(spark):
        result = stage(spark, _run_stages(spark, sf_dir, num_stages - 1), sf_dir)
        result.write.parquet(output_path)
    return spark.read.schema(result.schema).parquet(output_path)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    return _run_stages(spark, sf_dir, len(STAGES))
