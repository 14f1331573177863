"""Test that operators that write intermediate data return the same rows when tasks fail midway and are retried."""

import multiprocessing
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from functools import partial
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame

from gapatlas.llm.clustering import cluster_vectors
from gapatlas.llm.jaccard_join import find_jaccard_components
from gapatlas.llm.mixing import mix_documents
from gapatlas.llm.packing import pack_documents
from gapatlas.llm.queries import SOURCE_MIX, read_table
from gapatlas.llm.simhash import find_simhash_components
from gapatlas.llm.token_counts import count_tokens
from gapatlas.llm.tokenizer import TokenizerFile
from gapatlas.llm.vectors import quantize
from gapatlas.llm.whitening import fit_whitening, whiten
from gapatlas.session import build_session
from tests.support import collect_rows


def fail_first_task_attempt(df: DataFrame, deaths: Path) -> DataFrame:
    """Pass rows through unchanged, then fail each task's first attempt, leaving a marker file in ``deaths``."""

    def inject_failure(batches):
        yield from batches
        if (task := TaskContext.get()).attemptNumber() == 0:
            (deaths / str(task.taskAttemptId())).touch()
            raise OSError("A failure that is made up for the test.")

    return df.mapInArrow(inject_failure, df.schema)


def collect_pipeline_results(
    load_table: Callable[[str], DataFrame], tokenizer: TokenizerFile, cache: Path
) -> dict[str, Counter]:
    docs = load_table("documents")
    embeddings = load_table("embeddings")
    spark = docs.sparkSession
    vectors = embeddings.withColumn("vector", quantize(embeddings["embedding"]))
    return {
        "pieces": collect_rows(
            pack_documents(docs, tokenizer).selectExpr("* EXCEPT (ids)", "crc32(ids)")
        ),
        "counts": collect_rows(count_tokens(docs, tokenizer, str(cache))),
        "cache": collect_rows(
            spark.read.parquet(str(cache)).selectExpr("hex(digest)", "n_tokens")
        ),
        "classes": collect_rows(find_jaccard_components(docs)),
        "mix": collect_rows(mix_documents(docs, SOURCE_MIX), "doc_id"),
        "fingerprints": collect_rows(find_simhash_components(docs)),
        "clusters": collect_rows(cluster_vectors(vectors, k=8).assignments),
        "whitened": collect_rows(
            whiten(vectors, fit_whitening(vectors, 4)).selectExpr(
                "vec_id", "posexplode(whitened)"
            )
        ),
    }


def results_despite_deaths(
    corpus: str, tokenizer: TokenizerFile, cache: Path, deaths: Path
) -> dict[str, Counter]:
    spark = build_session("local[4,2]", {"spark.sql.shuffle.partitions": "4"})
    spark.sparkContext.setLogLevel("OFF")
    try:
        return collect_pipeline_results(
            lambda name: fail_first_task_attempt(
                read_table(spark, corpus, name), deaths
            ),
            tokenizer,
            cache,
        )
    finally:
        spark.stop()


def test_task_retries_do_not_change_results(spark, corpus, tokenizer, tmp_path):
    (failure_dir := tmp_path / "deaths").mkdir()
    # A local session's task retry setting is fixed at startup, so the retrying session needs its own process.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        retry_future = pool.submit(
            results_despite_deaths, corpus, tokenizer, tmp_path / "retried", failure_dir
        )
        baseline = collect_pipeline_results(
            partial(read_table, spark, corpus), tokenizer, tmp_path / "undisturbed"
        )
        assert retry_future.result() == baseline
    assert all(baseline.values())
    assert len(list(failure_dir.iterdir())) >= len(baseline)
