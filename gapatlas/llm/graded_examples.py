"""Generate graded training examples for the quality model from binary good/bad labels.

An ordinal model needs grades that differ in quality. Texts labelled as junk get the lowest grade and good
prose the highest. Intermediate grades are synthesized by overwriting a known fraction of prose with junk.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, row_number, xxhash64

from gapatlas.llm.documents import WORD_PATTERN, sample_labelled_documents
from gapatlas.sources.scratch import materialize


def build_graded_examples(
    docs: DataFrame, labels: DataFrame, top_grade: int, max_examples: int = 10_000
) -> DataFrame:
    """Build (``doc_id``, ``text``, ``grade``) rows graded 0 to ``top_grade`` from ``labels`` (``doc_id``, ``quality``).

    Up to ``max_examples`` labelled documents are sampled, and each distinct text becomes one example with a hash
    as its id. Texts labelled 0 get grade 0. Half of those labelled 1 are left unchanged and get the top grade. The
    rest get an intermediate grade, keep ``grade / top_grade`` of their characters, and are padded to their original
    length with one of the junk texts. All choices derive from hashes of the text, so the output is deterministic.

    Other labels, including null, are skipped, and null text is treated as empty. If no junk text contains a word,
    all prose is left unchanged. Other columns are ignored, and empty input gives empty output.
    """
    if top_grade < 2:
        raise ValueError(
            "The top grade is 2 or more, so that there is a grade between junk and prose."
        )
    sample = sample_labelled_documents(
        docs, labels.filter("quality IN (0, 1)"), "quality", max_examples
    )
    sample = sample.withColumn("doc_id", xxhash64("text", "label"))

    negatives = sample.filter((col("label") == 0) & col("text").rlike(WORD_PATTERN))
    # The unpartitioned window runs in a single task, but only processes the ids of the bounded sample.
    indices = negatives.select(
        "doc_id",
        (row_number().over(Window.orderBy("doc_id")) - 1).alias("filler_number"),
    )
    fillers = negatives.join(broadcast(indices), "doc_id").selectExpr(
        "filler_number", "concat(' ', text) AS filler"
    )

    mid_grade = f"1 + pmod(xxhash64(doc_id), {top_grade - 1:d})"
    grade = f"CASE WHEN label = 0 THEN 0 WHEN doc_id < 0 OR filler IS NULL THEN {top_grade:d} ELSE {mid_grade} END"
    corrupted_text = f"rpad(left(text, int(bigint(length(text)) * grade div {top_grade:d})), length(text), filler)"
    return materialize(
        sample.withColumn(
            "filler_number", pmod("doc_id", lit(max(negatives.count(), 1)))
        )
        .join(fillers.hint("merge"), "filler_number", "left")
        .withColumn("grade", expr(grade).cast("int"))
        .selectExpr(
            "doc_id",
            f"if(grade IN (0, {top_grade:d}), text, {corrupted_text}) AS text",
            "grade",
        )
    )
