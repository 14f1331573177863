"""Test each corpus pipeline stage on the previous stage's output, with injected test documents."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from gapatlas.llm.queries import read_table
from gapatlas.sources import files
from gapatlas.sources.scratch import materialize, new_scratch_path, scratch_scope
from tests.llm.support import make_edge_case_rows, read_rows, add_conflicting_columns
from tests.support import make_df, collect_rows


def test_each_stage_handles_its_injected_documents(spark, corpus, tokenizer):
    texts = dict(read_rows(corpus, "documents", "doc_id", "text"))
    clean_ids = {
        key
        for key, *labels in read_rows(corpus, "labels", "doc_id", "quality", "toxic")
        if labels == [1, 0]
    }
    original = texts[max(clean_ids, key=lambda key: len(texts[key]))]
    # Synthetic low-quality, toxic, duplicate and near-duplicate variants of a generated document.
    low_quality_id, toxic_id, duplicate_id, near_duplicate_id = injected_ids = (
        9001,
        9002,
        9003,
        9004,
    )
    injected_rows = [
        *zip(
            injected_ids,
            [
                "!! ".join(original.upper().split()),
                f"{original} You idiot.",
                original,
                f"{original} The end.",
            ],
        ),
        *(
            (doc_id if doc_id is None else 9100 + doc_id, text)
            for doc_id, text in make_edge_case_rows()
        ),
    ]
    generated_df = read_table(spark, corpus, "documents")
    docs = add_conflicting_columns(
        generated_df.unionByName(
            make_df(spark, "doc_id long, text string", injected_rows),
            allowMissingColumns=True,
        )
    )

    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus))
        assert docs.columns == columns
        ids_by_stage.append(collect_rows(docs, "doc_id"))
    prose_ids, non_toxic_ids, deduplicated_ids, mixed_ids = ids_by_stage
    assert [set(injected_ids) - set(ids) for ids in ids_by_stage[:3]] == [
        {low_quality_id},
        {low_quality_id, toxic_id},
        {low_quality_id, toxic_id, duplicate_id, near_duplicate_id},
    ]
    assert len(clean_ids - set(non_toxic_ids)) <= 0.01 * len(clean_ids)
    assert set(mixed_ids) < set(deduplicated_ids) < set(non_toxic_ids) < set(prose_ids)
    assert set(mixed_ids.values()) <= {1, 2, 3} and mixed_ids.total() > len(mixed_ids)

    segments = corpus_pipeline.STAGES[-1][1](spark, docs, corpus).drop("ids").collect()
    assert (
        Counter(segment.doc_id for segment in segments if segment.start == 0)
        == mixed_ids
    )


def test_empty_input_returns_no_rows_and_intermediate_results_are_deleted(
    spark, corpus, tokenizer, tmp_path
):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_schema(f"{corpus}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    with scratch_scope(spark):
        assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
        assert (
            len(files.list_children(spark, new_scratch_path(spark).rpartition("/")[0]))
            == 1
        )
