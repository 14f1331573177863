"""Group documents by exact Jaccard similarity of their word shingles, with no missed or approximate matches.

Similar pairs are found by the pivot-based join in ``metric_join``. Unrelated documents are all at a distance
of about 1 from every pivot, so pivots cannot separate them, and two lossless steps run first. Identical
sets are deduplicated. The rest are partitioned into connected components by their rarest shingles, so no
similar pair can span two components. These components are the join's initial regions.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from gapatlas.llm.documents import (
    select_id_and_text,
    deduplicate_by_component,
    deduplicate_by_id,
)
from gapatlas.llm.metric_join import JoinConfig, metric_join
from gapatlas.llm.shingles import find_candidate_sets, profile_corpus
from gapatlas.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from gapatlas.operators.joins import salted_lookup
from gapatlas.sources.scratch import materialize


def _compute_components(
    docs: DataFrame, shingle_words: int, threshold: float, sizes: JoinConfig
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle has at least one word, and the threshold is above 0 and at most 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    profile = profile_corpus(select_id_and_text(docs), shingle_words)
    candidates = find_candidate_sets(
        profile,
        exact_threshold,
        sizes.bucket_shingles,
        sizes.hot_count,
        sizes.direct_buckets,
    )
    sets = materialize(candidates)

    rare_shingle_edges = build_edges_by_shared_value(
        sets.select("set_id", explode("rarest").alias("shingle")), "shingle", "set_id"
    )
    regions = connected_components(rare_shingle_edges).selectExpr(
        "node AS set_id", "component AS region"
    )
    matches = materialize(
        metric_join(sets.join(regions, "set_id"), exact_threshold, sizes)
    )

    components = connected_components(
        matches.filter("set_id != root").selectExpr(
            "set_id AS source", "root AS target"
        )
    )
    component_lookup = (
        profile.sets.join(
            components.selectExpr("node AS set_id", "component"), "set_id", "left"
        )
        .join(
            matches.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        .filter("size > 0")
        .selectExpr(
            "digest",
            "coalesce(component, set_id) AS component_id",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
            "set_id",
        )
        .filter("n_links > 0")
    )
    return salted_lookup(
        profile.documents, materialize(component_lookup), "digest", spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(set_id, doc_id) AS copy_of",
    )


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sizes: JoinConfig = JoinConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``copy_of`` for each document.

    A document's shingle set holds the distinct sequences of ``shingle_words`` consecutive words in its full
    ``text``, with A-Z lowercased; a shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``threshold``. ``component_id`` is the smallest id in the connected component,
    ``n_links`` is the number of directly linked documents, and ``copy_of`` is the smallest id with an
    identical set.

    Null text or text without words has an empty set and no links. Rows with a null ``doc_id`` are dropped,
    and rows that share an id are deduplicated by keeping the lexicographically greatest text. Other columns
    are ignored, and empty input gives empty output.
    """
    return _compute_components(
        deduplicate_by_id(select_id_and_text(docs)), shingle_words, threshold, sizes
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sizes: JoinConfig = JoinConfig(),
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_jaccard_components`` component, preserving all columns.

    Rows with a null ``doc_id`` are never compared and are always kept.
    """
    return deduplicate_by_component(
        docs, lambda df: _compute_components(df, shingle_words, threshold, sizes)
    )
