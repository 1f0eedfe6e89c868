"""Detect personal data (PII) by bootstrapping from seed values, in plain Spark SQL.

The seeds are well-formed e-mail addresses, IP addresses, card numbers and phone numbers. The
context words around a mention form *patterns*, such as ``call me _``. Confidence is propagated
iteratively over the bipartite graph of patterns and the values they match: a pattern is scored by
the fraction of its occurrences that match trusted values, and a value by the trusted patterns that
match it. High-confidence values are also reported as PII, even if no rule covers their format.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    format_string,
    get,
    greatest,
    ifnull,
    inline,
    lit,
    product,
    size,
    struct,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from payloom.functions.literals import with_pushdown_barrier
from payloom.llm.documents import column_named, deduplicate_by_id, select_doc_texts
from payloom.llm.mentions import IDENTIFIER, extract_cue_words, find_mentions
from payloom.llm.spans import replace_spans
from payloom.operators.lookup import LookupTable
from payloom.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting patterns and values.

    A pattern needs at least ``min_support`` distinct trusted values and a score of ``min_score``.
    A value is reported if its confidence is at least ``min_confidence``. Scoring stops on
    convergence or after ``max_iterations``, which limits semantic drift from the seeds.
    """

    min_support: int = 3
    min_score: float = 0.4
    min_confidence: float = 0.6
    max_iterations: int = 5


def find_personal_data(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Return one row per PII span: seeds (``confidence`` 1) and discovered ``identifier`` values.

    The other columns are ``doc_id``, ``kind`` and its ``rank``, ``value``, ``start`` and ``end``
    in code points, ``byte_start`` and ``byte_end``. ``known`` can supply extra seeds, such as a
    few customer numbers, in a ``value`` column. Seeds of different kinds may overlap.

    Null and empty texts have no spans. Rows with a null id are dropped, and the rest are
    deduplicated by id. Duplicate texts add no pattern support, since only distinct values count.
    """
    texts = select_doc_texts(docs)
    mentions = materialize(find_mentions(texts))
    seeds = mentions.where(col("kind") != IDENTIFIER).select("value")
    if known is not None:
        seeds = seeds.union(known.select("value"))
    scored_values = _propagate_confidence(
        _build_pattern_graph(texts, mentions, settings), seeds.distinct(), settings
    )
    pii_values = scored_values.where(col("confidence") >= settings.min_confidence)
    return LookupTable.of(pii_values, "value").join(
        mentions.drop("before", "after"), "inner"
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in the documents with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null texts stay null.
    """
    window = Window.partitionBy("doc_id").orderBy("byte_start", "rank")
    prev_max_end = F.max("byte_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = ifnull(prev_max_end <= col("byte_start"), lit(True))
    merged_spans = (
        spans.withColumn("opens", is_run_start)
        .withColumn("run", count_if("opens").over(window))
        .groupBy("doc_id", "run")
        .agg(
            F.min("byte_start").alias("start"),
            F.max("byte_end").alias("end"),
            F.max(when(col("opens"), upper("kind"))).alias("label"),
        )
        .groupBy("doc_id")
        .agg(array_sort(collect_list(struct("start", "end", "label"))).alias("spans"))
    )
    redacted_text = replace_spans(
        col("row.text"), col("spans"), lambda span: format_string("[%s]", span["label"])
    )
    rows_df = deduplicate_by_id(docs).select(
        "doc_id", struct(*map(column_named, docs.columns)).alias("row")
    )
    redacted_row = col("row").withField("text", redacted_text.cast("string"))
    return rows_df.join(merged_spans, "doc_id", "left").select(
        inline(array(redacted_row))
    )


def _hash_cue(first: Column, second: Column | None = None) -> Column:
    """Hash a unigram or bigram cue, returning null if any of its words is null."""
    if second is None:
        return when(first.isNotNull(), xxhash64(first))
    return when(first.isNotNull() & second.isNotNull(), xxhash64(first, second))


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the (``pattern``, ``value``) edges, with each pattern's score denominator ``trials``.

    A trial is a distinct value in the pattern's slot, or any occurrence of its cue in the corpus
    without a mention. One trial is added as a prior. Patterns that would miss the thresholds even
    if all their values were trusted are pruned.
    """
    prev_word = get("before", 0)
    second_prev_word = get("before", 1)
    next_word = get("after", 0)
    contexts = create_map(
        *(lit("word _"), _hash_cue(prev_word)),
        *(lit("word word _"), _hash_cue(second_prev_word, prev_word)),
        *(lit("_ word"), _hash_cue(next_word)),
    )
    edges = materialize(
        mentions.select("value", explode(contexts).alias("form", "cue"))
        .dropna()
        .groupBy("form", "cue", "value")
        .count()
    )
    patterns = materialize(
        edges.groupBy("form", "cue")
        .agg(count("*").alias("values"), F.sum("count").alias("mentions"))
        .where(col("values") >= settings.min_support)
    )
    misses = greatest(zeroifnull("occurrences") - col("mentions"), lit(0))
    candidates = (
        patterns.join(
            _count_cue_occurrences(texts, patterns.select("cue").distinct()),
            "cue",
            "left",
        )
        .withColumn("trials", col("values") + misses + 1)
        .where(col("values") >= settings.min_score * col("trials"))
    )
    graph = LookupTable.of(
        candidates.select("form", "cue", "trials"), "form", "cue"
    ).join(edges, "inner")
    return materialize(
        graph.select(xxhash64("form", "cue").alias("pattern"), "value", "trials")
    )


def _count_cue_occurrences(texts: DataFrame, cues: DataFrame) -> DataFrame:
    """Count the occurrences of each cue across the corpus.

    If the cues are small enough to broadcast, Spark filters by them before aggregating. Otherwise
    it aggregates first, so a frequent word shuffles only one row per task either way.
    """
    tokenized_df = texts.select(
        with_pushdown_barrier(extract_cue_words(col("text"))).alias("words")
    )
    bigrams = arrays_zip("words", F.slice("words", 2, size("words")))
    word = col("word")
    next_word = col("following")
    occurrences = tokenized_df.select(
        inline(bigrams).alias("word", "following")
    ).select(explode(array(_hash_cue(word), _hash_cue(word, next_word))).alias("cue"))
    cue_counts = occurrences.groupBy("cue").agg(count("*").alias("occurrences"))
    return LookupTable.of(cues, "cue").join_unique(cue_counts, "left_semi")


def _propagate_confidence(
    graph: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Compute the ``confidence`` of every seed and every ``value`` matched by a trusted pattern."""
    seeds, metrics = materialize_with_metrics(
        seeds.withColumn("confidence", lit(1.0)), total=count("*")
    )
    trusted_values = seeds
    prev_total = metrics["total"]
    for _ in range(settings.max_iterations):
        pattern_scores = (
            graph.join(trusted_values, "value")
            .groupBy("pattern", "trials")
            .agg(F.sum("confidence").alias("hits"))
            .withColumn("score", col("hits") / col("trials"))
            .where(
                (col("hits") >= settings.min_support)
                & (col("score") >= settings.min_score)
            )
        )
        matched_values = (
            LookupTable.of(pattern_scores.select("pattern", "score"), "pattern")
            .join(graph, "inner")
            .groupBy("value")
            .agg((1 - product(1 - col("score"))).alias("confidence"))
        )
        trusted_values, metrics = materialize_with_metrics(
            seeds.union(matched_values)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence")),
            total=F.sum("confidence"),
        )
        if (metrics["total"] or 0) - prev_total < 1e-3:
            break
        prev_total = metrics["total"]
    return trusted_values
