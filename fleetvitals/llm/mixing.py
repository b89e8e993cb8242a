"""Mix sources to target weights using Pareto order sampling.

A word budget is allocated across sources by weight. Each document is first replicated once for every time its whole
source fits into the source's target. For the remainder, documents are ranked by their random odds divided by their
inclusion odds, and the lowest ranks are sampled (Rosén, "On sampling with probability proportional to size", 1997).
The sample size is fixed in words: the sample is the prefix of the ranking whose size is closest to the remainder, so
a source misses its target by at most half a document.

To avoid sorting a whole source, ranks are aggregated into bins and only the bin containing the cutoff is sorted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import literal_array
from fleetvitals.llm.corpus import doc_id, text_or_empty, row_struct, words
from fleetvitals.llm.tasks import get_shuffle_partitions
from fleetvitals.operators.lookups import lookup
from fleetvitals.operators.ordering import running_totals_by_text
from fleetvitals.sources.storage import materialize

# Decimal sums do not depend on summation order, which keeps reruns deterministic.
_DECIMAL_TYPE = "decimal(28, 9)"

_DUPLICATE_ROW_KEY = ["row_key", "variant"]
_COPIES_PER_BLOCK = 10_000


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    The budget is ``total_share`` times the total word count. No document is sampled more than ``max_copies``
    times; any shortfall from this cap is redistributed among the other sources by weight. ``preference`` maps
    a document's size to a positive number proportional to its probability of getting an extra copy. The default
    slightly favours full documents over fragments.
    """

    total_share: float = 1.0
    max_copies: int = 2
    preference: Callable[[Column], Column] = F.log1p
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, assigning ``weight_cycle`` round-robin in code point order, nulls last."""
    sort_key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("name")
    sources = materialize(
        docs.select("source").distinct().select("source", sort_key), "sources"
    )
    numbered = running_totals_by_text(sources, [], "name", place=F.lit(1))
    cycle_index = ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    return numbered.select(
        "source",
        F.get(literal_array(weight_cycle, "double"), cycle_index).alias("weight"),
    )


def compute_mix_quotas(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return (doc_id, source, size, source_size, target, copies) for each (doc_id, text, source) row.

    ``weights`` has the columns (source, weight); a source without a positive weight is not sampled. Sizes and targets
    are word counts over the full texts. Null is treated as a regular source. A text that is null or has no words has
    size 0 and no copies. Sampling depends only on the seed, id and text, so reruns are deterministic and ids may be
    null. Duplicate rows are numbered and sampled independently. Empty input returns no rows. Other columns are ignored.
    """
    doc_sizes, _ = _redraw_duplicates(
        materialize(
            _add_sampling_columns(
                docs, config, doc_id(), F.xxhash64(doc_id()).alias("variant")
            ),
            "sizes",
        )
    )
    with_plan = lookup(
        doc_sizes, _build_sampling_plan(doc_sizes, weights, config), ["source"]
    )
    return with_plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _copy_count(config).alias("copies"),
    )


def mix_documents(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row, with all its columns, the number of times given by ``compute_mix_quotas``."""
    variant = F.xxhash64(
        F.to_json(F.struct("*").withField("text", F.isnull("text"))), "text"
    ).alias("variant")
    doc_sizes, duplicates = _redraw_duplicates(
        materialize(_add_sampling_columns(docs, config, variant), "sizes")
    )
    plan = _build_sampling_plan(doc_sizes, weights, config)
    rows = _add_sampling_columns(docs, config, variant, row_struct())
    if duplicates is None:
        return _replicate_rows(lookup(rows, plan, ["source"]), _copy_count(config))

    # Identical rows are interchangeable, so keep one representative and replicate it by their combined quota.
    quotas = (
        lookup(duplicates, plan, ["source"])
        .groupBy(*_DUPLICATE_ROW_KEY)
        .agg(F.sum(_copy_count(config)).alias("copies"))
    )
    quotas = materialize(quotas, "repeat-quotas")
    unique_rows = lookup(
        lookup(rows, quotas, _DUPLICATE_ROW_KEY, "left_anti"), plan, ["source"]
    )
    representatives = lookup(
        rows, quotas.filter("copies > 0"), _DUPLICATE_ROW_KEY
    ).dropDuplicates(_DUPLICATE_ROW_KEY)
    remaining_copies = F.explode(
        F.sequence("copies", F.lit(1), F.lit(-_COPIES_PER_BLOCK))
    ).alias("still_to_copy")
    blocks = representatives.select("row", "variant", remaining_copies)
    blocks = blocks.repartition(
        get_shuffle_partitions(docs.sparkSession), "variant", "still_to_copy"
    )
    return _replicate_rows(unique_rows, _copy_count(config)).union(
        _replicate_rows(blocks, F.least("still_to_copy", F.lit(_COPIES_PER_BLOCK)))
    )


def _replicate_rows(df: DataFrame, copies: Column) -> DataFrame:
    return df.select(
        "row", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
    ).select("row.*")


def _add_sampling_columns(
    docs: DataFrame, config: MixConfig, *passthrough_cols: Column
) -> DataFrame:
    """Compute ``size``, ``draw`` and a ``row_key`` that is equal for rows with the same id, text and source."""
    doc_hash = F.xxhash64(F.lit(config.seed), doc_id(), text_or_empty())
    size = F.size(words(text_or_empty())).cast("long")
    row_key = F.xxhash64(doc_hash, F.isnull("source"), "source").alias("row_key")
    return docs.select(
        *passthrough_cols,
        "source",
        size.alias("size"),
        _hash_to_uniform(doc_hash).alias("draw"),
        row_key,
    )


def _hash_to_uniform(hash_col: Column) -> Column:
    return (F.shiftrightunsigned(hash_col, 12) + 0.5) / 2.0**52


def _redraw_duplicates(doc_sizes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Give each row with a duplicate ``row_key`` an independent draw. Return (all rows, duplicate rows or None).

    Duplicates are numbered in ``variant`` order. The order among identical rows does not affect the result.
    """
    duplicate_keys = materialize(
        doc_sizes.groupBy("row_key").count().filter("count > 1").select("row_key"),
        "repeated-rows",
    )
    if duplicate_keys.isEmpty():
        return doc_sizes, None
    sort_key = F.concat_ws(
        ":", F.hex("variant"), F.hex(F.monotonically_increasing_id())
    )
    with_sort_key = materialize(
        lookup(doc_sizes, duplicate_keys, ["row_key"], "left_semi").withColumn(
            "turn", sort_key
        ),
        "repeats",
    )
    numbered = running_totals_by_text(
        with_sort_key, ["row_key"], "turn", number=F.lit(1)
    )
    duplicates = numbered.withColumn(
        "draw", _hash_to_uniform(F.xxhash64("row_key", "number"))
    ).select(*doc_sizes.columns)
    duplicates = materialize(duplicates, "numbered-repeats")
    return (
        lookup(doc_sizes, duplicate_keys, ["row_key"], "left_anti").union(duplicates),
        duplicates,
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Build one row per source with everything ``_copy_count`` needs, so texts are only joined to this small table."""
    size = F.col("size")
    totals = doc_sizes.groupBy("source").agg(
        F.sum(size).alias("source_size"),
        F.sum(F.when(size > 0, config.preference(size) * size).cast(_DECIMAL_TYPE))
        .cast("double")
        .alias("preferred_size"),
        F.ceil(F.sqrt(F.count("*"))).alias("n_bins"),
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum(F.col("weight").cast(_DECIMAL_TYPE)).alias("weight"))
    )
    sources = materialize(
        lookup(totals, source_weights, ["source"], "left").fillna({"weight": 0}),
        "source-sizes",
    )
    sources = (
        sources.withColumn("target", _compute_source_targets(sources, config))
        .withColumn(
            "whole_copies",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        .withColumn(
            "remainder", F.col("target") - F.col("whole_copies") * F.col("source_size")
        )
    )
    return materialize(
        lookup(
            sources,
            _compute_sample_cutoffs(doc_sizes, sources, config),
            ["source"],
            "left",
        ),
        "mix-plan",
    )


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> Column:
    """Allocate by water-filling: raise the words per unit of weight until the uncapped sources fill the budget."""
    weight = F.col("weight").cast("double")
    capacity = F.col("source_size") * config.max_copies
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        sum_cols = [
            "source_size",
            F.when(is_capped, capacity).otherwise(0),
            F.when(~is_capped, F.col("weight")),
        ]
        total_words, capped_words, uncapped_weight = sources.agg(
            *map(F.sum, sum_cols)
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (config.total_share * total_words - capped_words)
                / float(uncapped_weight)
            )
            <= level
        ):
            return F.least(weight * level, capacity.cast("double"))
        level = next_level


def _compute_sample_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's cutoff bin and the highest rank sampled from that bin, if any."""

    def rank_docs(source_stats: DataFrame) -> DataFrame:
        return lookup(doc_sizes, source_stats, ["source"]).withColumns(
            {"rank": _sampling_rank(config), "bin": _rank_bin(_sampling_rank(config))}
        )

    def words_before(order_col: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("words")

    total_words = F.sum("size").alias("words")
    bins = (
        rank_docs(sources)
        .filter("rank IS NOT NULL")
        .groupBy(*sources.columns, "bin")
        .agg(total_words)
    )
    bins = bins.withColumn(
        "needed", F.col("remainder") - words_before("bin")
    ).withColumnRenamed("bin", "last_bin")
    cutoff_bins = materialize(
        bins.filter("0 <= needed AND needed < words").drop("words"), "last-bins"
    )
    ranks = (
        rank_docs(cutoff_bins)
        .filter("bin = last_bin")
        .groupBy("source", "last_bin", "needed", "rank")
        .agg(total_words)
    )
    flagged_ranks = ranks.withColumn(
        "is_drawn", words_before("rank") + F.col("words") / 2 <= F.col("needed")
    )
    return flagged_ranks.groupBy("source", "last_bin").agg(
        F.max(F.when(F.col("is_drawn"), F.col("rank"))).alias("last_rank")
    )


def _sampling_rank(config: MixConfig) -> Column:
    """Return random odds divided by inclusion odds: 0 if inclusion is certain, null if the document is ineligible."""
    draw, size = F.col("draw"), F.col("size")
    inclusion_prob = F.least(
        F.col("remainder") * config.preference(size) / F.col("preferred_size"),
        F.lit(1.0),
    )
    return F.when(
        (size > 0) & (F.col("remainder") > 0),
        draw / (1 - draw) * (1 - inclusion_prob) / inclusion_prob,
    )


def _rank_bin(rank: Column) -> Column:
    """Map a rank to its bin. Cutoffs fall near rank 1, where a bin is expected to hold at most sqrt(n) of n source rows."""
    return F.floor(F.col("n_bins") * (1 - 1 / (1 + rank)))


def _copy_count(config: MixConfig) -> Column:
    is_sampled = (_rank_bin(_sampling_rank(config)) < F.col("last_bin")) | (
        _sampling_rank(config) <= F.col("last_rank")
    )
    return F.when(
        F.col("size") > 0, F.col("whole_copies") + F.when(is_sampled, 1).otherwise(0)
    ).otherwise(0)
