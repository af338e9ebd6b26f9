"""Mix corpus sources according to target weights, with a cap on the epochs per source."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetsieve.llm.frames import (
    document_id,
    document_text,
    materialise,
    row_key,
    unpack_rows,
    split_words,
)
from fleetsieve.operators.ordering import Ordering, running_count, running_sum
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.session import create_literal_df


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that determines how many times each document appears in the mixed corpus.

    Every document in a source appears `whole_epochs` times, plus once more if its seeded sampling
    hash (`draw`) is at most `last_draw`. Applying a mixture therefore needs no list of documents.

    Attributes:
        sizes: Each document's `doc_id`, `source`, `size` in words and `draw`.
        sources: Each source's `weight`, `source_size`, `target`, `whole_epochs` and `last_draw`.
    """

    sizes: DataFrame
    sources: DataFrame
    hot_sources: KeySample
    seed: int

    def allotments(self) -> DataFrame:
        """Return each document's `copies`, total sampled words (`taken`) and source statistics."""
        sampled_words = (col("copies") * col("size")).alias("taken")
        return self._with_copies(self.sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "weight",
            "copies",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per planned document copy, numbered by `epoch`."""
        df = documents.select(
            struct("*").alias("row"), _source_key(), _sampling_hash(self.seed)
        )
        epochs = explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
        exploded = self._with_copies(df).filter("copies > 0").select("row", epochs)
        return unpack_rows(exploded, epoch=col("epoch"))

    def _with_copies(self, df: DataFrame) -> DataFrame:
        is_sampled = coalesce(col("draw") <= col("last_draw"), lit(False))
        joined = salted_lookup_join(
            df, self.sources, self.hot_sources, salt_columns=["draw"]
        )
        return joined.withColumn("copies", col("whole_epochs") + is_sampled.cast("int"))


def plan_mixture(
    documents: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> Mixture:
    """Allocate a word budget across the values of `source` using capped water-filling.

    A source's target is its weighted share, capped at `max_epochs` times its size. The shortfall
    from capped sources is redistributed to the others until no target exceeds its cap. If all
    sources are capped, the mixture is smaller than the budget. A source's fractional epoch is
    filled with whole documents in seeded hash order, meeting the target to within half a document.

    A null source is treated like any other. Sources without a positive weight are excluded. A null
    text has size zero. Rows with the same `doc_id` and `text` are counted separately but sampled
    together. The plan depends on the rows and the seed, not on row order or partitioning.

    Args:
        weights: A mapping from source to weight, or a DataFrame of `source` and `weight`.
            Weights for duplicate sources are summed.
        budget_share: The size of the mixture, as a multiple of the total corpus size.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and the epochs must be positive"
        )
    if isinstance(weights, Mapping):
        entries = [
            {"source": name, "weight": float(weight)}
            for name, weight in weights.items()
        ]
        weights = create_literal_df(
            documents.sparkSession, entries, "source string, weight double"
        )

    size = F.size(split_words(document_text())).cast("bigint").alias("size")
    source = col("source").cast("string").alias("source")
    doc_sizes = documents.select(
        document_id(), source, _source_key(), size, _sampling_hash(seed)
    )
    doc_sizes = materialise(doc_sizes, "sizes")
    sources = materialise(_join_source_weights(doc_sizes, weights), "sources")

    capacity = col("source_size") * float(max_epochs)
    level = _solve_water_level(sources, capacity, budget_share)
    is_capped = capacity <= col("weight") * level
    sources = sources.withColumn("target", least(capacity, col("weight") * level))
    epochs = when(is_capped, float(max_epochs)).otherwise(
        try_divide("target", "source_size")
    )
    whole_epochs = when(col("target") > 0, floor(epochs)).otherwise(0)
    sources = sources.withColumn("whole_epochs", whole_epochs)

    key_sample = KeySample.draw(doc_sizes, ["source_key"], ["draw"])
    sources = sources.join(
        _compute_sampling_cutoffs(doc_sizes, sources, key_sample), "source_key", "left"
    )
    return Mixture(doc_sizes, materialise(sources, "mixture"), key_sample, seed)


def assign_cyclic_weights(
    documents: DataFrame, weights: tuple[float, ...]
) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = documents.select(col("source").cast("string"), _source_key()).distinct()
    sources = materialise(sources, "names")
    ordering = Ordering.sampled(sources, [], ["source_key"])
    ranked = ordering.scan(sources, rank=running_count().before())
    weight = get(
        lit(list(map(float, weights))), (col("rank") % len(weights)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def _source_key() -> Column:
    """Return a non-null join and sort key for `source` that sorts a null source last."""
    prefixed_source = concat(lit("0"), col("source").cast("string"))
    return coalesce(prefixed_source, lit("1")).alias("source_key")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), row_key()).alias("draw")


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum(weight).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    return source_sizes.join(source_weights, "source_key", "left").fillna(
        0.0, ["weight"]
    )


def _solve_water_level(
    sources: DataFrame, capacity: Column, budget_share: float
) -> float:
    """Return the words per unit of weight at which the capped targets exhaust the budget."""
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = capacity <= col("weight") * level
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return level
        level = max(level, (budget_share * total_size - capped_size) / uncapped_weight)
        prev_num_capped = num_capped


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, key_sample: KeySample
) -> DataFrame:
    """Return the sampling hash cutoff that best approximates each source's fractional epoch."""
    sizes_by_hash = doc_sizes.groupBy("source_key", "draw").agg(
        F.sum("size").alias("size")
    )
    running_totals = Ordering.from_sample(key_sample).scan(
        sizes_by_hash, doc_sizes, filled=running_sum(col("size"))
    )
    remainders = sources.selectExpr(
        "source_key", "target - whole_epochs * source_size AS rest"
    )
    sampled = salted_lookup_join(running_totals, remainders, key_sample).filter(
        "filled - size / 2 < rest"
    )
    return sampled.groupBy("source_key").agg(F.max("draw").alias("last_draw"))
