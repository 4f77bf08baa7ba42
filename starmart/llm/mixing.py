"""Mix sources to target weights with pivotal sampling, using only DataFrame functions.

If a source's target is 1.4 times its size, each document gets one copy plus a second with probability 0.4. Independent
Bernoulli draws would randomly miss the target. The pivotal method (Deville and Tillé, 1998) instead pairs two undecided
documents and randomly transfers expected word count between them until one is fully included or excluded. This
preserves each document's inclusion probability and the pair's total. Documents still undecided in each small group
move up a reduction tree, so a source of any size is distributed across the cluster and misses its target by less than
one document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.frames import union_all
from starmart.llm.texts import (
    DOCUMENT_KEY,
    document_id,
    document_key,
    wrap_rows_with_key,
)
from starmart.operators.keys import assign_sequential_keys
from starmart.operators.skew import skew_join
from starmart.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up weights by source name. The ``None`` key matches a null source."""
    _validate_weights([*weights.values(), default])
    cases = [
        F.when(F.col("source").eqNullSafe(F.lit(name)), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def repeating_weights(pattern: Sequence[float]) -> Weighting:
    """Return a weighting that cycles through ``pattern`` over the source names in code point order, nulls last."""
    _validate_weights(pattern)

    def with_weights(sources: DataFrame) -> DataFrame:
        ranked = assign_sequential_keys(
            sources.withColumn("unnamed", F.isnull("source")),
            "rank",
            -1,
            ["unnamed", "source"],
        )
        weight = F.get(
            F.lit([float(weight) for weight in pattern]),
            (F.col("rank") % len(pattern)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("unnamed", "rank")

    return with_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    volume: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, its source's ``source_size`` and ``target``, and ``copies``.

    Sizes are word counts. A budget of ``volume`` times the total word count is allocated to sources by weight. Each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other sources.
    ``fan_in`` is the branching factor of the reduction tree. The result depends on ``seed`` and ``fan_in``, but not on
    row order or partitioning.

    A null source is treated as a separate source. Null and empty texts have size 0 and no copies. Rows with a null id
    are sampled normally. Duplicate rows (same id, text and source) are all counted and are sampled together as one
    document of their combined size. Empty input returns no rows.
    """
    copy_counts = _sample_copy_counts(docs, weighting, volume, max_epochs, seed, fan_in)
    exploded = copy_counts.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return exploded.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    volume: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Return each input row, with all its columns, repeated by the copy count that ``plan_mix`` assigns to it."""
    join_keys = [*DOCUMENT_KEY, "source_key"]
    sampled = (
        _sample_copy_counts(docs, weighting, volume, max_epochs, seed, fan_in)
        .filter("copies > 0")
        .select(*join_keys, "copies")
    )
    joined = wrap_rows_with_key(docs, _source_key()).join(sampled, join_keys)
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError(f"Weights must be given, finite and not negative: {weights}")


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")


def _sample_copy_counts(
    docs: DataFrame,
    weighting: Weighting,
    volume: float,
    max_epochs: float,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if volume < 0 or max_epochs < 0 or fan_in < 2:
        raise ValueError(
            "volume and max_epochs cannot be negative, and fan_in must be at least 2"
        )
    word_count = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    doc_sizes = docs.select(
        *document_key(),
        document_id(),
        F.col("source").cast("string"),
        word_count.alias("size"),
    )
    unique_docs = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    unique_docs = unique_docs.withColumns(
        {"source_key": _source_key(), "words": F.col("size") * F.col("rows")}
    )
    totals = unique_docs.groupBy("source_key", "source").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("width")
    )
    sources = _with_target_word_counts(
        materialize(weighting(totals)), volume, max_epochs
    ).drop("source", "weight")

    epochs = F.when(
        F.col("size") > 0,
        F.least(F.col("target") / F.col("source_size"), F.lit(max_epochs)),
    ).otherwise(0)
    candidates = skew_join(unique_docs, sources, "source_key").withColumns(
        {
            "copies": F.floor(epochs),
            "mass": (epochs - F.floor(epochs)) * F.col("words"),
            "ticket": F.xxhash64(F.lit(seed), *DOCUMENT_KEY, "source_key"),
        }
    )
    return _run_pivotal_sampling(
        candidates, sources.agg(F.max("width")).first()[0] or 1, fan_in
    )


def _with_target_word_counts(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the remainder."""
    max_words = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= max_words
        remaining_words = volume * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(weight * level, max_words))
        level = next_level


def _run_pivotal_sampling(undecided: DataFrame, width: int, fan_in: int) -> DataFrame:
    """Randomly round each row's ``mass``, the expected word count of its extra copy, to zero or one extra copy.

    The ``width`` column is a source's node count at the current tree level; the ``width`` argument is its maximum.
    """
    columns, decided = undecided.columns, []
    while width > 1:
        width = -(-width // fan_in)
        nodes = undecided.withColumns(
            {"width": F.ceil(F.col("width") / fan_in), "ticket": F.xxhash64("ticket")}
        )
        candidate = F.struct(
            "ticket", *[column for column in columns if column != "ticket"]
        )
        level_results = materialize(
            nodes.groupBy("source_key", F.pmod("ticket", "width"))
            .agg(F.sort_array(F.collect_list(candidate)).alias("entrants"))
            .select(F.inline(_sample_group(F.col("entrants"))))
        )
        decided.append(level_results.filter("mass = 0"))
        undecided = level_results.filter("mass != 0")
    is_selected = _deterministic_uniform(F.col("ticket"), "last") * F.col(
        "words"
    ) < F.col("mass")
    return union_all(
        [
            *decided,
            undecided.withColumn("copies", F.col("copies") + is_selected.cast("long")),
        ]
    )


def _sample_group(candidates: Column) -> Column:
    """Apply sequential pivotal sampling to an array of candidates, leaving at most one with nonzero mass."""
    initial_state = F.expr(
        "named_struct('place', -1, 'words', 0D, 'mass', 0D, 'winners', CAST(array() AS array<int>))"
    )

    def finalize(state: Column) -> Column:
        def update_candidate(candidate: Column, index: Column) -> Column:
            copies = candidate.copies + F.array_contains(state.winners, index).cast(
                "long"
            )
            mass = F.when(state.place == index, state.mass).otherwise(0.0)
            return candidate.withField("copies", copies).withField("mass", mass)

        return F.transform(candidates, update_candidate)

    indexed = F.transform(
        candidates, lambda candidate, index: candidate.withField("place", index)
    )
    return F.aggregate(
        F.filter(indexed, lambda candidate: candidate.mass > 0),
        initial_state,
        _pivotal_step,
        finalize,
    )


def _pivotal_step(state: Column, candidate: Column) -> Column:
    """Transfer the pair's combined mass to one of the two, chosen at random so that each keeps its expected mass."""
    total_mass = state.mass + candidate.mass
    max_mass = F.least(state.words, total_mass)
    min_mass = F.greatest(total_mass - candidate.words, F.lit(0.0))

    def build_state(undecided: Column, mass: Column, selected: Column) -> Column:
        fields = {
            "place": undecided.place,
            "words": undecided.words.cast("double"),
            "mass": mass,
            "winners": selected,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def transfer_mass(recipient: Column, other: Column) -> Column:
        overflow_state = build_state(
            other,
            total_mass - recipient.words,
            F.array_append(state.winners, recipient.place),
        )
        return F.when(total_mass >= recipient.words, overflow_state).otherwise(
            build_state(recipient, total_mass, state.winners)
        )

    state_is_recipient = (
        min_mass
        + _deterministic_uniform(candidate.ticket, "duel") * (max_mass - min_mass)
        < state.mass
    )
    return F.when(state_is_recipient, transfer_mass(state, candidate)).otherwise(
        transfer_mass(candidate, state)
    )


def _deterministic_uniform(ticket: Column, salt: str) -> Column:
    """Return a hash-based uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(ticket, F.lit(salt)), 11) / float(1 << 53)
