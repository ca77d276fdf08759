"""Weighted source mixing by balanced sampling with the cube method (Deville and Tillé, 2004).

All documents in a source have the same expected copy count, set by the source's target and usually
fractional. The flight phase applies a random walk to the fractional parts, preserving the source's
word and document counts, until at most two are non-integer. It runs on small blocks in parallel,
then repeats on the unresolved rows in fewer blocks (Chauvet, 2009). The landing phase rounds the
last two fractions of each source.
"""

import itertools
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.batches import map_groups, run_bounds
from loadloom.llm.documents import apply_decisions, fingerprint, stored
from loadloom.llm.words import extract_words
from loadloom.operators.joins import lookup_join
from loadloom.operators.ranking import with_running_totals
from loadloom.sources.tables import conform_to_schema

_IDENTITY_COLUMNS = ("text", "source")
_UNIT_SCHEMA = (
    "doc_id long, fingerprint long, source string, size long, source_size long, target double, "
    "copies double, place long, rows long"
)
_NUM_CONSTRAINTS = 2
_INTEGER_TOLERANCE = 1e-9


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = conform_to_schema(docs, {"source": "string"}, "documents").distinct()
    sources = sources.withColumns({"is_null": F.isnull("source"), "place": F.lit(1)})
    ranked = with_running_totals(sources, [], ["is_null", "source"], ["place"])
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    cycle_index = (F.col("place_before") % len(cycle)).cast("int")
    return ranked.select("source", weights[cycle_index].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = 256,
) -> DataFrame:
    """Compute each document's copy count so that per-source word counts follow ``weights``.

    A fraction ``share`` of all words is allocated to sources by weight. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed. Returns one row per
    input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies``,
    ``taken`` (copies times size) and ``fingerprint``. The result is deterministic for the same rows
    and ``seed``, regardless of partitioning.

    Null or empty texts have size 0, and long texts are not truncated. A null source is treated as
    its own source, and sources without a weight are not sampled. Duplicate rows and rows with a
    null ``doc_id`` are sampled normally; ties on size are ordered by id. Other columns are ignored,
    and empty input returns no rows.
    """
    if block_rows < 2 * _NUM_CONSTRAINTS:
        raise ValueError(f"block_rows must be at least {2 * _NUM_CONSTRAINTS}")
    df = conform_to_schema(
        docs, {"doc_id": "bigint", "text": "string", "source": "string"}, "documents"
    )
    word_count = F.size(extract_words(F.col("text"))).cast("long").alias("size")
    # Wrap the source in a struct to make the join key null-safe.
    stratum = F.struct("source").alias("stratum")
    sizes = stored(
        df.select("doc_id", fingerprint(_IDENTITY_COLUMNS), stratum, word_count),
        "sizes",
    )
    sources = sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    weights = conform_to_schema(
        weights, {"source": "string", "weight": "double"}, "weights"
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy(stratum)
        .agg(F.max("weight").alias("weight"))
    )
    sources = stored(
        sources.join(weights, "stratum", "left").fillna({"weight": 0.0}), "sources"
    )

    level = _water_filling_level(sources, share, max_repeats)
    target = F.least(level * F.col("weight"), float(max_repeats) * F.col("source_size"))
    expected_copies = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    targets = sources.withColumns({"target": target, "copies": expected_copies})
    # Number each source's rows in random order to get fixed-size blocks, even with duplicate rows.
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "fingerprint")
    units = sizes.withColumns({"draw": sort_key, "place": F.lit(1)})
    units = with_running_totals(units, ["stratum"], ["draw"], ["place"])
    units = units.withColumns(
        {"place": F.col("place_before"), "source": F.col("stratum.source")}
    )
    pending = lookup_join(units, targets, ["stratum"])

    max_source_rows = sources.agg(F.max("rows")).first()[0] or 0
    resolved_dfs, span = [], block_rows
    while True:
        block_key = F.xxhash64("source", F.lit(span), F.expr(f"place DIV {span}"))
        blocked = pending.withColumns(
            {"block": block_key, "is_last": F.col("rows") <= span}
        )
        order = [F.desc("size"), "doc_id", "place"]
        sampled = map_groups(
            blocked,
            "block",
            partial(_run_flight_phase_per_block, seed=seed),
            _UNIT_SCHEMA,
            order,
        )
        sampled = stored(sampled, "flight")
        resolved_dfs.append(sampled.filter("copies = floor(copies)"))
        if max_source_rows <= span:
            break
        pending = sampled.filter("copies != floor(copies)")
        span *= block_rows // _NUM_CONSTRAINTS

    plan = reduce(DataFrame.union, resolved_dfs).withColumn(
        "copies", F.col("copies").cast("int")
    )
    return plan.withColumn("taken", F.col("copies") * F.col("size")).drop(
        "place", "rows"
    )


def mix_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`, preserving all columns."""
    return apply_decisions(
        docs, plan_mix(docs, weights, **options), F.sum("copies"), _IDENTITY_COLUMNS
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve all but at most two ``probs`` to 0 or 1, preserving their sum and size-weighted sum.

    Each step moves forward or backward until an inclusion probability reaches 0 or 1, with the sign
    drawn so that expected values are unchanged. Steps target the first unresolved unit, so sorting
    by descending size leaves only small documents for the landing phase.
    """
    probs = _snap_to_integers(probs)
    while (
        len(unresolved := np.flatnonzero((probs > 0) & (probs < 1))) > _NUM_CONSTRAINTS
    ):
        current = probs[unresolved]
        direction = _null_space_direction(sizes[unresolved], current * (1 - current))
        forward = 1 / np.maximum(direction / (1 - current), -direction / current).max()
        backward = 1 / np.maximum(direction / current, -direction / (1 - current)).max()
        step = forward if rng.random() * (forward + backward) < backward else -backward
        probs[unresolved] = _snap_to_integers(current + step * direction)
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the unresolved ``probs`` to minimize word count error, then document count error."""
    unresolved = np.flatnonzero((probs > 0) & (probs < 1))

    def compute_imbalance(rounding: tuple[int, ...]) -> tuple[float, float]:
        delta = np.array(rounding) - probs[unresolved]
        return abs(delta @ sizes[unresolved]), abs(delta.sum())

    rounded = probs.copy()
    rounded[unresolved] = min(
        itertools.product((0, 1), repeat=len(unresolved)), key=compute_imbalance
    )
    return rounded


def _null_space_direction(sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Project a step in the first unit onto the null space, adjusting the others by ``weights``.

    If all other units have the same size, hold the first fixed and move the last two in opposite
    directions.
    """
    direction = np.zeros(len(sizes))
    other_sizes = sizes[1:]
    weights = weights[1:] / weights[1:].sum()
    if other_sizes.min() == other_sizes.max():
        direction[-2:] = 1, -1
        return direction
    mean = weights @ other_sizes
    deviations = other_sizes - mean
    direction[0] = 1
    direction[1:] = -weights * (
        1 + deviations * (sizes[0] - mean) / (weights @ deviations**2)
    )
    return direction


def _snap_to_integers(values: np.ndarray) -> np.ndarray:
    nearest = np.rint(values)
    return np.where(np.abs(values - nearest) < _INTEGER_TOLERANCE, nearest, values)


def _run_flight_phase_per_block(chunk: pa.RecordBatch, seed: int) -> dict:
    block_keys = chunk["block"].to_numpy()
    is_last = chunk["is_last"].to_pylist()
    sizes = chunk["size"].to_numpy().astype(float)
    probs, base_copies = np.modf(chunk["copies"].to_numpy())
    for start, end in itertools.pairwise(run_bounds(block_keys)):
        rng = np.random.default_rng([seed % 2**64, int(block_keys[start]) % 2**64])
        updated = run_flight_phase(probs[start:end], sizes[start:end], rng)
        probs[start:end] = (
            run_landing_phase(updated, sizes[start:end]) if is_last[start] else updated
        )
    return {"copies": base_copies + probs}


def _water_filling_level(sources: DataFrame, share: float, max_repeats: int) -> float:
    """Compute the words allocated per unit of weight to sources below their cap."""
    cap = max_repeats * F.col("source_size")
    weight = F.col("weight")
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= level * weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(30, 12)"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return level
        level = max(
            level, (share * total_words - capped_words) / float(uncapped_weight)
        )
        prev_num_capped = num_capped
