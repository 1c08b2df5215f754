"""Training history metrics across batches and epochs."""

from collections.abc import Mapping, Sequence
from math import log10

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A moving average drops a value once its weight has decayed by this many orders of magnitude.
_DECAY_CUTOFF_DIGITS = 100


def epoch_means(
    samples: DataFrame,
    epoch_keys: Sequence[str],
    batch: str,
    metrics: Sequence[str],
    weighted: bool = False,
) -> DataFrame:
    """Average each metric's batch means per epoch, weighting batches equally regardless of size.

    With `weighted`, samples are weighted equally instead.
    """
    means = [F.avg(name).alias(name) for name in metrics]
    observations = (
        samples if weighted else samples.groupBy(*epoch_keys, batch).agg(*means)
    )
    return observations.groupBy(*epoch_keys).agg(*means)


def improving_epochs(
    epochs: DataFrame, run: str, epoch: str, loss: str, min_delta: float = 1e-9
) -> DataFrame:
    """Return the epochs to checkpoint: those that improve the best loss by more than `min_delta`.

    The input has one row per run and epoch. `is_best` marks each run's last improving epoch.
    """
    run_window = Window.partitionBy(run).orderBy(epoch)
    previous_best = F.min(loss).over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        epochs.withColumn("_gain", previous_best - F.col(loss))
        .filter(F.col("_gain").isNull() | (F.col("_gain") > min_delta))
        .withColumn("is_best", F.lead(epoch).over(run_window).isNull())
        .drop("_gain")
    )


def running_averages(
    df: DataFrame,
    keys: Sequence[str],
    step: str,
    averages: Mapping[str, tuple[str, float]],
    momentum: float = 0.1,
) -> DataFrame:
    """Add exponential moving averages (EMA): r = (1 - momentum) * r + momentum * x at every step.

    `averages` maps each output column to its source column and its initial value before step 0.
    Each key's steps must be consecutive and start at 0.

    The recurrence is solved in closed form within blocks of steps. Blocks are sized so that values
    older than the previous block have decayed by 100 orders of magnitude, far below double
    precision. Blocks can therefore be computed in parallel for a series of any length.
    """
    if not 0 < momentum < 1:
        raise ValueError("momentum must lie strictly between 0 and 1")
    decay = F.lit(1 - momentum)
    block_size = max(int(-_DECAY_CUTOFF_DIGITS / log10(1 - momentum)), 1)
    block = F.col("_block")
    offset = F.col(step) % block_size
    block_window = Window.partitionBy(*keys, "_block").orderBy(step)

    def compute_block_ema(source: str, initial: float) -> Column:
        cumsum = momentum * F.sum(F.col(source) * F.pow(decay, -offset)).over(
            block_window
        )
        return F.pow(decay, offset) * (
            cumsum + F.when(block == 0, decay * initial).otherwise(0.0)
        )

    blocks = df.withColumn("_block", F.floor(F.col(step) / block_size)).withColumns(
        {
            name: compute_block_ema(source, initial)
            for name, (source, initial) in averages.items()
        }
    )
    carryovers = blocks.filter(offset == block_size - 1).select(
        *keys, (block + 1).alias("_block"), F.struct(*averages).alias("_handover")
    )

    def add_carryover(name: str) -> Column:
        carryover = F.pow(decay, offset + 1) * F.col("_handover")[name]
        return (F.col(name) + F.nvl(carryover, F.lit(0.0))).alias(name)

    joined = blocks.join(carryovers, [*keys, "_block"], "left")
    return joined.select(*df.columns, *map(add_carryover, averages))
