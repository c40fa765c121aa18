"""Raking (iterative proportional fitting) of a contingency table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from visitlens.functions.measures import group_total
from visitlens.sources.workspace import checkpoint_to_shared_dir

_ITERATIONS_PER_CHECKPOINT = 5


def rake(
    cells: DataFrame,
    *,
    traits: Sequence[str],
    sampled: str,
    population: str,
    sweeps: int,
) -> DataFrame:
    """Weight a sample to match the population's marginal totals for each of ``traits``.

    ``cells`` has one row per combination of traits, with sample and population counts, so the cost
    does not grow with the number of people. Each of the ``sweeps`` iterations rescales the weights
    to each trait's marginals in turn, skipping unsampled categories. Returns the traits and
    ``weight`` of each cell with a positive sample count.
    """
    targets = {f"_target_{trait}": group_total(population, trait) for trait in traits}
    weighted = (
        cells.withColumns(targets)
        .filter(col(sampled) > 0)
        .withColumn("weight", lit(1.0))
    )
    weight_updates = [
        col("weight") * col(target) / group_total(col("weight") * col(sampled), trait)
        for trait, target in zip(traits, targets)
    ]
    for iteration in range(sweeps):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            weighted = checkpoint_to_shared_dir(weighted)
        for new_weight in weight_updates:
            weighted = weighted.withColumn("weight", new_weight)
    return weighted.select(*traits, "weight")
