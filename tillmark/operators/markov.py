"""Expected visits in an absorbing Markov chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.storage.workspace import ScratchSpace

# Once the unabsorbed probability falls below this, further transitions have no effect at double precision.
_CONVERGENCE_TOLERANCE = 1e-16


def compute_expected_visits(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute the fundamental matrix `(source, target, weight)`: expected visits to `target` from `source`.

    `states` lists the transient states in one column. `transitions` holds their transition probabilities Q as
    `(source, target, weight)`. Every state must be able to reach an absorbing state.

    I + Q + Q^2 + ... is factored as (I + Q)(I + Q^2)(I + Q^4)..., so each iteration doubles the number of steps
    covered. The partial sum and the next power share one table, so a single join multiplies both.
    """
    identity = states.toDF("source").selectExpr(
        "source", "source AS target", "1D AS weight", "0D AS power"
    )
    first_power = transitions.selectExpr("source", "target", "0D", "weight")
    with ScratchSpace() as scratch:
        matrix = scratch.store(_sum_terms(identity.union(first_power)))
        while (matrix.agg(F.sum("power")).first()[0] or 0) > _CONVERGENCE_TOLERANCE:
            multiplier = matrix.where("power > 0").selectExpr(
                "source AS target", "target AS end", "power AS chance"
            )
            products = matrix.join(multiplier, "target").selectExpr(
                "source", "end", "weight * chance", "power * chance"
            )
            previous, matrix = matrix, scratch.store(
                _sum_terms(matrix.withColumn("power", F.lit(0.0)).union(products))
            )
            scratch.release(previous)
        return scratch.keep(matrix.drop("power"))


def _sum_terms(terms: DataFrame) -> DataFrame:
    return terms.groupBy("source", "target").agg(
        F.sum("weight").alias("weight"), F.sum("power").alias("power")
    )
