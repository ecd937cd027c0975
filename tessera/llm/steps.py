"""Results of intermediate steps, stored so that later ones start from files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_work_dir


def stored(step: DataFrame, name: str = "step") -> DataFrame:
    """Write ``step`` to a new folder on shared storage and read it back.

    Loops need this: the plan of each round starts from plain files, with nothing carried
    over from the rounds before, and a lost executor costs no more than the current round.
    """
    folder = new_work_dir(step.sparkSession, name)
    step.write.parquet(folder)
    return step.sparkSession.read.schema(step.schema).parquet(folder)
