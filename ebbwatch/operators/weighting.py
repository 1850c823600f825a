"""Class weights that correct for class imbalance, as churners are the minority class."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import round_two_decimals
from ebbwatch.schema import LABEL


class ClassWeights(NamedTuple):
    """Training weights for non-churners (`stayer`) and churners (`leaver`)."""

    stayer: float = 1.0
    leaver: float = 1.0

    @classmethod
    def balanced(cls, n_rows: int, n_churners: int) -> "ClassWeights":
        """Weight each class by majority count / class count, or 1 if the class is absent."""
        counts = (n_rows - n_churners, n_churners)
        return cls(*[max(counts) / count if count else 1.0 for count in counts])

    def column(self) -> Column:
        """Return an expression for each row's class weight."""
        return F.when(F.col(LABEL) == 1, self.leaver).otherwise(self.stayer)


UNWEIGHTED = ClassWeights()


def class_balance(customers_df: DataFrame) -> DataFrame:
    """Compute each observed class's count, share and weight, plus the non-churner to churner ratio."""
    label, n = F.col(LABEL), F.col("n")
    n_retained = F.col("stayers")
    n_churners = F.col("leavers")
    return (
        customers_df.agg(
            F.count_if(label == 0).alias("stayers"),
            F.count_if(label == 1).alias("leavers"),
        )
        .select("*", F.posexplode(F.array(n_retained, n_churners)).alias(LABEL, "n"))
        .filter(n > 0)
        .select(
            LABEL,
            "n",
            (n / (n_retained + n_churners)).alias("share"),
            (F.greatest(n_retained, n_churners) / n).alias("weight"),
            round_two_decimals(F.try_divide(n_retained, n_churners)).alias(
                "imbalance_ratio"
            ),
        )
    )
