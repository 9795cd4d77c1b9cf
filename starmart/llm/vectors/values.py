"""Column expressions over vectors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite elements."""
    # Spark orders NaN above infinity.
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


def quantized(vector: Column, scale: int) -> Column:
    """Quantize each element to ``floor(scale * x)``. Return null unless all elements are finite."""
    int_vector = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(vector), int_vector)
