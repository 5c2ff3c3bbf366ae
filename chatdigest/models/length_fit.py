"""Model summary length as a function of text length and flag outliers."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, log, regr_slope, when, zeroifnull

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LengthFit:
    """The power law ``ln(summary_length) = intercept + slope * ln(text_length)``."""

    intercept: float
    slope: float

    @classmethod
    def of(cls, index: DataFrame) -> "LengthFit":
        """Fit by least squares in a single aggregation. The slope is 0 if all texts have the same length."""
        x = log("text_length")
        y = log("summary_length")
        slope = when(
            F.min("text_length") < F.max("text_length"), regr_slope(y, x)
        ).otherwise(0.0)
        fit = cls(
            *_filter_positive_lengths(index)
            .agg(zeroifnull(avg(y) - slope * avg(x)), slope)
            .first()
        )
        logger.info(
            "ln(summary_length) = %.6f + %.6f * ln(text_length)",
            fit.intercept,
            fit.slope,
        )
        return fit

    def compare(self, index: DataFrame, factor: float = 3.0) -> DataFrame:
        """Return each document's expected summary length, flagging deviations beyond ``factor`` as ``unusual``."""
        expected = exp(self.intercept + self.slope * log("text_length"))
        ratio = col("summary_length") / expected
        return _filter_positive_lengths(index).select(
            "doc_seq",
            expected.alias("expected_length"),
            ratio.alias("ratio"),
            ((ratio > factor) | (ratio < 1 / factor)).alias("unusual"),
        )


def _filter_positive_lengths(index: DataFrame) -> DataFrame:
    return index.filter((col("text_length") > 0) & (col("summary_length") > 0))
