"""Report measures, each defined once as a ratio of the integer sums in `operators.totals`."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from reqgauge.functions.exact import rounded_ratio

SLA_MS = 500


@dataclass(frozen=True)
class Measure:
    """A metric defined as `scale * numerator / denominator`, using SQL expressions over integer sums.

    Threshold comparisons use the exact value; `rounded` returns the value displayed in reports.
    """

    name: str
    numerator: str
    scale: Fraction = Fraction(1)
    decimals: int = 2
    denominator: str = "total_requests"

    def __ge__(self, threshold: float) -> Column:
        return F.expr(" >= ".join(self._terms(self.scale, Fraction(str(threshold)))))

    def __gt__(self, threshold: float) -> Column:
        return F.expr(" > ".join(self._terms(self.scale, Fraction(str(threshold)))))

    def rounded(self) -> Column:
        """Return the value rounded half away from zero, or null for an empty group."""
        factor = 10**self.decimals
        return (
            rounded_ratio(*self._terms(self.scale * factor), decimals=0) / factor
        ).alias(self.name)

    def _terms(
        self, num_scale: Fraction, denom_scale: Fraction = Fraction(1)
    ) -> tuple[str, str]:
        """Return two integer SQL expressions in the ratio `num_scale * numerator` to `denom_scale * denominator`."""
        return (
            f"({self.numerator}) * {num_scale.numerator * denom_scale.denominator}L",
            f"nullif({self.denominator}, 0) * {num_scale.denominator * denom_scale.numerator}L",
        )


PERCENT = Fraction(100)
MS_TO_SECONDS = Fraction(1, 1000)

SUCCESS_RATE = Measure("success_rate_pct", "success_count", PERCENT)
ERROR_RATE = Measure("error_rate_pct", "error_count", PERCENT)
NOT_FOUND_RATE = Measure("not_found_rate_pct", "not_found_count", PERCENT)
BREACH_RATE = Measure("sla_breach_rate_pct", "sla_breach_count", PERCENT)
AVG_SECONDS = Measure(
    "avg_execution_time_sec", "execution_ms", MS_TO_SECONDS, decimals=3
)
MAX_SECONDS = Measure(
    "max_execution_time_sec", "max_ms", MS_TO_SECONDS, decimals=3, denominator="1"
)
AVG_ROWS = Measure("avg_rows_scanned", "scanned_rows")
AVG_JOINS = Measure("avg_joins_count", "joins")

# Range 0 to 100, weighted 50 for success rate, 30 for non-error rate and 20 for SLA compliance.
HEALTH_SCORE = Measure(
    "health_score_pct",
    "50 * success_count + 30 * (total_requests - error_count) + 20 * (total_requests - sla_breach_count)",
)

# Range 0 to 115, weighted 50 for error rate, 35 for SLA breach rate and 30 for mean latency (capped at one second).
RISK_SCORE = Measure(
    "endpoint_risk_score",
    "5000 * error_count + 3500 * sla_breach_count + 3 * least(execution_ms, 1000 * total_requests)",
    Fraction(1, 100),
)


def rounded(*measures: Measure) -> list[Column]:
    return [measure.rounded() for measure in measures]


def breaches_sla(sla_ms: int = SLA_MS) -> Column:
    """Return whether a request's execution time exceeds the SLA."""
    return F.col("execution_time") > sla_ms
