"""concordia: keep company records consistent across the records that share a web domain.

The library elects master records per domain, counts the contacts behind every live record,
derives attribute corrections for records in other countries, reconciles corporate
relationship edges and runs the whole quarterly job. Every operator is a function from
DataFrames to a DataFrame, so Catalyst sees one plan and Spark decides the physical strategy.
"""

from concordia.config import Policy, DEFAULT_POLICY

__all__ = ["Policy", "DEFAULT_POLICY"]
