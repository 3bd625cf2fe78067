"""slotplan: spread product offers over the week with Spark DataFrames.

Every customer product gets one valid weekday by seeded, scarcity-weighted sampling; each
customer's busiest day (its *fitness*) and the mean over customers (the *overall performance*)
score the plan. Around that core the package validates the raw eligibility drop, applies a change
feed in batch or as a stream, imports and audits the incumbent plan, and computes the best
possible fitness for comparison.

All operators are ``DataFrame -> DataFrame`` functions built from Spark built-ins. They never
collect data to the driver and their results do not depend on partitioning or line order.
"""

from slotplan.functions.days import DAY_COLUMNS, DAY_NAMES

__all__ = ["DAY_COLUMNS", "DAY_NAMES"]
