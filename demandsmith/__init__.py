"""demandsmith: a Spark-native weekly demand-planning engine.

Weekly site sales reports become a clean SKU-by-week history; SKUs are
segmented by volatility and intermittency, forecast with P10/P50/P90 bands,
lifted by promotion and launch events into plan, upside and downside
scenarios, and cut back to a shared weekly capacity while protecting
strategic SKUs. Reports and data-quality checks read the resulting plan.

Every operator is a ``DataFrame -> DataFrame`` function that Spark plans and
runs across all SKUs at once.
"""

from demandsmith.policy import Policy

__all__ = ["Policy"]
