"""Retail demand and pricing analytics on Spark DataFrames.

The package turns raw till exports of a café chain (sales lines, menu, daily
sheets, price look-up requests) into cleaned tables, descriptive metrics,
ABC/Pareto rankings, weather elasticity, seasonal decompositions, item
segments, demand models, rule-based price recommendations and a static versus
dynamic revenue back-test. Every operator is a lazy ``DataFrame -> DataFrame``
transformation; only sinks, model fits and explicit checks run Spark jobs.
"""

__version__ = "0.1.0"
