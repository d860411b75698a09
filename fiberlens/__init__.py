"""fiberlens: Spark jobs that build and publish a daily fiber-coverage prospecting table.

The library cleans a network inventory, matches its premises to registered companies,
and enriches them with contracts, rival presence, rollout status, product holdings and
sales ownership. Every step is a DataFrame function of built-in Spark expressions.
"""

__version__ = "0.1.0"
