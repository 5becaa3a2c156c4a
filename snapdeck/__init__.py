"""snapdeck: daily standings snapshots as Spark DataFrame jobs.

The package turns landed standings feeds into checked snapshot tables, keeps an
append-only history (the fact) with a validation log beside it, builds a team
dimension with inline logos and answers the report's leaderboard, freshness and
trend questions.  Every operator is a function from DataFrames to a DataFrame;
only the jobs in ``snapdeck.plans`` and ``snapdeck.streaming`` write storage.
"""

__version__ = "0.1.0"
