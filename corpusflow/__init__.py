"""corpusflow: batch and streaming text-corpus and friendship-graph analytics on Spark.

Every job is a composition of DataFrame operators (``corpusflow.operators``) over
typed line, token, pair and edge tables built by ``corpusflow.sources``.  Named jobs
that read a folder of Parquet tables live in ``corpusflow.plans`` and
``corpusflow.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
