"""bibrank: link analysis of bibliography dumps on Spark.

Scans multi-tag XML dumps, extracts authors and venues, resolves name spellings
against a roster, builds a directed collaboration graph and ranks its nodes with a
damped, unnormalised PageRank, writing author and venue rankings.  Every step is a
DataFrame operator; see ``bibrank.operators``, ``bibrank.sources``,
``bibrank.streaming`` and the whole jobs in ``bibrank.plans``.
"""

__version__ = "0.1.0"
