"""Top-k search by dot product, for factor vectors (``dense``) and term vectors (``sparse``).

Spark routes each query to the item blocks that may contain one of its top matches. Each task
multiplies a bounded batch of queries by one bounded block and emits only ``k`` rows per query.
Both searches take the same DataFrames:

* ``queries``: a unique ``query_id``, a ``vector`` and any other columns;
* ``items``: a unique bigint ``item_id``, a ``vector`` and any other columns;
* ``excluded``: ``(query_id, item_id)`` pairs that must not be returned; duplicates are allowed.

They return the query and item columns without the vectors, plus ``score`` and ``rank``. Results
are ranked by rounded score, with ties broken by lowest ``item_id``.
"""
