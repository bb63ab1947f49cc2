"""Euclidean nearest-neighbor search and similarity joins.

``search`` contains the operators. Exact methods find nearby rows by joining on integer ``grid``
addresses, partitioning space into ``cells`` or comparing pairs of ``blocks``. Approximate methods
bucket rows by ``pivots`` or random ``projections``. The caller chooses the method; it is never
selected automatically based on data size.
"""
