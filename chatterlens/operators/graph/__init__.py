"""Graph algorithms implemented with DataFrame joins and aggregations.

Nodes are a DataFrame with a ``node`` column. Edges are a materialised DataFrame of distinct ``src``
and ``dst`` pairs without self-loops. *Links* are undirected edges, listed in both directions. Each
iteration is checkpointed to shared storage, and joins on high-degree nodes are salted.

An algorithm that takes a ``scratch`` writes its checkpoints there, and its result depends on them.
"""
