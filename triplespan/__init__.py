"""Distant-supervision corpora from a knowledge graph and its texts, and mining of them, on
Apache Spark.

Subpackages: ``sources`` (dump lines, tab-separated exports), ``functions`` (column
expressions for text and contexts), ``operators`` (graph lookups, dictionary matching,
mining, profiles, paging), ``plans`` (extraction plans and the named jobs) and
``streaming`` (incremental versions of the load and extraction jobs).
"""
