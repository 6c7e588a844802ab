"""spanlake: span extraction over large text corpora, built on Spark DataFrames.

Texts are read into DataFrames, regular-expression matches become tables of
character spans (1-based, end-exclusive, counted in code points), and rule-based
annotators add sentences, entities and sentiment.  Every job is a Spark plan:
scans, projections, generators, joins and aggregations, with Python only inside
Arrow-batched column functions where Spark has no built-in for match positions.
"""

__version__ = "0.1.0"
