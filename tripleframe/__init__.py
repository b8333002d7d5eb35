"""tripleframe: profile and explore RDF graphs stored as subject-predicate-object tables on Spark.

Every operator is a plain function from DataFrames to a DataFrame, so a job is a chain of
``DataFrame.transform`` calls that Catalyst plans as a whole. The packages are:

- ``tripleframe.functions``: column expressions for terms (kinds, labels, literal parts, search suffixes).
- ``tripleframe.sources``: parsers for N-Triples and line-based Turtle, the graph store and the request log.
- ``tripleframe.operators``: statistics, schema summaries, search, paths, degrees, traversal and PageRank.
- ``tripleframe.plans``: whole jobs that read a folder of tables and answer the logged service requests.
- ``tripleframe.streaming``: Structured Streaming jobs over arriving dump files and request logs.
"""

__version__ = "0.1.0"
