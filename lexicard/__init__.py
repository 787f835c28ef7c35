"""lexicard: build, publish and search a multilingual card catalogue with Spark.

Subpackages: ``sources`` (readers, the paged API), ``functions`` (column
expressions), ``operators`` (DataFrame operators), ``sinks`` (writers and
shared work folders), ``plans`` (the jobs) and ``streaming`` (streaming jobs).
"""
