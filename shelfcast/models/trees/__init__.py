"""Random forest and gradient-boosted tree regressors, trained across all series.

Each model uses the same training algorithm at any data size, and both take binned features
(``binning``). Boosted trees use MLlib (``boosting``). MLlib would need to hold a deep forest in a
single JVM, and it has too many nodes for that, so the forest is trained by custom Spark jobs and
stored as a table (``forest``).
"""
