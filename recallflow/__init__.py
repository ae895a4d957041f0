"""recallflow: spaced-repetition analytics on Spark.

Ingests vocabulary practice traces from files or a topic, derives the
training, learner history and word difficulty tables, trains a boosted-tree
recall model and serves each learner's weakest words and review schedule,
all as DataFrame, Structured Streaming and MLlib jobs.
"""

__version__ = "0.1.0"
