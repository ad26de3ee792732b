"""corpuslab: compare large text corpora with Spark.

The library loads book lines, Word documents and subtitle files into
DataFrames, splits them into words and word pairs, removes stop words, and
computes word frequencies, tf-idf signature words, vocabulary comparisons,
rank-based similarity between corpora, bigram networks and topic models.

Layout:

* ``sources``   readers for the raw inputs and the stored tables
* ``functions`` column expressions (tokenizer pattern, normalisation, paths)
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     whole queries and jobs, each a function of (spark, tables_dir)
* ``streaming`` incremental jobs over landed files and line batches
"""

__version__ = "0.1.0"
