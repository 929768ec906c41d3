"""threadlens: a Spark-native analytics engine for threaded discussion data.

It loads archived posts and comments, folds their fetch history into keyed
stores, checks their quality, scores each post's engagement with
outlier-resistant scaling, weights thread words by TF-IDF and ranks what each
community talks about. Every step is a DataFrame transformation, so Catalyst
plans it and the cluster runs it.
"""

__version__ = "0.1.0"
