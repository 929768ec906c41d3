"""DataFrame -> DataFrame operators: stores, base relations, scoring, TF-IDF,
vocabulary, checks, thread trees, activity metrics, similarity and sketches."""
