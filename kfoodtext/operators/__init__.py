"""DataFrame -> DataFrame operators: tagging, lexicon matching, counts, windows,
corpus statistics, article checks, mentions, similarity, graphs and learning."""
