"""DataFrame-to-DataFrame jobs: scores, reports, analyses and keywords, corpus, features, models, lexicon, relay frames."""
