"""Preparing text for language-model training, as Spark jobs.

Each module holds one operator with its own interface and, at its end, a job
that runs it over a folder of tables (``documents.parquet`` and so on):

    packing       token sequences of one fixed length
    shards        token-id files with constant-time access by document id
    languages     language identification
    toxicity      toxicity scoring
    mixing        mixing sources to target weights
    url_filter    judging URLs by rules and character statistics
    vectors       near-duplicate embeddings
    fingerprints  winnowed document fingerprints
    near_copies   near-duplicate documents
    perspectives  multi-party dialogues, rendered for every speaker

``staging``, ``chunks`` and ``components`` are helpers that they share.
"""
