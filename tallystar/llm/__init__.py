"""Operations that prepare documents as training data for language models.

Each module holds one operator on a table of documents; ``corpus_pipeline.py``
at the top of the repository chains five of them. Nothing else in the library
depends on this subpackage.
"""
