"""Operations of a training-data pipeline: documents, conversations and embeddings in,
cleaned, mixed and packed training data out.

Nothing else in the package imports this folder.
"""
