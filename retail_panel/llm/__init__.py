"""Text-corpus operators for training data: counting, filtering, deduplicating,
mixing and encoding documents, formatting chats, and vector search.

Every operator takes DataFrames and returns DataFrames.  Two rules hold for
all of them: a null text counts as an empty one, and where an operator adds a
column whose name the input already uses, the input's column is replaced.
"""
