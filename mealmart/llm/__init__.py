"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents (doc_id, text, lang, source, n_chars) or of web pages (page_id,
url, html). Nothing else in the library depends on this package.
"""
